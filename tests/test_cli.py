"""End-to-end CLI tests, starting from raw input folders."""

import re
from pathlib import Path

import pytest

from netsieve import cli
from netsieve.sources.reports import Report
from netsieve.sources.results import Results
from tests.support.tables import assert_same_rows, collect_rows, write_tree

# The username and password are dummy test credentials.
INVENTORY = {
    "hosts.yaml": """\
west:
  username: demo-user
  password: made-up-password
  groups: [routers]
  data: {conf_sections: [interfaces]}
east_1:
  data: {conf_sections: [interfaces, bgp]}
spare:
""",
    "groups.yaml": "routers: {data: {domain: routers.test}}\n",
    "defaults.yaml": "data: {domain: fleet.test}\n",
}
RULES = {
    "sections/interfaces_schema.yml": """\
interfaces:
  type: list
  schema:
    type: dict
    schema:
      name: {type: string, required: true}
      mtu: {type: integer, min: 1000, max: 9000}
      ospf_config: {type: dict, schema: {net_type: {type: ospf_net_type}}}
""",
    "terms.yml": "ospf_nets: [broadcast]\n",
}
VALID_INTERFACES_YAML = "---\ninterfaces:\n  - {name: Vlan 1, mtu: 1500, ospf_config: {net_type: broadCAST}}\n"
CONFIG = """\
hostname West
interface GigabitEthernet 1
 ip address 10.0.0.1 255.255.255.240
interface GigabitEthernet 2
 ip address 10.0.0.2 255.255.255.248
interface Loopback 0
 ip address 172.16.0.1 255.255.255.255
 shutdown
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on raw folders, given the two hosts' interface YAML."""

    def run_job(job: str, west_yaml: str, east_yaml: str, *options: str) -> int:
        intent = {
            "west/west_interfaces.yml": west_yaml,
            "east_1/east_1_interfaces.yml": east_yaml,
        }
        folders = {"intent": intent, "inventory": INVENTORY, "rules": RULES}
        input_args = [
            f"--{name}={write_tree(tmp_path / f'my {name}', files)}"
            for name, files in folders.items()
        ]
        return cli.main([job, *input_args, "--out", str(tmp_path / "out"), *options])

    return run_job


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Results(spark, tmp_path / "out").table(name).read()


def test_check_section_exits_123_on_failure_and_rerun_overwrites_report(run, stored):
    assert run("check-section", VALID_INTERFACES_YAML.replace("1500", "999"), "") == 123
    assert collect_rows(stored("section_reports/interfaces")) == [
        ("west", 1, False, ("interfaces[0].mtu: min value is 1000",), "FAILED"),
        ("east_1", 2, False, ("unreadable document",), "FAILED"),
    ]
    assert run("check-section", VALID_INTERFACES_YAML, VALID_INTERFACES_YAML) == 0
    assert (
        collect_rows(stored("section_reports/interfaces").select("status"))
        == [("PASSED",)] * 2
    )


def test_rejects_section_without_rules(run, capsys):
    assert (
        run(
            "check-section",
            VALID_INTERFACES_YAML,
            VALID_INTERFACES_YAML,
            "--section",
            "bgp",
        )
        == 2
    )
    assert "'bgp' has no rules" in capsys.readouterr().err


def test_fleet_gate_writes_result_on_failure(run, stored):
    assert run("fleet-gate", VALID_INTERFACES_YAML, "a: [") == 123
    assert ("fleet", None, 2, 2, 1, False, 123) in collect_rows(stored("gate"))
    assert run("fleet-gate", VALID_INTERFACES_YAML, VALID_INTERFACES_YAML) == 0


def test_lint_fails_on_errors_but_not_on_warnings(run, stored):
    assert run("lint-intent-files", "a: 1\n", VALID_INTERFACES_YAML) == 0
    assert collect_rows(stored("lint_findings")) == [
        ("yml/west/west_interfaces.yml", 1, "document-start", "warning")
    ]
    assert run("lint-intent-files", "---\na: 1 \n", VALID_INTERFACES_YAML) == 1
    assert (
        run(
            "lint-intent-files",
            "---\na: 1 \n",
            VALID_INTERFACES_YAML,
            "--file-pattern",
            "east*",
        )
        == 0
    )


def test_quarantines_malformed_files_with_parse_error(run, stored):
    assert run("validate-fleet", VALID_INTERFACES_YAML, "a: 1\na: 2\n") == 0
    assert collect_rows(stored("unreadable_intent_files")) == [
        (
            "yml/east_1/east_1_interfaces.yml",
            "east_1",
            "interfaces",
            "repeated key at line 2",
        )
    ]


def test_rebuild_removes_stale_config_for_blocked_host(run, stored):
    run(
        "build-fleet-configs",
        VALID_INTERFACES_YAML,
        VALID_INTERFACES_YAML,
        "--blocks",
        "alias=alias exec s show",
    )
    configs = dict(collect_rows(stored("deployable_configs")))
    assert "\nip domain name routers.test\n" in configs["west"]
    assert "\nip domain name fleet.test\n" in configs["spare"]
    assert (
        "\ninterface Vlan 1\n mtu 1500\n ip ospf network broadCAST\n!\n"
        in configs["east_1"]
    )
    assert "\nalias exec s show\n" in configs["east_1"]

    run("build-fleet-configs", "interfaces: [{}]", VALID_INTERFACES_YAML)
    assert_same_rows(
        stored("deployable_configs").select("host"), [("east_1",), ("spare",)]
    )
    assert collect_rows(stored("blocked_hosts")) == [
        ("west", "interfaces", "interfaces[0].name", "required", "required field")
    ]


def test_snapshot_audit_reports_violations_without_failing(stored, tmp_path):
    folder = write_tree(
        tmp_path / "snap", {"configs/w.cfg": CONFIG, "configs/east.cfg": CONFIG[14:]}
    )
    args = [
        "l3-analysis",
        "--upload",
        folder,
        "lab",
        "monday",
        "--out",
        str(tmp_path / "out"),
    ]
    assert cli.main([*args, "--devices", "WEST"]) == 0
    assert stored("l3_interfaces").count() == 3
    assert_same_rows(
        stored("l3_offenders").select(
            "host", "interface", "prefix", "in_supernet", "is_up"
        ),
        [
            ("west", "GigabitEthernet1", "Gig", False, True),
            ("west", "Loopback0", "Loop", True, False),
        ],
    )
    assert cli.main([*args, "--snapshot", "tuesday"]) == 0
    assert stored("l3_offenders").count() == 0


def test_snapshot_audit_uses_custom_policies(stored, tmp_path):
    folder = write_tree(tmp_path / "snap", {"w.cfg": CONFIG})
    args = [
        "l3-analysis",
        "--upload",
        folder,
        "lab",
        "monday",
        "--out",
        str(tmp_path / "out"),
    ]
    assert cli.main([*args, "--policies", "=10.0.0.0/8"]) == 0
    assert collect_rows(stored("l3_offenders").select("interface")) == [("Loopback0",)]
    assert cli.main([*args, "--policies", "Gig=10.0.0.1/8"]) == 2


def test_interface_queries_run_on_snapshot_folder(spark, tmp_path, capsys):
    upload_args = [
        "--upload",
        write_tree(tmp_path / "snap", {"w.cfg": CONFIG}),
        "lab",
        "monday",
    ]
    policy_args = ["--prefix", "Gig", "--supernet", "10.0.0.0/29"]
    assert (
        cli.main(["l3-design-check", *upload_args, *policy_args, "--raw", "interface"])
        == 0
    )
    assert capsys.readouterr().out == "GigabitEthernet1\n"


def test_reads_stored_config_by_host(stored, small_fleet, tmp_path, capsys):
    out_args = ["--out", str(tmp_path / "out")]
    assert (
        cli.main(
            ["render-device-config", "--tables", small_fleet, *out_args, "--show", "0"]
        )
        == 0
    )
    host, config = stored("configs").first()
    assert (
        cli.main(
            [
                "read",
                "configs",
                *out_args,
                "--where",
                f"host = '{host}'",
                "--raw=config",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == f"{config}\n"
    assert cli.main(["read", "typo", *out_args]) == cli.main(["read", "configs"]) == 2


def test_publishes_result_as_report(spark, stored, small_fleet, tmp_path):
    out_dir = str(tmp_path / "out")
    assert (
        cli.main(
            ["mtu-audit", "--tables", small_fleet, "--out", out_dir, "--report", "mtus"]
        )
        == 0
    )
    assert_same_rows(
        Report(Results(spark, out_dir), "mtus").read("csv"), stored("mtu_audit")
    )


def test_out_option_writes_query_result(stored, small_fleet, tmp_path):
    cli.main(
        [
            "one-public-ipv4",
            "--tables",
            small_fleet,
            "--out",
            str(tmp_path / "out"),
            "--by",
        ]
    )
    assert stored("one_public_ipv4").count() == 1


def test_rejects_missing_inputs(spark, tmp_path):
    assert cli.main(["mtu-audit"]) == 2
    assert cli.main(["mtu-audit", "--tables", str(tmp_path)]) == 2
    assert cli.main(["section-scan", "--intent", str(tmp_path / "nowhere")]) == 2


def test_every_job_has_help(capsys):
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "--tables" in capsys.readouterr().out


def test_readme_lists_every_job():
    jobs_section = (
        Path(__file__)
        .parents[1]
        .joinpath("README.md")
        .read_text()
        .split("\n## Jobs")[1]
    )
    documented_jobs = re.findall(r"^\| `(\w+)` \|", jobs_section, re.MULTILINE)
    assert documented_jobs == [job.__name__ for job in cli.JOBS.values()]
