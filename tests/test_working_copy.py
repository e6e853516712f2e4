"""Tests for intent file directory layouts and for exporting designs as intent files."""

import json
from pathlib import Path

import pytest

from netsieve import cli
from netsieve.plans import ingestion, validation
from netsieve.schemas import SECTION_TYPES
from netsieve.sources.fleet import Locations
from netsieve.sources.folders import HostFolder, WorkingCopy
from netsieve.sources.results import Results
from tests.support.examples import design, device, design_interface
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
    write_tree,
)

# Synthetic values that a naive serializer would alter or emit as invalid YAML.
EDGE_CASE_STRINGS = [
    "true",
    "",
    "a: b",
    " x ",
    "010",
    "0",
    "~",
    "- #",
    '"\\u001F',
    "a\r\n\tb\n",
    "&a *b ?c",
]
EDGE_CASE_STRINGS += [
    "\x00\x1f\x7f\x85\xa0\u2028\ufeff\uffff",
    "é😀",
    "4294967295",
    "4294967296",
    "1\n",
]


def test_files_outside_layout_do_not_affect_host_results(spark, rule_tables, tmp_path):
    hosts = [device(host, conf_sections=["interfaces"]) for host in ("r1", "r2")]
    tables_dir = write_tables(tmp_path / "tables", **rule_tables, inventory_hosts=hosts)
    host_files = {
        "r1/r1_interfaces.yml": "---\ninterfaces: []\n",
        "r2/r2_interfaces.yml": "---\na: [\n",
    }
    unmatched_files = dict.fromkeys(
        ["site_vars.yml", "site.yml", "r1/old/r1_interfaces.yml"], "]"
    )
    source = Locations(
        tables_dir, intent=write_tree(tmp_path / "site", host_files | unmatched_files)
    )

    findings_df = ingestion.lint_intent_files(spark, source, tmp_path)
    assert collect_rows(findings_df) == [
        ("yml/r2/r2_interfaces.yml", 0, "syntax", "error")
    ]
    unlinted_df = Results(spark, tmp_path).table("unlinted_files").read()
    assert_same_rows(unlinted_df, [(f"yml/{path}",) for path in unmatched_files])
    for job, column in (ingestion.section_scan, "readable"), (
        validation.check_section,
        "is_valid",
    ):
        assert_same_rows(
            job(spark, source).select("host", column), [("r1", True), ("r2", False)]
        )


@pytest.mark.parametrize(
    ("declare", "hosts"),
    [
        (lambda root: HostFolder(f"{root}/r1/"), ["r1"]),
        (lambda root: HostFolder(f"{root}/s1", host="core"), ["core"]),
        (lambda root: WorkingCopy(root, hosts="r*"), ["r1", "r2"]),
    ],
)
def test_lints_single_host_folder_or_host_glob(spark, tmp_path, declare, hosts):
    paths = ["r1/a.yml", "r1/old/a.yml", "r2/a.yml", "s1/a.yml"]
    root = write_tree(tmp_path, dict.fromkeys(paths, "---\na: 1"))
    findings_df = ingestion.lint_intent_files(spark, Locations(intent=declare(root)))
    assert_same_rows(
        findings_df.select("file_path"), [(f"yml/{host}/a.yml",) for host in hosts]
    )


def test_lint_cli_uses_declared_layout_and_rejects_mismatch(spark, tmp_path):
    root = write_tree(tmp_path, {"r1/r1.yml": "---\na: [\n", "s1/s1.yml": "---\n{}\n"})
    assert (
        cli.main(["lint-intent-files", "--host-folder", f"{root}/r1"])
        == cli.LINT_EXIT_CODE
    )
    assert (
        cli.main(["lint-intent-files", "--intent", root, "--intent-hosts", "s*"]) == 0
    )
    assert (
        cli.main(["lint-intent-files", "--intent", f"{root}/r1"]) == cli.USAGE_EXIT_CODE
    )


def to_exported_value(value, field_name: str = ""):
    if isinstance(value, dict):
        return {
            key: to_exported_value(item, key)
            for key, item in value.items()
            if item is not None
        }
    if isinstance(value, list):
        return [to_exported_value(item) for item in value]
    is_decimal = field_name in ("area", "rid", "ip", "ipv4") and value.isdecimal()
    return int(value) if is_decimal and str(int(value) % 2**32) == value else value


@pytest.fixture
def awkward_fleet(spark, tmp_path) -> str:
    interfaces = [
        design_interface(text, text, text, area=text, cost=-1)
        for text in EDGE_CASE_STRINGS
    ]
    designs = [
        design(
            "a_b c",
            *interfaces,
            rid="7",
            keychains=[None, {}, {"keys": []}, {"keys": [None, {}]}],
        ),
        {
            "host": "hollow",
            "interfaces": [{"ospf_config": {}}],
            "ospf": {},
            "keychains": [],
        },
        {"host": "bare"},
    ]
    return write_tables(tmp_path / "awkward", device_intent=designs)


@pytest.mark.parametrize(
    "fleet", ["sample_fleet", "odd_fleet", "empty_fleet", "awkward_fleet"]
)
def test_exported_designs_round_trip_and_pass_lint(spark, fleet, request, tmp_path):
    tables_dir = request.getfixturevalue(fleet)
    expected = {}
    for row in read_rows(tables_dir, "device_intent"):
        if (host := row["host"]) not in ("", ".", "..") and "/" not in host:
            sections = to_exported_value({name: row[name] for name in SECTION_TYPES})
            expected[f"yml/{host}/{host}.yml"] = json.dumps(sections)
            for name, value in sections.items():
                expected[f"yml/{host}/{host}_{name}.yml"] = json.dumps({name: value})

    exported_df = ingestion.export_intent_files(spark, tables_dir, tmp_path).drop(
        "text"
    )
    exported_source = Locations(earlier=str(tmp_path))
    scanned_df = ingestion.section_scan(spark, exported_source)
    assert_same_rows(exported_df, scanned_df[exported_df.columns])
    docs = collect_rows(scanned_df.select("file_path", "doc"))
    assert_same_rows(
        [(path, json.dumps(json.loads(doc))) for path, doc in docs], expected.items()
    )
    assert (
        ingestion.lint_intent_files(spark, exported_source)
        .filter("rule <> 'line-length'")
        .isEmpty()
    )


def test_exported_tree_excludes_stale_files_and_invalid_hosts(spark, tmp_path, capsys):
    def export_tree(name: str, *designs: dict) -> dict[str, str]:
        tables_dir = write_tables(tmp_path / name, device_intent=designs)
        out_dir = str(tmp_path / "out")
        assert (
            cli.main(
                [
                    "export-intent-files",
                    "--as-tree",
                    "--tables",
                    tables_dir,
                    "--out",
                    out_dir,
                ]
            )
            == 0
        )
        assert cli.main(["locate", "working_copy", "--out", out_dir]) == 0
        root = Path(capsys.readouterr().out.splitlines()[-1])
        return {
            str(path.relative_to(root)): path.read_text()
            for path in root.rglob("*")
            if path.is_file()
        }

    assert len(export_tree("first", design("r1"), design("gone"))) == 6
    invalid_hosts = ["", ".", "..", "../r2", "a\0", "x" * 250]
    r1 = design("r1", design_interface("Vlan1", None, None, area="0"), ospf=None)
    expected_yaml = '---\ninterfaces:\n  - name: "Vlan1"\n    enabled: true\n'
    expected_yaml += "    ospf_config:\n      area: 0\n"
    files = export_tree("second", r1, *map(design, invalid_hosts))
    assert files == {"r1/r1.yml": expected_yaml, "r1/r1_interfaces.yml": expected_yaml}
    reasons = dict(
        collect_rows(Results(spark, tmp_path / "out").table("unexported_hosts").read())
    )
    assert sorted(reasons) == sorted(invalid_hosts) and all(reasons.values())
