"""Names, sizes and spellings that must not change an answer or slip past a check.

All credentials and forged documents here are made up for the tests.
"""

import json

import pytest

from netsieve.functions import yaml_spelling, yaml_text
from netsieve.plans import (
    ingestion,
    learning,
    rendering,
    snapshots,
    submissions,
    validation,
)
from netsieve.small_tables import create_small_df
from netsieve.sources.fleet import Locations, SnapshotFolder
from netsieve.sources.results import Results
from tests.support import plain_documents
from tests.support.examples import config, design, device, file_rows, submission
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    write_tables,
    write_tree,
)


@pytest.fixture
def tables(spark, tmp_path, rule_tables):
    return lambda **rows: write_tables(tmp_path / "tables", **rule_tables, **rows)


def nested_array_text(depth: int, innermost: str = "") -> str:
    return "[" * depth + innermost + "]" * depth


def doc_with_interface_field(entry: str) -> str:
    return f'{{"interfaces": [{{"enabled": true, {entry}}}]}}'


def test_folder_and_table_agree_on_names_that_spark_would_hide(spark, tables, tmp_path):
    texts = {"_r1": "interfaces: []", ".r2": "interfaces: 1", "r3": ""}
    tree = {f"{host}/{host}_interfaces.yml": text for host, text in texts.items()}
    source = tables(
        inventory_hosts=[device(host, conf_sections=["interfaces"]) for host in texts],
        intent_files=file_rows({f"yml/{path}": text for path, text in tree.items()}),
    )
    for each in (source, Locations(source, intent=write_tree(tmp_path / "yml", tree))):
        assert collect_rows(
            validation.check_section(spark, each)[["host", "validation_errors"]]
        ) == [
            ("_r1", ()),
            (".r2", ("interfaces: must be of list type",)),
            ("r3", ("unreadable document",)),
        ]

    upload = SnapshotFolder(
        write_tree(tmp_path / "up", {"_r1.cfg": "", ".r2.gz": "!"}), "lab", "s"
    )
    stored = snapshots.snapshot_store(spark, Locations(snapshot=upload))
    assert_same_rows(stored.select("host", "n_chars"), [("_r1", 0), (".r2", 1)])


def test_gate_checks_the_sections_that_a_host_inherits(spark, tables, tmp_path):
    tree = {
        "hosts.yaml": "r1: {groups: [g]}",
        "groups.yaml": "g: {data: {conf_sections: [ospf]}}",
    }
    source = Locations(tables(), inventory=write_tree(tmp_path / "inv", tree))
    assert ("fleet", None, 1, 1, 1, False, 123) in collect_rows(
        validation.fleet_gate(spark, source)
    )


def test_unknown_revision_is_refused(spark, tables):
    with pytest.raises(ValueError, match="no revision 'typo'"):
        validation.schema_change_impact(spark, tables(), revision="typo")


@pytest.mark.parametrize(
    ("text", "tree"),
    [
        ("a: 1\n\t\nb: 2", {"a": 1, "b": 2}),
        (
            "a:\n  b: 1\n\t# note\n  c: |\n   x\n   \t\n",
            {"a": {"b": 1, "c": "x\n\t\n"}},
        ),
        ("a:\n-\tx", {"a": ["x"]}),
        (
            "a: &Gi0/1 x\nb: [é, *Gi0/1, '*Gi0/1']",
            {"a": "x", "b": ["é", "x", "*Gi0/1"]},
        ),
        ("a: &gi0.1 [1]\r\nb: *gi0.1", {"a": [1], "b": [1]}),
        ("a: [::1, ::2/3]", {"a": ["::1", "::2/3"]}),
        ("a: {b:, c: 1, d:}", {"a": {"b": None, "c": 1, "d": None}}),
        ("1: x\n'1': y", {"? 1": "x", "1": "y"}),
        (
            "a: &m:1 1500\nb: *m:1\nc: x &m:1 ?y :z",
            {"a": 1500, "b": 1500, "c": "x &m:1 ?y :z"},
        ),
        ("a: [?x, ? y, {'k' :v}]", {"a": ["?x", {"y": None}, {"k": "v"}]}),
        ("a: {b:}\nc: x:,y\nd: 'x:]'", {"a": {"b": None}, "c": "x:,y", "d": "x:]"}),
        (
            "a: |\n  -\tx\n  \t\n  \t# y\nb:\n-\t'k: v'",
            {"a": "-\tx\n\t\n\t# y\n", "b": ["k: v"]},
        ),
        (
            "\ufeffa: é😀\r\n \t\r\nb:\r\n \tx\r\nc:\r\n- \t[1]",
            {"a": "é😀", "b": "x", "c": [[1]]},
        ),
        ('a: x\u2028y\x85\nb: "\\ufdd3 :z"', {"a": "x\u2028y\x85", "b": "\ufdd3 :z"}),
    ],
)
def test_forms_that_only_yaml_1_2_allows_are_readable(text, tree):
    doc, *rest = yaml_text.decode_text(text)
    assert (json.loads(doc), rest) == (tree, [None, True, []])


@pytest.mark.parametrize("text", ["a:\n\tb: 1", "a:\n-\t- x", "a: *Gi0/1", "a: & 1"])
def test_forms_that_no_yaml_allows_stay_malformed(text):
    assert not yaml_text.decode_text(text)[2]


def test_a_block_scalar_that_opens_with_a_tab_is_refused_and_not_misread():
    assert yaml_text.decode_text("a: |\n  \t\n  x\n")[:2] == (
        None,
        "malformed YAML at line 2",
    )


def test_any_number_of_newer_forms_takes_two_readings_and_a_scan(monkeypatch):
    passes, loader = [], yaml_spelling.loader
    monkeypatch.setattr(
        yaml_spelling, "loader", lambda text: passes.append(1) or loader(text)
    )
    entry = (
        "k{0}:\n\t\n  \t# note\n-\t&Gi0/{0} [::1, {{a:}}]\n- *Gi0/{0}\n- 'x\n  -\ty'\n"
    )
    doc, *_ = yaml_text.decode_text("".join(map(entry.format, range(1000))))
    value = [["::1", {"a": None}]] * 2 + ["x -\ty"]
    assert json.loads(doc) == {f"k{n}": value for n in range(1000)} and len(passes) == 3


@pytest.mark.parametrize(
    "value", [nested_array_text(3000), "9" * 5000], ids=["deep", "long"]
)
def test_size_hides_no_yaml_fault(value):
    assert yaml_text.decode_text(f"a: {value} # {'x' * 600}")[0] == f'{{"a":{value}}}'
    assert yaml_text.decode_text(f"a: {value}\na: 1")[2:] == (True, [2])
    assert yaml_text.decode_text(f"a: {value}\nb: [")[2:] == (False, [])


def test_alias_limit_is_a_setting(spark, tables):
    source = tables(
        intent_files=file_rows({"yml/r1/r1.yml": "a: &x long enough\nb: *x"})
    )
    assert ingestion.section_scan(spark, source).first().readable
    spark.conf.set(yaml_text.ALIAS_LIMIT_SETTING, "5")
    try:
        assert (
            "expand too far"
            in ingestion.section_scan(spark, source).first().parse_error
        )
    finally:
        spark.conf.unset(yaml_text.ALIAS_LIMIT_SETTING)


def test_documents_differ_in_what_json_cannot_tell_apart(spark, tables):
    different = [(".inf", ".nan"), (".inf", "Infinity"), ("{1: x}", "{'1': x}")]
    equal = [
        ("{1: .NaN, b: 1.0}", "{b: 10e-1, 0x1: .nan}"),
        (nested_array_text(2000), nested_array_text(2000, " ")),
    ]
    texts = {}
    for host, (combined, single) in enumerate(different + equal):
        texts[f"yml/{host}/{host}.yml"] = f"ospf: {combined}"
        texts[f"yml/{host}/{host}_ospf.yml"] = f"ospf: {single}"
    found = ingestion.combined_document_drift(
        spark, tables(intent_files=file_rows(texts))
    )
    statuses = [
        row.status for row in sorted(found.filter("section = 'ospf'").collect())
    ]
    assert statuses == ["different"] * 3 + ["equal"] * 2


def test_forged_markers_and_huge_values_get_their_findings(spark, tables):
    entries = {
        r'"mtu": "\uffffinteger:1500"': "type",
        r'"ospf_config\u001fcost": 5': "unknown",
        r'"name\u001e": 5': "unknown",
        f'"mtu": {"9" * 1001}': "max",
        f'"mtu": -{"9" * 5000}': "min",
        f'"mtu": 1500.{"0" * 1001}': "type",
        f'"deep": {nested_array_text(1000)}': "unknown",
        f'"name": {nested_array_text(2500, doc_with_interface_field('"a": 1.0'))}': "type",
        f'"deep": {nested_array_text(2500, doc_with_interface_field('"enabled": 1'))}': "parse_error",
        f'"deep": {nested_array_text(1000, "1 2")}': "parse_error",
        f'"deep": {"[" * 1000}': "parse_error",
    }
    docs = [
        submission(n, doc_with_interface_field(entry), host=f"r{n}")
        for n, entry in enumerate(entries)
    ]
    verdicts = submissions.host_verdicts(spark, tables(section_docs=docs)).orderBy(
        "submission_id"
    )
    rules = collect_rows(verdicts.select("validation_errors.rule"))
    assert rules == [((rule,),) for rule in entries.values()]


@pytest.mark.parametrize("job", [submissions.field_profile, submissions.revision_diff])
def test_deep_documents_are_walked_whole_in_as_many_jobs(
    spark, tmp_path, rule_tables, job
):
    def n_jobs(depth: int) -> int:
        same = (
            r'"a\u001f.b": {"x": 15e2, "y": [null, "\u00e9", {}, true], "z": -1'
            + "0" * 50
            + "}"
        )
        values = [
            "1",
            nested_array_text(depth, "1"),
            nested_array_text(depth, "1.0"),
            nested_array_text(depth),
        ]
        docs = [
            submission(n, f'{{{same}, "deep": {it}}}') for n, it in enumerate(values)
        ]
        source = write_tables(tmp_path / str(depth), **rule_tables, section_docs=docs)
        spark.sparkContext.setJobGroup(source, "counted")
        assert_same_rows(
            job(spark, source), getattr(plain_documents, job.__name__)(source)
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(source))

    assert n_jobs(5) == n_jobs(6) == n_jobs(120)


def test_a_role_of_any_size_is_scored(spark, tables):
    texts = {f"r{n}": "ip cef\n" for n in range(9)} | {"r0": "ip http server\n"}
    source = tables(
        config_files=[config(host, text) for host, text in texts.items()],
        inventory_hosts=[device("r0", device_role="alone")],
    )
    unusual = learning.config_anomalies(spark, source).filter("score > 0")
    assert collect_rows(unusual.select("host", "unusual_lines", "missing_lines")) == [
        ("r0", ("ip http server",), ("ip cef",))
    ]


@pytest.mark.parametrize("secret", ["madeup", "made4up", "987654"])
def test_no_key_reaches_a_learned_table(spark, tables, tmp_path, secret):
    text = """\
tacacs-server key {0}
radius-server host 10.0.0.1 key 7 {0}
tacacs server one
  key {0}
crypto isakmp key {0} address 10.0.0.2
crypto keyring ring
 pre-shared-key address 10.0.0.2 key {0}
snmp-server host 10.0.0.3 version 2c {0}
ntp authentication-key 1 md5 {0}
archive
 path ftp://admin:{0}@backup.test/cfg
interface Vlan1
 ip ospf authentication-key {0}
 ip  ospf message-digest-key 1 md5 {0}
 standby 1 authentication {0}
""".format(secret)
    source = tables(
        config_files=[config(f"r{n}", "" if n else text) for n in range(12)]
    )
    shown = collect_rows(learning.config_anomalies(spark, source, tmp_path))
    learning.template_induction(spark, source, tmp_path)
    for name in ("config_norms", "templates", "device_lines"):
        shown += collect_rows(Results(spark, tmp_path).table(name).read())
    assert "tacacs-server key <secret>" in repr(shown) and secret not in repr(shown)


def test_a_device_keeps_the_blocks_of_its_current_config(spark, tables):
    text = (
        "ip route 0.0.0.0  0.0.0.0 Null0 \r\nservices x\n service y\nrouter  bgp 1\n \n  bgp z\n"
        "route-map A\n set tag 1\nip routes\n"
    )
    source = tables(
        device_intent=[design("r1"), design("r2")], config_files=[config("r1", text)]
    )
    layouts = {
        row.host: row for row in rendering.render_host_layouts(spark, source).collect()
    }
    own = "!\nrouter  bgp 1\n  bgp z\n!\n"
    own += "ip route 0.0.0.0  0.0.0.0 Null0\nroute-map A\n set tag 1\n!\n"
    assert (
        layouts["r1"].overridden == ["alias", "bgp"]
        and f"{own}line con" in layouts["r1"].config
    )
    plain = dict(rendering.render_device_config(spark, source).collect())
    assert layouts["r1"].config.replace(own, "!\n!\n!\n") == plain["r1"]
    assert layouts["r2"] == ("r2", [], plain["r2"])


def test_callers_can_override_any_block_per_host(spark, tables):
    def layout(*rows: tuple):
        overrides = create_small_df(
            spark, rows, "host string, block string, text string"
        )
        return rendering.render_host_layouts(spark, source, overrides=overrides).first()

    source = tables(device_intent=[design("r1")])
    found = layout(
        ("r1", "ospf", "router isis"), ("r1", "services", ""), ("r1", "login", None)
    )
    assert (
        found.overridden == ["ospf", "services"]
        and "\n!\nrouter isis\n!\n" in found.config
    )
    assert "ospf" not in found.config and "service" not in found.config
    with pytest.raises(ValueError, match="banner"):
        layout(("r1", "banner", "hello"))
