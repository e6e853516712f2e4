"""Test that jobs avoid recomputing expensive steps without changing edge-case results.

The malformed files here are synthetic test data.
"""

from netsieve.functions import yaml_text
from netsieve.plans import ingestion, validation
from netsieve.sources.fleet import Locations
from netsieve.sources.results import Results
from tests.support.examples import device, file_rows
from tests.support.tables import assert_same_rows, collect_rows, write_tables

HOSTS = [
    device(host, conf_sections=["ospf", "interfaces"])
    for host in ("r1", "r2", "r3", "a/b")
]
TEXTS = {
    "yml/r1/r1_ospf.yml": "---\nospf: {rid: 1} \n",
    "yml/r1/r1_interfaces.yml": "a: 1\na: 2\nb: {c: 1, c: 2}\n---\n[]",
    "yml/r1/r1_unruled.yml": "a: [",
    "yml/r1/r1.yml": "---\na: 1\na: 2\n",
    "yml/r2/r2_ospf.yml": "---\nospf: [\n",
    "yml/r2/r1_ospf.yml": "---\n]\n",
    "yml/r3/r3_ospf.yml": None,
    "yml/r3/r3_interfaces.yml": "",
    "yml/a/b/a/b_ospf.yml": "---\n}\n",
}


def test_check_devices_parses_each_file_once(spark, rule_tables, tmp_path, monkeypatch):
    source = write_tables(
        tmp_path, **rule_tables, inventory_hosts=HOSTS, intent_files=file_rows(TEXTS)
    )
    n_parsed = spark.sparkContext.accumulator(0)

    def fake_decode_text(text: str, limit: int) -> tuple:
        n_parsed.add(int(text != ""))
        return "{}", None, True, []

    monkeypatch.setattr(yaml_text, "decode_text", fake_decode_text)
    validation.check_devices(spark, source, devices=None)
    assert n_parsed.value == sum(map(bool, TEXTS.values()))


def test_check_devices_matches_standalone_lint_findings(spark, rule_tables, tmp_path):
    rows = [*file_rows(TEXTS), *file_rows(TEXTS)[:5], {"file_path": None, "text": "["}]
    source = write_tables(
        tmp_path / "in", **rule_tables, inventory_hosts=HOSTS, intent_files=rows
    )
    expected = collect_rows(ingestion.lint_intent_files(spark, source))
    assert {"syntax", "key-duplicates", "trailing-spaces"} <= {
        row[2] for row in expected
    }

    stale_source = write_tables(
        tmp_path / "old", intent_files=file_rows(dict.fromkeys(TEXTS, "a: 1"))
    )
    ingestion.section_scan(spark, stale_source, tmp_path / "earlier")
    for job_input in (source, Locations(source, earlier=str(tmp_path / "earlier"))):
        validation.check_devices(spark, job_input, tmp_path / "out", devices=None)
        findings_df = Results(spark, tmp_path / "out").read(
            "device_checks/lint_findings"
        )
        assert_same_rows(
            findings_df.select("file_path", "line", "rule", "level"), expected
        )
