"""Test parameters and extension points not covered by the jobs' default arguments."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from netsieve import session, small_tables
from netsieve.functions import render
from netsieve.operators import addressing, configs, history, skew, validation
from netsieve.operators.rules import Rule, RuleBook
from netsieve.plans import audit, audit_sql, designs, ingestion
from netsieve.plans.validation import validate_fleet
from netsieve.small_tables import create_small_df
from netsieve.sources.fleet import Fleet
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    write_tables,
)


def collect_findings(spark, rule_book: RuleBook, doc: str) -> list[tuple]:
    docs_df = create_small_df(
        spark, [(rule_book.sections[0], doc)], "section string, doc string"
    )
    return sorted(
        collect_rows(validation.findings(docs_df, rule_book).select("path", "message"))
    )


def test_new_section_requires_only_rule_definitions(spark):
    rule_book = RuleBook(
        (
            Rule("bgp", "bgp", "dict", required=True),
            Rule("bgp", "bgp.asn", "integer", min_value=64512, max_value=2**63 - 1),
            Rule("bgp", "bgp.peers", "list", min_length=1, max_length=2),
            Rule("bgp", "bgp.peers[]", "list"),
            Rule("bgp", "bgp.peers[][]", "privipv4addr"),
            Rule("bgp", "bgp.tags", "list"),
            Rule("bgp", "bgp.note", "anything", max_length=1),
        )
    )
    assert collect_findings(spark, rule_book, "{}") == [("bgp", "required field")]
    assert (
        collect_findings(
            spark, rule_book, '{"bgp": {"tags": [null, {"a": 1}], "note": {"b": null}}}'
        )
        == []
    )
    peers = '[["10.0.0.1", 167772161, "100.64.0.1", true], null, 5]'
    doc = f'{{"bgp": {{"asn": {2**63}, "peers": {peers}, "note": [1, 2]}}}}'
    assert collect_findings(spark, rule_book, doc) == [
        ("bgp.asn", f"max value is {2**63 - 1}"),
        ("bgp.note", "max length is 1"),
        ("bgp.peers", "max length is 2"),
        ("bgp.peers[0][2]", "must be of privipv4addr type"),
        ("bgp.peers[0][3]", "must be of privipv4addr type"),
        ("bgp.peers[1]", "null value not allowed"),
        ("bgp.peers[2]", "must be of list type"),
    ]


def test_custom_value_types_support_column_expressions_and_pandas_udfs(spark, tmp_path):
    @F.pandas_udf("boolean")
    def is_lower_case(texts: pd.Series) -> pd.Series:
        return texts.fillna("").str.islower()

    source = write_tables(
        tmp_path,
        inventory_hosts=[{"host": name, "conf_sections": ["vlan"]} for name in "ab"],
        intent_files=[
            {"file_path": "yml/a/a_vlan.yml", "text": "id: 10\nname: staff"},
            {"file_path": "yml/b/b_vlan.yml", "text": "id: ten\nname: STAFF"},
        ],
        field_rules=[
            Rule("vlan", "id", "vlan_id")._asdict(),
            Rule("vlan", "name", "quiet")._asdict(),
        ],
    )
    value_types = {
        "vlan_id": lambda value: value.text.try_cast("int").between(1, 4094),
        "quiet": lambda value: is_lower_case(value.text),
    }
    findings_df = validate_fleet(spark, source, value_types=value_types).select(
        "host", "message"
    )
    assert_same_rows(
        findings_df, [("b", "must be of vlan_id type"), ("b", "must be of quiet type")]
    )


def test_rule_scan_output_can_be_used_for_validation(spark, small_fleet):
    rules_df = ingestion.rule_scan(spark, small_fleet).where(
        "revision = 'relaxed' AND section = 'bgp'"
    )
    assert collect_findings(spark, RuleBook.from_tables(rules_df), '{"bgp": {}}') == [
        ("bgp.asn", "required field")
    ]


def test_fleet_without_rules_has_no_violations(spark, tmp_path):
    source = write_tables(
        tmp_path, inventory_hosts=[{"host": "a", "conf_sections": ["ospf"]}]
    )
    assert validate_fleet(spark, source).isEmpty()


def test_selectors_accept_patterns_lists_and_empty_values(spark, odd_fleet):
    unfiltered_df = audit.select_interfaces(
        spark, odd_fleet, devices="", names=[], properties=()
    )
    assert len(unfiltered_df.columns) == 12
    assert unfiltered_df.count() == len(
        run_sql(odd_fleet, audit_sql.INTERFACE_CONDITIONS)
    )

    filtered_df = audit.select_interfaces(
        spark,
        odd_fleet,
        devices=["HUB", "h.*"],
        names="loopback0|x",
        properties=["MTU"],
    )
    assert filtered_df.columns == ["network", "host", "interface", "mtu"]
    assert {row[1:3] for row in collect_rows(filtered_df)} == {("hub", "Loopback0")}
    with pytest.raises(ValueError, match="colour"):
        audit.select_interfaces(spark, odd_fleet, properties=["colour"])


def test_design_check_rejects_supernet_with_host_bits(spark, odd_fleet):
    with pytest.raises(ValueError, match="host bits"):
        audit.l3_design_check(spark, odd_fleet, supernet="172.16.0.1/16")


def test_one_public_ipv4_aggregates_globally_without_grouping_keys(
    spark, empty_fleet, tmp_path
):
    assert collect_rows(audit.one_public_ipv4(spark, empty_fleet, by=[])) == [
        (0, 0, False, None, None)
    ]
    readings = [
        {
            "network": "lab",
            "host": host,
            "interface": "Vlan1",
            "primary_address": address,
        }
        for host, address in [("a", "192.0.0.9/31"), ("b", "192.0.0.8/31")]
    ]
    result_df = audit.one_public_ipv4(
        spark, write_tables(tmp_path, interface_readings=readings), by=None
    )
    assert collect_rows(result_df) == [(2, 1, True, "Vlan1", "192.0.0.9/31")]


def test_weak_algorithms_are_configurable_and_secrets_do_not_leak(spark, odd_fleet):
    findings = collect_rows(designs.key_hygiene(spark, odd_fleet, weak_algorithms=[]))
    assert {row[3] for row in findings} == {
        "duplicate_id",
        "repeated_secret",
        "shared_secret",
    }
    assert "made-up" not in repr(findings)


def test_versions_as_of_matches_latest_reading_at_timestamp(spark, odd_fleet):
    as_of = at(days=6, minutes=20)
    expected = run_sql(
        odd_fleet,
        f"""SELECT DISTINCT ON (network, host, interface) network, host, interface, mtu
        FROM interface_readings WHERE epoch(polled_at) <= {as_of.timestamp()}
        ORDER BY polled_at DESC, reading_id DESC""",
    )
    versions_df = history.versions_as_of(
        history.versions(Fleet(spark, odd_fleet).readings), as_of
    )
    assert_same_rows(
        versions_df.select("network", "host", "interface", "mtu"), expected
    )


def test_allocation_spans_ranges_and_returns_null_when_exhausted(spark):
    requests = [("lab", host, "Loopback0") for host in "abcd"] + [
        ("full", "e", "Loopback0")
    ]
    free_ranges = [("lab", "10.0.255.255", 2), ("lab", "10.7.0.0", 1)]
    allocations_df = addressing.allocate_addresses(
        create_small_df(
            spark, requests, "network string, host string, interface string"
        ),
        create_small_df(
            spark, free_ranges, "network string, first_address string, n_addresses long"
        ),
    )
    addresses = ["10.0.255.255/32", "10.1.0.0/32", "10.7.0.0/32", None, None]
    assert_same_rows(
        allocations_df.select("host", "proposed_address"),
        zip("abcde", addresses, strict=True),
    )


def test_rendered_interfaces_match_design_when_parsed(spark, sample_fleet):
    designs_df = Fleet(spark, sample_fleet).designs
    interfaces_df = designs_df.select(F.explode("interfaces").alias("it")).where(
        "it.name IS NOT NULL"
    )
    parsed_df = configs.extract_interfaces(
        interfaces_df.withColumn("text", render.interfaces_text(F.array("it")))
    )
    rows = parsed_df.collect()
    assert len(rows) == interfaces_df.count()
    for row in rows:
        assert row.interface == row.it.name.replace(" ", "")
        assert row.admin_up == (row.it.enabled is not False)
        # A negative MTU is rendered as is, but the parser ignores that line as invalid.
        assert row.mtu == (1500 if row.it.mtu is None or row.it.mtu < 0 else row.it.mtu)
        assert row.primary_address is None or row.primary_address.startswith(
            f"{row.it.ipv4}/"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 200, 0).when(F.col("id") < 260, F.col("id"))
    )
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (201, "c"), (None, "d")], "key long, value string"
    )
    assert_same_rows(
        skew.join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_collect_small_table_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "MAX_ROWS", 3)
    with pytest.raises(ValueError, match="more than 3 rules"):
        small_tables.collect_small_table(spark.range(4), "rules")


@pytest.mark.parametrize("keep", [session.materialize, session.save_step])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    def list_part_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    files_before = list_part_files()
    materialized_df = keep(spark.range(3))
    assert list_part_files() - files_before and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_checkpoint_dir(spark, monkeypatch, master):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
