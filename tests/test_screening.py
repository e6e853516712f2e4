"""Test that fast-path screening never accepts a document that fails full validation."""

import json

import pytest
from pyspark.sql import functions as F

from netsieve.operators import screening, validation
from netsieve.operators.rules import Rule, RuleBook
from netsieve.small_tables import create_small_df
from netsieve.sources.fleet import Fleet
from tests.support.odd_fleet import SECTIONS, EdgeCaseFleetGenerator


def run_screen_and_full_validation(
    spark, monkeypatch, rule_book, docs: list[tuple[str, str]]
) -> tuple[set, set]:
    """Return the documents accepted by screening and those that pass full validation without it."""
    docs_df = create_small_df(spark, docs, "section string, doc string").repartition(1)
    is_accepted = screening.is_surely_valid(F.col("section"), F.col("doc"), rule_book)
    accepted = {row.doc for row in docs_df.filter(is_accepted).collect()}
    monkeypatch.setattr(screening, "is_surely_valid", lambda *args: F.lit(False))
    result_df = validation.validate_documents(
        docs_df.withColumn("copy", F.col("doc")), rule_book
    )
    return accepted, {row["copy"] for row in result_df.collect() if not row.findings}


def test_screening_accepts_only_valid_mutated_sections(spark, monkeypatch, small_fleet):
    generator = EdgeCaseFleetGenerator(seed=3)
    docs = [
        (
            section,
            json.dumps(generator.document(section), indent=generator.pick([None, 1])),
        )
        for section in SECTIONS * 600
    ]
    rule_book = Fleet(spark, small_fleet).rule_book()
    accepted, valid = run_screen_and_full_validation(
        spark, monkeypatch, rule_book, docs
    )
    assert accepted and accepted <= valid


def test_screening_bounds_match_full_validation_for_common_values(spark, monkeypatch):
    ranges = [
        (0, 0),
        (1, 9),
        (10, 100),
        (-5, 209),
        (7, None),
        (None, -1),
        (1000, 1090),
        (5, 4),
    ]
    rules, docs = [], []
    for i, (low, high) in enumerate(ranges):
        rules += [
            Rule("s", f"number{i}", "integer", min_value=low, max_value=high),
            Rule("s", f"text{i}", "string", min_length=low, max_length=high),
            Rule("s", f"list{i}", "list", min_length=low, max_length=high),
            Rule("s", f"list{i}[]", "boolean"),
        ]
        docs += [{f"number{i}": n} for n in range(1200)]
        for n in (0, 1, 4, 5, 7, 9, 10, 100, 101):
            docs += [{f"text{i}": "🙂" * n}, {f"list{i}": [True] * n}]
    rows = [("s", json.dumps(doc, ensure_ascii=False)) for doc in docs]
    accepted, valid = run_screen_and_full_validation(
        spark, monkeypatch, RuleBook(tuple(rules)), rows
    )
    assert accepted == valid


def test_screening_accepts_only_common_private_addresses(spark, monkeypatch):
    common = [
        "10.0.0.0",
        "10.255.255.255",
        "192.168.0.1",
        *(f"172.{n}.0.1" for n in range(16, 32)),
    ]
    rare = ["127.0.0.1", "198.18.0.1", 167772161]
    public = [
        "9.255.255.255",
        "100.64.0.1",
        "172.15.0.1",
        "172.32.0.1",
        "172.160.0.1",
        "192.1.8.1",
    ]
    malformed = [
        "10.0.0",
        "10.0.0.256",
        "10.0.0.01",
        "10.0.0.1 ",
        "10.0.0.1/8",
        "",
        None,
    ]

    def make_docs(*values) -> list[str]:
        return [json.dumps({"a": value}) for value in values]

    docs = [
        ("s", doc)
        for doc in [*make_docs(*common, *rare, *public, *malformed, *common), None]
    ]
    rule_book = RuleBook((Rule("s", "a", "privipv4addr"),))
    accepted, valid = run_screen_and_full_validation(
        spark, monkeypatch, rule_book, docs
    )
    assert accepted == set(make_docs(*common))
    assert valid == set(make_docs(*common, *rare))


@pytest.mark.parametrize(
    ("book", "doc"),
    [
        (
            RuleBook((Rule("s", "a", "string", True), Rule("s", "b", "string", True))),
            {"b": "x"},
        ),
        (RuleBook((Rule("s", "é", "string", True),)), {}),
        (RuleBook((Rule("s", "a", "dict"), Rule("s", "a.b", "string"))), {"a.b": "x"}),
        (
            RuleBook((Rule("s", "a", "ospf_net_type"),), {"ospf_nets": {"NBMA"}}),
            {"a": "NBMA"},
        ),
        (RuleBook((Rule("s", "a", "ipv4addr", max_length=7),)), {"a": "10.0.0.1"}),
        (
            RuleBook(
                (Rule("s", "a", "string"),), {}, {"string": lambda _: F.lit(False)}
            ),
            {"a": ""},
        ),
    ],
)
def test_screening_does_not_accept_subtly_invalid_documents(spark, book, doc):
    is_accepted = screening.is_surely_valid(F.lit("s"), F.lit(json.dumps(doc)), book)
    assert spark.range(1).filter(is_accepted).isEmpty()


def test_screening_accepts_large_document(spark, small_fleet):
    doc = json.dumps({"interfaces": [{"enabled": True, "name": "x" * 50}] * 50_000})
    df = create_small_df(spark, [("interfaces", doc)], "section string, doc string")
    rule_book = Fleet(spark, small_fleet).rule_book()
    assert (
        df.filter(
            screening.is_surely_valid(F.col("section"), F.col("doc"), rule_book)
        ).count()
        == 1
    )
