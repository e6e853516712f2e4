"""Validate and review submitted sections, and promote the valid ones to approved designs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions.arrays import length_of
from netsieve.operators import ospf, submissions, validation
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.reports import Report
from netsieve.sources.results import Results


def _get_findings_for_rules(fleet: Fleet, rules: Sequence[str]) -> DataFrame:
    rule_book = fleet.rule_book(with_terms=rules != validation.STRUCTURE_RULES)
    return submissions.distinct_findings(fleet.submissions, rule_book).filter(
        F.col("rule").isin(*rules)
    )


def check_structure(spark: SparkSession, source: Source) -> DataFrame:
    """Find unreadable submissions, unknown fields, missing required fields and explicit nulls."""
    return _get_findings_for_rules(Fleet(spark, source), validation.STRUCTURE_RULES)


def check_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find submitted values of the wrong type, such as invalid addresses, masks and algorithms."""
    return _get_findings_for_rules(Fleet(spark, source), validation.TYPE_RULES)


def check_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Find submitted numbers that are out of range, and strings or lists of invalid length."""
    return _get_findings_for_rules(Fleet(spark, source), validation.LIMIT_RULES)


def host_verdicts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest validation result and last valid submission per host and section.

    Replaces the ``host_verdicts`` report in Parquet, JSON and CSV. Each file holds a host range.
    """
    fleet = Fleet(spark, source)
    validated_df = submissions.validate_submissions(
        fleet.submissions, fleet.rule_book()
    )
    report = Report(Results(spark, out_dir), "host_verdicts")
    return report.replace(
        submissions.latest_validation_results(validated_df).orderBy("host", "section")
    )


def assemble_device_intent(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each host's latest valid submissions into the typed design used for rendering."""
    fleet = Fleet(spark, source)
    validated_df = submissions.validate_submissions(
        fleet.submissions, fleet.rule_book()
    )
    return submissions.latest_valid_designs(fleet.submissions, validated_df)


def promote_submissions(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid submissions into the approved designs, and summarize each resulting design.

    Replaces the ``device_intent`` and ``rejected_submissions`` tables; the input is not modified.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    validated_df = materialize(
        submissions.validate_submissions(fleet.submissions, fleet.rule_book())
    )
    results.table("rejected_submissions").replace(
        validated_df.filter(F.size("findings") > 0)
    )
    submitted_df = submissions.latest_valid_designs(fleet.submissions, validated_df)
    merged_df = results.table("device_intent").replace(
        submissions.upsert_designs(fleet.designs, submitted_df)
    )
    return merged_df.select(
        "host",
        "network",
        "action",
        "replaced",
        length_of(F.col("interfaces")).alias("n_interfaces"),
        length_of(F.col("ospf.nets")).alias("n_nets"),
        length_of(F.col("keychains")).alias("n_chains"),
        "ospf.rid",
    )


def promotion_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Find hosts whose OSPF path from the backbone would change if valid submissions were promoted.

    Includes devices that have no submission. This is a dry run: nothing is promoted.
    """
    designs_df = Fleet(spark, source).designs
    merged_df = submissions.upsert_designs(
        designs_df, assemble_device_intent(spark, source)
    )
    proposed_df = materialize(
        merged_df.filter(F.col("action") != "inserted").drop("keychains")
    )
    submission_flags_df = proposed_df.select(
        "network", "host", (F.col("action") == "updated").alias("submitted")
    )
    return submission_flags_df.join(
        ospf.path_changes(designs_df, proposed_df), ["network", "host"]
    )


def field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the fields and types observed in submissions, as a basis for writing rules."""
    fleet = Fleet(spark, source)
    return submissions.field_profile(fleet.submissions, fleet.table("field_rules"))


def revision_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the fields that changed between consecutive submissions, without exposing values."""
    return submissions.revision_changes(Fleet(spark, source).submissions)
