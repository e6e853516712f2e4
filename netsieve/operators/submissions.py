"""Validate, profile and diff submitted sections, and upsert them into designs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import json_text
from netsieve.functions.arrays import true_condition_names, evaluate_once
from netsieve.operators import trees, validation
from netsieve.operators.ordered import Ordering
from netsieve.operators.rules import RuleBook
from netsieve.operators.skew import latest
from netsieve.schemas import SECTION_TYPES

REVISIONS = Ordering(
    keys=["host", "section"], order=["submitted_at", "submission_id"], row_weight=10
)


def _nullify_unreadable_docs(submissions: DataFrame) -> DataFrame:
    """Set ``doc`` to null where it is not a valid JSON document."""
    doc = F.col("doc")
    doc_or_null = F.when(json_text.is_valid_document(doc), doc).alias("doc")
    return submissions.select(
        *submissions.drop("doc").columns, evaluate_once(doc_or_null)
    )


def validate_submissions(
    submissions: DataFrame, rule_book: RuleBook, keep_unruled: bool = False
) -> DataFrame:
    """Return each distinct submission with its ``findings``; see ``validation.validate_documents``."""
    return validation.validate_documents(
        _nullify_unreadable_docs(submissions), rule_book, keep_unruled
    )


def latest_validation_results(validation_results: DataFrame) -> DataFrame:
    """Return the latest validation result and last valid submission ID per host and section."""
    sort_key = F.struct(*REVISIONS.order)
    errors = F.col("validation_errors")
    return (
        validation_results.groupBy(REVISIONS.keys)
        .agg(
            F.max(sort_key)["submission_id"].alias("submission_id"),
            F.max_by("findings", sort_key).alias("validation_errors"),
            F.max(F.when(F.size("findings") == 0, sort_key))["submission_id"].alias(
                "last_valid_id"
            ),
        )
        .select(
            *REVISIONS.keys,
            "submission_id",
            (F.size(errors) == 0).alias("is_valid"),
            validation.validation_status(errors).alias("status"),
            errors,
            "last_valid_id",
        )
    )


def distinct_findings(submissions: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return all submissions' findings, deduplicating after validation since findings are small."""
    docs = submissions.select("submission_id", "host", "section", "doc")
    return validation.findings(_nullify_unreadable_docs(docs), rule_book).distinct()


def assemble_designs(docs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot one valid ``doc`` per host and section into one typed row per host.

    ``extra_aggs`` are additional aggregates over each host's documents.
    """
    body = json_text.parse_document(F.col("doc"))[F.col("section")]
    typed_columns = {
        section: F.when(
            F.col("section") == section, F.try_variant_get(body, "$", data_type)
        )
        for section, data_type in SECTION_TYPES.items()
    }
    section_aggs = [
        F.first(section, ignorenulls=True).alias(section) for section in SECTION_TYPES
    ]
    return (
        docs.withColumns(typed_columns).groupBy("host").agg(*extra_aggs, *section_aggs)
    )


def latest_valid_designs(
    submissions: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return each host's latest valid submission per section as typed columns, with their IDs."""
    valid = validation_results.filter(
        (F.size("findings") == 0) & F.col("section").isin(*SECTION_TYPES)
    )
    latest_valid = latest(valid, REVISIONS.keys, REVISIONS.order, ["submission_id"])
    id_aggs = [
        F.max(F.when(F.col("section") == section, F.col("submission_id"))).alias(
            f"{section}_id"
        )
        for section in SECTION_TYPES
    ]
    return assemble_designs(
        submissions.join(latest_valid, "submission_id", "left_semi"), *id_aggs
    )


def upsert_designs(designs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``latest_valid_designs`` output into the stored designs, replacing whole sections."""
    existing = designs.select(
        "host", F.struct("network", *SECTION_TYPES).alias("stored")
    )
    update_flags = {
        section: F.col(f"{section}_id").isNotNull() for section in SECTION_TYPES
    }
    replaced_sections = true_condition_names(**update_flags)
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.size(replaced_sections) > 0, "updated")
        .otherwise("kept")
    )
    return existing.join(updates, "host", "full").select(
        "host",
        "stored.network",
        *[
            F.when(has_update, F.col(section))
            .otherwise(F.col("stored")[section])
            .alias(section)
            for section, has_update in update_flags.items()
        ],
        action.alias("action"),
        replaced_sections.alias("replaced"),
    )


def field_profile(submissions: DataFrame, field_rules: DataFrame) -> DataFrame:
    """Compute value counts and the minimum and maximum size for each field and JSON type."""
    docs = submissions.select("submission_id", "section", "doc").dropDuplicates(
        ["submission_id"]
    )
    kind, text = F.col("kind"), F.col("text")
    size = (
        F.when(kind == "integer", text.try_cast("long"))
        .when(kind == "string", F.length(text))
        .otherwise(F.col("size"))
    )
    declared_fields = field_rules.select(
        "section", F.col("rule_path").alias("field"), F.lit(True).alias("declared")
    )
    return (
        trees.walk_all_levels(_nullify_unreadable_docs(docs))
        .filter(F.col("trail") != "")
        .groupBy(
            "section", trees.decode_field_path(F.col("trail")).alias("field"), "kind"
        )
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("submission_id").alias("n_docs"),
            F.min(size).alias("low"),
            F.max(size).alias("high"),
        )
        .join(declared_fields, ["section", "field"], "left")
        .fillna(False, "declared")
    )


def revision_changes(submissions: DataFrame) -> DataFrame:
    """Return the leaves added, removed or changed between consecutive parseable submissions.

    Both revisions are paired in one row before flattening, so their leaves are compared in place.
    """
    parseable = REVISIONS.prepare(submissions).filter(
        json_text.is_valid_document(F.col("doc"))
    )
    pair_keys = ["submission_id", "previous_id", "host", "section"]
    paired_docs = (
        REVISIONS.previous(parseable, "older", F.struct("submission_id", "doc"))
        .filter(F.col("older.doc") != F.col("doc"))
        .withColumn("previous_id", F.col("older.submission_id"))
        .select(
            *pair_keys, F.posexplode(F.array("older.doc", "doc")).alias("side", "doc")
        )
    )
    is_leaf = (F.col("trail") != "") & (F.col("size").isNull() | (F.col("size") == 0))
    in_previous = F.min("side") == 0
    in_current = F.max("side") == 1
    return (
        trees.walk_all_levels(paired_docs)
        .filter(is_leaf)
        .groupBy(*pair_keys, "path", "kind", "text")
        .agg(F.when(in_previous != in_current, F.max("side")).alias("side"))
        .filter(F.col("side").isNotNull())
        .groupBy(*pair_keys, "path")
        .agg(
            F.when(~in_previous, "added")
            .when(~in_current, "removed")
            .otherwise("changed")
            .alias("change")
        )
    )
