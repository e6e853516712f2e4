"""Load, lint, reconcile and export raw YAML files for intent and proposed rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import secrets
from netsieve.operators import credentials, intent_files, lint, rules
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.folders import INTENT_ROOT, write_text_files
from netsieve.sources.results import Results


def section_scan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse the intent files once into JSON documents, keeping rows for malformed files.

    Overwrites the ``intent_documents`` table, partitioned by section.
    """
    files = intent_files.identify(Fleet(spark, source).intent_files)
    documents = intent_files.with_document_stats(intent_files.decode(files))
    return (
        Results(spark, out_dir)
        .table("intent_documents")
        .replace(documents, ["section"])
    )


def lint_intent_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    file_pattern: str = "*.yml",
) -> DataFrame:
    """Find YAML syntax errors, duplicate keys and formatting issues in host intent files.

    Overwrites the ``lint_findings`` table. For a folder source, also writes matching files outside
    the host folders to ``unlinted_files``, and raises ``ValueError`` if those are the only matches.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    files = lint.in_host_folders(fleet.intent_files, file_pattern)
    if fleet.locations.intent:
        unlinted_files = lint.outside_host_folders(fleet.intent_files, file_pattern)
        if files.isEmpty() and not unlinted_files.isEmpty():
            raise ValueError(
                "no matching file lies in a host's folder: is the layout as declared?"
            )
        results.table("unlinted_files").replace(unlinted_files)
    return results.table("lint_findings").replace(lint.lint(files))


def export_intent_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_tree: bool = False,
) -> DataFrame:
    """Export the approved designs as per-section and combined YAML files.

    Overwrites the ``intent_files`` table and ``unexported_hosts``, which lists hosts whose names
    are not valid folder names. With ``as_tree``, also publishes the files as the latest version of
    ``working_copy``. Each version is a new folder, so removed hosts and sections leave no stale
    files.
    """
    designs = Fleet(spark, source).designs
    results = Results(spark, out_dir)
    results.table("unexported_hosts").replace(
        intent_files.find_invalid_host_names(designs, on_disk=as_tree)
    )
    stored = results.table("intent_files").replace(intent_files.export_designs(designs))
    files = intent_files.with_export_stats(stored)
    if as_tree:
        relative_path = F.substr("file_path", F.lit(len(INTENT_ROOT) + 1))
        tree = intent_files.filter_writable_files(files).withColumn(
            "file_path", relative_path
        )
        results.versions("working_copy").publish(
            lambda folder: write_text_files(tree, folder)
        )
    return files


def credential_scan(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    markers: Sequence[str] = secrets.MARKERS,
) -> DataFrame:
    """Locate credentials in inventory, intent and config files without exposing their values.

    A key or config token is sensitive if it contains the words of one of the ``markers``.
    ``n_files`` counts the files that share a credential, and unparseable YAML is reported as
    'unscanned'. If the source has no tables, only the given folders are scanned. Overwrites the
    ``credential_findings`` table.
    """
    source_findings = []
    for name, files in Fleet(spark, source).raw_files().items():
        is_yaml = name != "config_files"
        file = F.col("file_path" if is_yaml else "config_id").cast("string")
        texts = files.select(F.lit(name).alias("source"), file.alias("file"), "text")
        scan = credentials.in_yaml_files if is_yaml else credentials.in_configs
        source_findings.append(scan(texts, markers))
    findings = credentials.with_file_counts(
        reduce(DataFrame.unionByName, source_findings)
    )
    return Results(spark, out_dir).table("credential_findings").replace(findings)


def match_host_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Match declared sections to files, flagging missing files and files that no check reads."""
    fleet = Fleet(spark, source)
    return intent_files.match_files(fleet.hosts, fleet.intent_files)


def combined_document_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find manually combined device documents that have drifted from the section files."""
    return intent_files.combined_drift(Fleet(spark, source).intent_files)


def rule_scan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested schema files of each proposed revision into one rule per field.

    Overwrites the ``proposed_rules`` and ``unreadable_schema_files`` tables. Each revision's rows
    in ``proposed_rules`` form a rule table for ``RuleBook.from_tables``.
    """
    results = Results(spark, out_dir)
    schemas = materialize(
        rules.decode_schema_files(Fleet(spark, source).table("schema_files"))
    )
    unreadable = schemas.select(
        "file_path", F.col("parse_error").alias("reason")
    ).dropna()
    results.table("unreadable_schema_files").replace(unreadable)
    return results.table("proposed_rules").replace(rules.flatten_rules(schemas))


def allowed_values_scan(spark: SparkSession, source: Source) -> DataFrame:
    """List the terms of each proposed vocabulary, flagging those that are new or can never match.

    Validation lowercases values before lookup, so a term with uppercase letters never matches.
    """
    fleet = Fleet(spark, source)
    proposed = rules.flatten_vocabularies(
        rules.decode_schema_files(fleet.table("schema_files"))
    )
    current_terms = (
        fleet.table("allowed_values").distinct().withColumn("is_listed", F.lit(True))
    )
    return proposed.join(current_terms, ["vocabulary", "term"], "left").select(
        *proposed.columns,
        (F.col("term") == F.lower("term")).alias("can_match"),
        F.isnotnull("is_listed").alias("in_force"),
    )
