"""Parse, validate and export intent files: one directory per host, one YAML file per section."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.functions import json_text, yaml_text, yaml_writing
from netsieve.operators import validation
from netsieve.operators.rules import RuleBook
from netsieve.operators.totals import LEVEL, rollup
from netsieve.schemas import SECTION_TYPES

FAILURE_EXIT_CODE = 123
CHECK_KEY = ["host", "section"]
MAX_FILE_NAME_BYTES = 255

# yml/HOST/HOST_SECTION.yml holds one section; yml/HOST/HOST.yml holds all, combined manually.
_FILE_PATH = r"\Ayml/([^/]+)/\1(?:_([^/]+))?\.yml\z"

# Design fields that hold an address, which may also be written as a single number.
_ADDRESS_FIELDS = ("area", "rid", "ip", "ipv4")


def _build_file_path(host: Column, section: Column) -> Column:
    stem = F.concat_ws("_", host, section)
    return F.concat(F.lit("yml/"), host, F.lit("/"), stem, F.lit(".yml"))


def identify(files: DataFrame, pattern: str = _FILE_PATH) -> DataFrame:
    """Filter to section files and combined files, adding host and section (null if combined)."""
    section = F.regexp_extract("file_path", pattern, 2)
    return files.filter(F.col("file_path").rlike(pattern)).select(
        "file_path",
        F.regexp_extract("file_path", pattern, 1).alias("host"),
        F.when(section != "", section).alias("section"),
        "text",
    )


def decode(files: DataFrame) -> DataFrame:
    """Replace the YAML ``text`` with the JSON string ``doc``, or a ``parse_error`` on failure.

    ``well_formed`` and ``repeated_key_lines`` hold the parser metadata needed for linting.
    """
    decoded = files.withColumn("_yaml", yaml_text.decode(F.col("text")))
    return decoded.select(*files.drop("text").columns, "_yaml.*")


def _validated_path_pattern(rule_book: RuleBook) -> str:
    sections = "|".join(map(re.escape, rule_book.sections))
    return rf"(?s)\Ayml/(.*)/\1_({sections})\.yml\z"


def file_has_rules(rule_book: RuleBook) -> Column:
    """Return a predicate matching the files that ``decode_files_with_rules`` decodes."""
    return F.col("file_path").rlike(_validated_path_pattern(rule_book))


def decode_files_with_rules(files: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Decode the files of sections that have validation rules, accepting any host name."""
    return decode(identify(files, _validated_path_pattern(rule_book)))


def with_document_stats(docs: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and scalar and string counts to decoded files."""
    collapsed_json = json_text.collapse_strings(F.col("doc"))
    string_pattern = '"(?!:)'
    non_string_pattern = r'[^"\[\]{}:,]++'
    return docs.select(
        "file_path",
        "host",
        "section",
        F.col("doc").isNotNull().alias("readable"),
        "doc",
        F.regexp_count(collapsed_json, F.lit(f"{string_pattern}|{non_string_pattern}"))
        .cast("long")
        .alias("n_values"),
        F.regexp_count(collapsed_json, F.lit(string_pattern))
        .cast("long")
        .alias("n_strings"),
        "parse_error",
    )


def _path_error() -> Column:
    host = F.col("host")
    return (
        F.when(host.isNull() | (host == ""), "the name is empty")
        .when(host.isin(".", ".."), "the name stands for another folder")
        .when(host.contains("/"), "the name holds a slash")
    )


def _file_system_error() -> Column:
    max_suffix_length = len(f"_{max(SECTION_TYPES, key=len)}.yml")
    is_too_long = F.octet_length("host") + max_suffix_length > MAX_FILE_NAME_BYTES
    return F.when(F.col("host").contains("\0"), "the name holds a null character").when(
        is_too_long, "the name is too long for a file system"
    )


def find_invalid_host_names(designs: DataFrame, on_disk: bool) -> DataFrame:
    """Return hosts whose names are invalid in a path, with the ``reason``.

    If ``on_disk`` is set, also check file system naming restrictions.
    """
    reason = F.coalesce(_path_error(), F.when(F.lit(on_disk), _file_system_error()))
    return designs.select("host", reason.alias("reason")).filter(F.isnotnull("reason"))


def filter_writable_files(files: DataFrame) -> DataFrame:
    """Return the exported files whose names are valid on a file system."""
    return files.filter(_file_system_error().isNull())


def export_designs(designs: DataFrame) -> DataFrame:
    """Render each design as a file per non-null section plus a combined file, without a shuffle."""

    def render_file(section: str | None) -> Column:
        fields = [
            designs.schema[name] for name in ([section] if section else SECTION_TYPES)
        ]
        text = yaml_writing.document(fields, _ADDRESS_FIELDS)
        file_struct = F.struct(
            F.lit(section).cast("string").alias("section"), text.alias("text")
        )
        return F.when(F.isnotnull(section), file_struct) if section else file_struct

    return (
        designs.filter(_path_error().isNull())
        .select("host", F.inline(F.array(*map(render_file, [*SECTION_TYPES, None]))))
        .filter(F.isnotnull("text"))
        .select(
            _build_file_path(F.col("host"), F.col("section")).alias("file_path"), "text"
        )
    )


def with_export_stats(files: DataFrame) -> DataFrame:
    """Add host, section, and scalar and string counts without decoding the files."""
    counters = {
        "n_values": yaml_writing.count_scalars,
        "n_strings": yaml_writing.count_strings,
    }
    return identify(files).withColumns(
        {name: fn(F.col("text")) for name, fn in counters.items()}
    )


def declared_sections(hosts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per host and distinct non-null declared section."""
    sections = F.explode(F.array_distinct("conf_sections")).alias("section")
    return hosts.select("host", *columns, sections).filter(F.col("section").isNotNull())


def validate_declared_sections(
    hosts: DataFrame, docs: DataFrame, rule_book: RuleBook, *columns: str
) -> DataFrame:
    """Return ``findings`` per host and declared section with rules. A missing file is a finding.

    Files are validated before the inventory join to avoid shuffling documents.
    ``columns`` are passed through from ``hosts``.
    """
    declared = declared_sections(hosts, *columns).filter(
        F.col("section").isin(rule_book.sections)
    )
    results = validation.validate_documents(
        docs.select(*CHECK_KEY, "parse_error", "doc"), rule_book
    )
    missing_file_findings = F.array(
        validation.make_finding(F.lit(""), "missing_document")
    )
    return declared.join(results, CHECK_KEY, "left").withColumn(
        "findings", F.coalesce("findings", missing_file_findings)
    )


def explode_findings(checks: DataFrame) -> DataFrame:
    """Explode the output of ``validate_declared_sections`` into one row per finding."""
    return checks.select(*CHECK_KEY, F.inline("findings"))


def unreadable_files(checks: DataFrame) -> DataFrame:
    """Return the unparseable files from ``validate_declared_sections``, with the ``reason``."""
    path = _build_file_path(F.col("host"), F.col("section")).alias("file_path")
    reason = F.col("parse_error").alias("reason")
    return checks.filter(F.isnotnull("parse_error")).select(path, *CHECK_KEY, reason)


def count_per_host(checks: DataFrame) -> DataFrame:
    """Count the checks and findings for each checked host."""
    return checks.groupBy("host").agg(
        F.count("*").alias("n_checks"), F.sum(F.size("findings")).alias("n_findings")
    )


def release_gate(hosts: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute pass/fail status for each network and the fleet. A scope without checks passes."""
    host_counts = hosts.select("host", "network").join(
        count_per_host(checks), "host", "left"
    )
    scope_totals = rollup(
        host_counts,
        ["network"],
        F.count("n_checks").alias("n_hosts"),
        F.coalesce(F.sum("n_checks"), F.lit(0)).alias("n_checks"),
        F.count_if(F.col("n_findings") > 0).alias("n_failed"),
    )
    passed = F.col("n_failed") == 0
    return scope_totals.withColumnRenamed(LEVEL, "scope").withColumns(
        {"passed": passed, "exit_code": F.when(passed, 0).otherwise(FAILURE_EXIT_CODE)}
    )


def rank_finding_hotspots(checks: DataFrame) -> DataFrame:
    """Count findings and hosts per section, field and rule, ranked by host count in each section.

    ``checks`` is read twice.
    """
    hotspots = (
        explode_findings(checks)
        .groupBy(
            "section",
            F.regexp_replace("path", r"\[[0-9]+\]", "[]").alias("field"),
            "rule",
        )
        .agg(
            F.count("*").alias("n_findings"), F.count_distinct("host").alias("n_hosts")
        )
    )
    # Unknown keys can create unboundedly many groups, so rank the few distinct host counts instead.
    rank_window = Window.partitionBy("section").orderBy(F.desc("n_hosts"))
    ranks = (
        hotspots.groupBy("section", "n_hosts")
        .count()
        .withColumn(
            "section_rank", F.sum("count").over(rank_window) - F.col("count") + 1
        )
        .join(checks.groupBy("section").agg(F.count("*").alias("n_checked")), "section")
    )
    return hotspots.join(ranks, ["section", "n_hosts"]).select(
        *hotspots.columns,
        (F.col("n_hosts") / F.col("n_checked")).alias("host_share"),
        "section_rank",
    )


def rule_change_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the results of ``validate_declared_sections`` under two rule books."""

    def build_finding_keys(name: str) -> Column:
        return F.transform(
            "findings", lambda x: F.concat_ws(" ", x.rule, x.path)
        ).alias(name)

    n_before = F.size("before").cast("long")
    n_after = F.size("after").cast("long")
    effect = (
        F.when((n_before == 0) & (n_after == 0), "passes")
        .when(n_before == 0, "breaks")
        .when(n_after == 0, "fixes")
        .otherwise("fails")
    )
    return (
        before.select(*CHECK_KEY, build_finding_keys("before"))
        .join(after.select(*CHECK_KEY, build_finding_keys("after")), CHECK_KEY)
        .select(
            *CHECK_KEY,
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            F.size(F.array_except("after", "before")).cast("long").alias("n_new"),
            effect.alias("effect"),
        )
    )


def match_files(hosts: DataFrame, files: DataFrame) -> DataFrame:
    """Classify expected files as 'found', 'empty' or 'missing', and other files as 'unclaimed'."""
    # A null section represents the host's optional combined file.
    sections = F.array_union(
        F.coalesce("conf_sections", F.array()), F.array(F.lit(None))
    )
    expected_files = hosts.select(
        "host", F.explode(sections).alias("section")
    ).withColumn("file_path", _build_file_path(F.col("host"), F.col("section")))
    actual_files = files.select(
        "file_path",
        F.when(F.col("text") != "", "found").otherwise("empty").alias("state"),
    )
    is_unclaimed = F.col("host").isNull()
    status = F.when(is_unclaimed, "unclaimed").otherwise(
        F.coalesce("state", F.lit("missing"))
    )
    return (
        expected_files.join(actual_files, "file_path", "full")
        .filter(is_unclaimed | F.col("section").isNotNull())
        .select("file_path", "host", "section", status.alias("status"))
    )


def combined_drift(files: DataFrame) -> DataFrame:
    """Compare each combined file with its host's section files, returning a status per section."""
    host_files = identify(files)
    is_combined = F.col("section").isNull()
    sections = list(SECTION_TYPES)
    # Drop hosts without a combined file first: the semi join is cheaper than decoding their files.
    files_to_compare = host_files.filter(
        is_combined | F.col("section").isin(sections)
    ).join(host_files.filter(is_combined).select("host"), "host", "left_semi")
    digests = yaml_text.value_digests(F.col("text"))
    exploded_digests = (
        files_to_compare.withColumns({"is_combined": is_combined, "digests": digests})
        .withColumn(
            "section",
            F.explode(
                F.when(is_combined, F.lit(sections)).otherwise(F.array("section"))
            ),
        )
        .withColumn("digest", F.col("digests")[F.col("section")])
    )
    combined_digest = F.max(F.when(F.col("is_combined"), F.col("digest")))
    section_digest = F.max(F.when(~F.col("is_combined"), F.col("digest")))
    status = (
        F.when(F.count("digests") < F.count("*"), "unreadable")
        .when(combined_digest.isNull() & section_digest.isNull(), "absent")
        .when(section_digest.isNull(), "only_combined")
        .when(combined_digest.isNull(), "only_section")
        .when(combined_digest == section_digest, "equal")
        .otherwise("different")
    )
    return exploded_digests.groupBy(CHECK_KEY).agg(status.alias("status"))
