"""Validate JSON documents against a rule book.

Documents that fail a fast pre-check are flattened to one row per value within their partition, and
each value is joined to its rule. Only findings are shuffled. Findings never include the value,
since values may be secrets.
"""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions.arrays import evaluate_once
from netsieve.operators import screening, trees
from netsieve.operators.rules import LIMIT_KEYS, Rule, RuleBook, Value
from netsieve.small_tables import create_small_df

# Error message template for each validation rule. {} is the rule's type or limit.
MESSAGES = {
    "missing_document": "file not found",
    "parse_error": "unreadable document",
    "unknown": "unknown field",
    "required": "required field",
    "nullable": "null value not allowed",
    "type": "must be of {} type",
    "min": "min value is {}",
    "max": "max value is {}",
    "minlength": "min length is {}",
    "maxlength": "max length is {}",
}
STRUCTURE_RULES = ("parse_error", "unknown", "required", "nullable")
TYPE_RULES = ("type",)
LIMIT_RULES = ("min", "max", "minlength", "maxlength")

_RULE_TABLE = """section string, trail string, value_type string, min_value bigint,
    max_value bigint, min_length bigint, max_length bigint, required_keys array<string>"""


def make_finding(path: Column, rule: str, detail_col: str | None = None) -> Column:
    """Build a ``struct<path, rule, message>``. ``detail_col`` fills the message placeholder."""
    prefix, _, suffix = MESSAGES[rule].partition("{}")
    message = (
        F.concat(F.lit(prefix), detail_col, F.lit(suffix))
        if detail_col
        else F.lit(prefix)
    )
    return F.struct(
        path.alias("path"), F.lit(rule).alias("rule"), message.alias("message")
    )


def validation_status(findings: Column) -> Column:
    """Return 'PASSED' if the findings array is empty, otherwise 'FAILED'."""
    return F.when(F.size(findings) == 0, "PASSED").otherwise("FAILED")


def _rules_by_encoded_path(book: RuleBook) -> dict[tuple[str, str], Rule]:
    root_rules = {(section, ""): Rule(section, "", "dict") for section in book.sections}
    return root_rules | {
        (rule.section, trees.encode_field_path(rule.rule_path)): rule
        for rule in book.rules
    }


def _rule_table(spark: SparkSession, rules: dict[tuple[str, str], Rule]) -> DataFrame:
    """Build a lookup table with one row per rule, including each mapping's required child keys."""
    required_keys = defaultdict(list)
    for (section, encoded_path), rule in rules.items():
        if rule.required and not encoded_path.endswith(trees.ITEM_SEPARATOR):
            parent, _, key = encoded_path.rpartition(trees.KEY_SEPARATOR)
            required_keys[section, parent].append(key)
    rows = [
        (
            *rule_key,
            rule.value_type,
            *(getattr(rule, limit) for limit in LIMIT_KEYS),
            required_keys[rule_key],
        )
        for rule_key, rule in rules.items()
    ]
    return create_small_df(spark, rows, _RULE_TABLE)


def _prescreen_documents(docs: DataFrame, book: RuleBook) -> DataFrame:
    """Flag documents that pass the pre-check as ``_cleared`` and set their text to null."""
    passes_precheck = screening.is_surely_valid(F.col("section"), F.col("doc"), book)
    return docs.select(
        "*", evaluate_once(passes_precheck.alias("_cleared"))
    ).withColumn("doc", F.when(~F.col("_cleared"), F.col("doc")))


def _values_with_rules(docs: DataFrame, book: RuleBook) -> DataFrame:
    """Left join each value to its rule, flattening only containers of the expected type."""
    rules = _rules_by_encoded_path(book)
    containers = {
        kind: [rule_key for rule_key, rule in rules.items() if rule.value_type == kind]
        for kind in ("list", "dict")
    }
    container_depths = [
        encoded_path.count(trees.KEY_SEPARATOR)
        + encoded_path.count(trees.ITEM_SEPARATOR)
        for _, encoded_path in containers["list"] + containers["dict"]
    ]
    values = trees.walk(
        docs,
        depth=max(container_depths, default=0) + 1,
        enter=lambda kind: F.concat("section", "trail").isin(
            list(map("".join, containers[kind]))
        ),
    )
    rule_table = F.broadcast(_rule_table(docs.sparkSession, rules))
    return values.join(rule_table, ["section", "trail"], "left")


def _has_wrong_type(book: RuleBook) -> Column:
    value = Value(F.col("kind"), F.col("text"))
    type_mismatch = F.when(F.col("trail") == "", False)
    for name, check in book.type_checks().items():
        type_mismatch = type_mismatch.when(
            F.col("value_type") == name, ~check(value).eqNullSafe(True)
        )
    return type_mismatch.otherwise(False)


def _limit_violations() -> dict[str, tuple[str, Column]]:
    """Map each limit rule to its limit column name and violation predicate."""
    kind, text = F.col("kind"), F.col("text")
    # An integer that overflows the decimal is outside every limit, so truncating it is safe.
    number = F.when(
        kind == "integer", F.left(text, F.lit(30)).try_cast("decimal(30, 0)")
    )
    length = F.when(kind == "string", F.length(text)).when(
        kind == "list", F.col("size")
    )
    return {
        "min": ("min_value", F.col("min_value") > number),
        "max": ("max_value", F.col("max_value") < number),
        "minlength": ("min_length", F.col("min_length") > length),
        "maxlength": ("max_length", F.col("max_length") < length),
    }


def _explode_findings_outer(docs: DataFrame, book: RuleBook) -> DataFrame:
    """Return one row per finding, keeping null findings so every document has at least one row."""
    path = F.col("path")
    is_root = F.col("trail") == ""
    has_no_rule = F.isnull("required_keys")
    is_null = F.col("kind") == "null"
    is_key = ~is_root & ~F.col("trail").endswith(trees.ITEM_SEPARATOR)
    missing_keys = F.when(
        F.size("required_keys") > 0, F.array_except("required_keys", "keys")
    )
    type_mismatch = _has_wrong_type(book)
    limits = _limit_violations()

    def make_required_finding(key: Column) -> Column:
        return make_finding(F.concat_ws(".", F.when(~is_root, path), key), "required")

    limit_findings = [
        F.when(violated, make_finding(path, rule, limit_col))
        for rule, (limit_col, violated) in limits.items()
    ]
    value_findings = (
        F.when(F.col("_cleared"), None)
        .when(has_no_rule, F.array(F.when(is_key, make_finding(path, "unknown"))))
        .when(F.isnull("kind"), F.array(make_finding(path, "parse_error")))
        .when(is_null, F.array(make_finding(path, "nullable")))
        .when(type_mismatch, F.array(make_finding(path, "type", "value_type")))
        .when(F.isnotnull("keys"), F.transform(missing_keys, make_required_finding))
        .otherwise(F.array(*limit_findings))
    )
    # Nearly all values are valid. This filter uses codegen and drops them before findings are built.
    error_conditions = [has_no_rule, is_null, type_mismatch, F.size(missing_keys) > 0]
    is_root_or_invalid = reduce(
        or_,
        [is_root, *error_conditions, *(violated for _, violated in limits.values())],
    )
    return (
        _values_with_rules(_prescreen_documents(docs, book), book)
        .filter(is_root_or_invalid)
        .select(
            *docs.drop("doc").columns, F.explode_outer(value_findings).alias("finding")
        )
    )


def findings(docs: DataFrame, book: RuleBook) -> DataFrame:
    """Return one row per violation with its path, rule, message and the document's other columns.

    ``docs`` must have ``section`` and the JSON string ``doc``, which is null if it was unreadable.
    Sections without rules are skipped. A null or a type mismatch skips the remaining checks for
    that value and its descendants.
    """
    docs_with_rules = docs.filter(F.col("section").isin(book.sections))
    violations = _explode_findings_outer(docs_with_rules, book).filter(
        F.col("finding").isNotNull()
    )
    return violations.select("*", "finding.*").drop("finding")


def validate_documents(
    docs: DataFrame, book: RuleBook, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per document with a sorted array of ``findings``.

    Documents are deduplicated on all columns except ``doc``. Documents in sections without rules
    are skipped, or returned with null ``findings`` if ``keep_unmatched`` is set.
    """
    has_rules = F.col("section").isin(book.sections)
    return (
        _explode_findings_outer(
            docs if keep_unmatched else docs.filter(has_rules), book
        )
        .groupBy(docs.drop("doc").columns)
        .agg(
            F.when(has_rules, F.sort_array(F.collect_set("finding"))).alias("findings")
        )
    )
