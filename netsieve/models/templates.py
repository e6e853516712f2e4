"""Infer shared config templates and extract each device's values for them.

Variable tokens are matched by regex and replaced with placeholders. Blocks with the same resulting
header share a template, made of all lines seen in those blocks. A value shared by nearly all
devices is inlined as a constant, and each line is classified as fixed, optional, repeated or rare.
If a device's value differs from an inlined constant, that line is reported as an override.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, secrets
from netsieve.operators.configs import DEVICE_KEY, current_configs
from netsieve.operators.skew import join_lookup

PLACEHOLDER = "{}"

# Variable tokens are the rest of a line that starts with a free-text keyword, the word after a name
# keyword, and any word containing a digit or a brace.
_FREE_TEXT_KEYWORDS = (" description", "banner motd", "hostname", "ip domain name")
_NAME_KEYWORDS = (
    "route-map",
    "key chain",
    "key-chain",
    "access-group",
    "extended",
    "standard",
)
_AFTER_KEYWORD = "|".join(
    [rf"(?<=\n{start} )[^\n]++" for start in _FREE_TEXT_KEYWORDS]
    + [rf"(?<={keyword} )[^ \n]++" for keyword in _NAME_KEYWORDS]
)
# Match a separator and a value. Checking the preceding letter first skips most keyword lookbehinds.
_LAST_LETTERS = "".join(
    sorted({keyword[-1] for keyword in _FREE_TEXT_KEYWORDS + _NAME_KEYWORDS})
)
_VALUE = rf"([ \n])((?<=[{_LAST_LETTERS}] )(?:{_AFTER_KEYWORD})|[^ \n0-9{{]*+[0-9{{][^ \n]*+)"
_EMPTY_LINE = r"\n *+(?:![^\n]*+)?(?![^\n])"
_EXTRA_SPACES = r" (?![^ \n])(?<=[^ \n] )(?: *+(?![^\n])| *(?= ))"
_LINE_KEY = ["template", "shape"]

# Maximum fraction of outliers for a line to count as fixed or a value as constant.
_OUTLIER_SHARE = 0.05

# Lines in less than this fraction of a template's blocks should be reviewed rather than adopted.
_RARE_SHARE = 0.01


def normalize_config_text(text: Column) -> Column:
    """Prefix each config line with a newline, strip comments, normalize spacing and mask secrets.

    Interface names are normalized to have a space before their number.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(config_text.with_leading_newlines(text), _EMPTY_LINE, ""),
        _EXTRA_SPACES,
        "",
    )
    normalized_text = F.regexp_replace(
        cleaned, r"(interface [A-Za-z-]++)(?=[0-9])", "$1 "
    )
    return secrets.mask_credentials(normalized_text)


def with_placeholders(normalized_text: Column) -> Column:
    """Replace each variable token in normalized config text with a placeholder."""
    return F.regexp_replace(normalized_text, _VALUE, f"$1{PLACEHOLDER}")


def split_blocks(normalized_text: Column) -> Column:
    """Split normalized config text into an array of blocks."""
    return config_text.all_matches(normalized_text, r"\n([^\n]*+(?:\n [^\n]*+)*+)")


def fill_placeholders(line: Column, values: Column) -> Column:
    """Substitute values for the placeholders of a template line, in order."""
    parts = F.split(line, r"\{\}")
    return F.array_join(
        F.zip_with(parts, values, lambda part, value: F.concat_ws("", part, value)), ""
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per current config line, with its ``template``, ``shape`` and ``values``.

    ``shape`` is the line's pattern and ``template`` is the pattern of its block header.
    ``is_first`` marks the first occurrence of each pattern within a block.
    """
    patterns = F.col("shapes")
    # Even long blocks have few distinct patterns, so searching this array is cheap.
    first_positions = F.transform(
        F.array_distinct(patterns),
        lambda pattern: F.array_position(patterns, pattern) - 1,
    )
    lines = F.arrays_zip(
        patterns.alias("shape"), F.split("block.text", "\n").alias("text")
    )
    blocks = F.arrays_zip(
        split_blocks(F.col("text")).alias("text"),
        split_blocks(with_placeholders(F.col("text"))).alias("shape"),
    )
    values = F.regexp_extract_all(F.concat(F.lit("\n"), "line.text"), F.lit(_VALUE), 2)
    return (
        current_configs(files, normalize_config_text(F.col("text")).alias("text"))
        .select(*DEVICE_KEY, F.posexplode(blocks).alias("block_pos", "block"))
        .withColumn("shapes", F.split("block.shape", "\n"))
        .withColumns({"template": patterns[0], "first_places": first_positions})
        .select("*", F.posexplode(lines).alias("line_pos", "line"))
        .select(
            *DEVICE_KEY,
            "block_pos",
            "line_pos",
            "template",
            "line.shape",
            F.array_contains("first_places", F.col("line_pos")).alias("is_first"),
            F.when(F.col("line.shape").contains(PLACEHOLDER), values)
            .otherwise(F.array())
            .alias("values"),
        )
    )


def induce_templates(lines: DataFrame) -> DataFrame:
    """Infer each template ``line``, its ``usage`` and mean ``position`` from ``split_lines`` rows.

    ``fillers`` holds each placeholder's inlined constant, or ``PLACEHOLDER`` if the value varies.
    """
    mode_value = F.max(F.struct("count", "value"))["value"]
    is_constant = (
        F.max("count") >= F.sum("count") * (1 - _OUTLIER_SHARE)
    ) & ~mode_value.contains("{")
    substitutions = (
        lines.select(*_LINE_KEY, F.posexplode("values").alias("slot", "value"))
        .groupBy(*_LINE_KEY, "slot", "value")
        .count()
        .groupBy(*_LINE_KEY, "slot")
        .agg(F.when(is_constant, mode_value).otherwise(PLACEHOLDER).alias("filler"))
        .groupBy(_LINE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "filler")))["filler"].alias(
                "fillers"
            )
        )
    )
    block_counts = (
        lines.filter(F.col("line_pos") == 0)
        .groupBy("template")
        .agg(F.count("*").alias("n_all"))
    )
    line_stats = (
        lines.groupBy(_LINE_KEY)
        .agg(
            F.count_if("is_first").alias("n_blocks"),
            F.count("*").alias("n_lines"),
            F.avg("line_pos").alias("position"),
        )
        .join(substitutions, _LINE_KEY, "left")
        .withColumn("fillers", F.coalesce("fillers", F.array()))
    )
    usage = (
        F.when(F.col("n_blocks") < F.col("n_all") * _RARE_SHARE, "rare")
        .when(F.col("n_lines") > F.col("n_blocks") * (1 + _OUTLIER_SHARE), "repeated")
        .when(F.col("n_blocks") < F.col("n_all") * (1 - _OUTLIER_SHARE), "optional")
        .otherwise("fixed")
    )
    return join_lookup(line_stats, block_counts, ["template"]).select(
        "template",
        "position",
        fill_placeholders(F.col("shape"), F.col("fillers")).alias("line"),
        usage.alias("usage"),
        "n_blocks",
        "shape",
        "fillers",
    )


def match_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each config line to its template line and extract its variable values."""
    variable_values = F.filter(
        "values", lambda value, index: F.get("fillers", index) == PLACEHOLDER
    )
    mismatches = F.zip_with(
        "values",
        "fillers",
        lambda actual, expected: ~expected.isin(actual, PLACEHOLDER),
    )
    is_override = F.array_contains(mismatches, True)
    return join_lookup(lines, templates, _LINE_KEY).select(
        *DEVICE_KEY,
        "block_pos",
        "line_pos",
        "template",
        F.when(is_override, F.col("shape")).otherwise(F.col("line")).alias("line"),
        F.when(is_override, "override").otherwise(F.col("usage")).alias("usage"),
        "n_blocks",
        F.when(is_override, F.col("values"))
        .otherwise(variable_values)
        .alias("slot_values"),
    )
