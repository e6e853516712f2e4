"""Lint YAML files and report syntax and formatting issues by line."""

import fnmatch
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, yaml_text

MAX_LINE_LENGTH = 80
WARNING_RULES = ("document-start",)

_IN_HOST_FOLDER = r"\Ayml/[^/]+/[^/]+\z"


def _filter_by_file_name(files: DataFrame, file_pattern: str) -> DataFrame:
    name = F.substring_index("file_path", "/", -1)
    return files.filter(name.rlike(rf"\A{fnmatch.translate(file_pattern)}"))


def in_host_folders(files: DataFrame, file_pattern: str) -> DataFrame:
    """Return the files directly inside a host folder whose names match the glob pattern."""
    return _filter_by_file_name(files, file_pattern).filter(
        F.col("file_path").rlike(_IN_HOST_FOLDER)
    )


def outside_host_folders(files: DataFrame, file_pattern: str) -> DataFrame:
    """Return the paths of matching files that are not directly inside a host folder."""
    paths = _filter_by_file_name(files, file_pattern).select("file_path")
    return paths.filter(~F.col("file_path").rlike(_IN_HOST_FOLDER))


def host_folder() -> Column:
    """Extract the parent folder name of a file returned by ``in_host_folders``."""
    return F.split_part("file_path", F.lit("/"), F.lit(2))


def _matching_line_numbers(predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform("lines", lambda line, pos: F.when(predicate(line), pos + 1))
    )


def _syntax_lines(
    well_formed: Column, duplicate_key_lines: Column
) -> dict[str, Column]:
    return {
        "syntax": F.when(~well_formed, F.array(F.lit(0))),
        "key-duplicates": duplicate_key_lines,
    }


def _explode_lint_issues(
    files: DataFrame, lines_by_rule: dict[str, Column]
) -> DataFrame:
    issues = F.map_from_arrays(
        F.lit(list(lines_by_rule)), F.array(*lines_by_rule.values())
    )
    level = F.when(F.col("rule").isin(*WARNING_RULES), "warning").otherwise("error")
    by_rule = files.select("file_path", F.explode(issues).alias("rule", "numbers"))
    line = F.explode("numbers").alias("line")
    return by_rule.select("file_path", line, "rule", level.alias("level"))


def find_syntax_issues(decoded: DataFrame) -> DataFrame:
    """Return the ``lint`` issues that require a parser, for files that are already decoded."""
    return _explode_lint_issues(
        decoded, _syntax_lines(F.col("well_formed"), F.col("repeated_key_lines"))
    )


def lint(
    files: DataFrame,
    max_line_length: int = MAX_LINE_LENGTH,
    is_decoded: Column | None = None,
) -> DataFrame:
    """Return one row (file_path, line, rule, level) per issue. Syntax errors use line 0.

    Files matching ``is_decoded`` are not parsed again, so their ``find_syntax_issues`` rows are
    omitted.
    """
    text, decoded = F.col("text"), F.col("decoded")
    to_parse = text if is_decoded is None else F.when(~is_decoded, text)
    preamble = F.regexp_extract(
        config_text.with_leading_newlines(text),
        r"\A(?:\n[ \t]*+(?:#[^\n]*+)?(?![^\n]))*+",
        0,
    )
    n_preamble_lines = F.regexp_count(preamble, F.lit("\n"))
    missing_doc_start = ~F.get("lines", n_preamble_lines).startswith("---")
    lines_by_rule = {
        "trailing-spaces": _matching_line_numbers(
            lambda line: line.endswith(" ") | line.endswith("\t")
        ),
        "line-length": _matching_line_numbers(
            lambda line: F.length(line) > max_line_length
        ),
        "new-line-at-end-of-file": F.when(
            ~text.endswith("\n"), F.array(F.size("lines"))
        ),
        "document-start": F.when(missing_doc_start, F.array(n_preamble_lines + 1)),
        **_syntax_lines(decoded["well_formed"], decoded["repeated_key_lines"]),
    }
    parsed_cols = {
        "lines": config_text.lines(text),
        "decoded": yaml_text.decode(to_parse),
    }
    return _explode_lint_issues(
        files.filter(text != "").withColumns(parsed_cols), lines_by_rule
    )
