"""Parse IOS-style configuration text into lines, words and blocks.

Lines end at newlines, and words are separated by one or more spaces. A block is an unindented line
(its header) and the indented lines directly after it (its body).
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^ \n]++"
LINE_END = r" *+(?![^\n])"


def words_pattern(line: str) -> str:
    """Build a regex that matches the words of a line, separated by one or more spaces."""
    return " +".join(map(re.escape, line.split()))


def with_leading_newlines(text: Column) -> Column:
    """Convert CRLF to LF and prepend a newline, so that regexes can anchor on every line start."""
    normalized = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.concat(F.lit("\n"), normalized)


def line_count(text: Column) -> Column:
    """Count the lines, returning 0 for null. A trailing newline does not start a new line."""
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    n_unterminated = (~text.endswith("\n")).cast("long")
    return F.when(text != "", n_newlines + n_unterminated).otherwise(0)


def lines(text: Column) -> Column:
    """Split text into lines, without line endings."""
    return F.slice(
        F.split(with_leading_newlines(text), "\n"),
        F.lit(2),
        line_count(text).cast("int"),
    )


def normalize_whitespace(text: Column) -> Column:
    """Apply ``with_leading_newlines``, then collapse repeated spaces and trim each line."""
    collapsed = F.regexp_replace(with_leading_newlines(text), "  +", " ")
    return F.rtrim(
        F.replace(
            F.replace(collapsed, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")
        )
    )


def without_spaces(name: Column) -> Column:
    """Normalize an interface name by removing spaces: ``Loopback 0`` becomes ``Loopback0``."""
    return F.replace(name, F.lit(" "))


def extract_blocks(text: Column, header: str) -> Column:
    """Extract the blocks whose header fully matches a regex, with a newline before each line."""
    return F.regexp_extract_all(
        with_leading_newlines(text), F.lit(rf"\n{header}{LINE_END}(?:\n [^\n]*+)*+"), 0
    )


def all_matches(text: Column, pattern: str) -> Column:
    """Return the first capture group of every match of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def last_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the last match of ``pattern``, or null if there is none."""
    return F.try_element_at(all_matches(text, pattern), F.lit(-1))


def declared_hostname(text: Column) -> Column:
    """Extract NAME from the last unindented ``hostname NAME`` line, or null if there is none."""
    return last_match(with_leading_newlines(text), rf"\nhostname +({WORD}){LINE_END}")


def resolve_hostname(text: Column, file_name: Column) -> Column:
    """Return the lowercased hostname of a config file, falling back to the file name's stem."""
    stem = F.regexp_replace(file_name, r"\.[^.]*\z", "")
    return F.lower(F.coalesce(declared_hostname(text), stem))


def content_digest(text: Column) -> Column:
    """Hash text with SHA-256, ignoring comments, blank lines, trailing spaces and line endings."""
    trimmed = F.regexp_replace(
        with_leading_newlines(text), r" (?![^ \n])(?<!  ) *+(?![^\n])", ""
    )
    return F.unhex(
        F.sha2(F.regexp_replace(trimmed, r"\n(?:![^\n]*+)?(?![^\n])", ""), 256)
    )
