"""Rewrite YAML 1.2 text so that PyYAML, which implements YAML 1.1, parses it correctly.

Each rewrite handles all its matches at once, so runtime is linear in the input size.
"""

import re
import secrets
from bisect import bisect_right
from contextlib import suppress
from itertools import accumulate

try:
    import yaml
except ImportError:
    yaml = None

LINE_BREAK = re.compile(r"\r\n?|\n")

# A placeholder is this prefix plus a code point. It is alphanumeric, so it has no syntactic
# meaning, and random, so the input cannot forge it.
_MARK = f"z{secrets.token_hex(6)}"
_STAND_IN = re.compile(f"{_MARK}([0-9a-f]{{6}})")

# PyYAML treats three extra characters as line breaks, ends anchor names at most punctuation, and
# parses ':' and '?' as indicators at the start of a word. After a quoted key, ':' is an indicator.
_IN_NAME = r"""[^\x00-\x20\x7f-\x9f,\[\]{}'"\\]"""
_MISREAD = re.compile(
    r"""["'\]}]\s++:"""
    rf"|(?P<sign>[&*])(?<![^\s,\[{{:].)(?P<name>{_IN_NAME}+)(?<!:)"
    r"|(?P<character>[\x85\u2028\u2029]|(?::(?<![^\s,\[{].)|\?(?<![^\s,\[{:].))(?=[^\s,\[\]{}]))"
)
_MAY_BE_MISREAD = re.compile(r"[&*?\x85\u2028\u2029]|:\S")
_NOT_IN_OLD_NAME = re.compile(r"[^0-9A-Za-z_-]")

# Tabs are valid as separators, but not as indentation for a line or nested entry.
_KEY_START = r"""(?:"(?:[^"\\\r\n]|\\.)*+"|(?:'[^'\r\n]*+')++|[^\[{"'\r\n])"""
_ENTRY = rf"(?:[-?:]|{_KEY_START}[^\r\n#]*?:)(?:\s|\Z)"
_TAB_OR_BARE_COLON = re.compile(
    r"(?<![^\r\n\ufeff])(?P<lead>(?: |[-?:](?=[ \t]))++)?+(?P<tabs>\t[ \t]*+)"
    rf"(?:(?=[#\r\n]|\Z)|(?(lead)(?!{_ENTRY})|(?!)))"
    r"|(?P<colon>:)(?=[,\]}])"
)
_LINE_OF_TABS = re.compile(r"(?<![^\r\n])\t[ \t]*+(?![^\r\n])")


def loader(text: str):
    """Return the fastest available PyYAML loader for tokens and events."""
    return getattr(yaml, "CBaseLoader", yaml.BaseLoader)(text)


def insert_placeholders(text: str) -> str:
    """Escape characters PyYAML would misparse. Parsed scalars need ``restore_placeholders``."""
    return (
        _MISREAD.sub(_match_to_placeholders, text)
        if _MAY_BE_MISREAD.search(text)
        else text
    )


def restore_placeholders(scalar: str) -> str:
    return _STAND_IN.sub(lambda match: chr(int(match[1], 16)), scalar)


def _match_to_placeholders(spot: re.Match) -> str:
    if not spot.lastgroup:
        return spot[0]
    characters = spot["name"] or spot["character"]
    escaped = _NOT_IN_OLD_NAME.sub(
        lambda match: f"{_MARK}{ord(match[0]):06x}", characters
    )
    return (spot["sign"] or "") + escaped


def normalize_separators(text: str) -> str:
    """Replace separator tabs with spaces and add a space after each ``:`` that has no value.

    Whitespace has no placeholder, so scalars must stay unchanged. They are located by a single
    scan of a copy in which every match has been sanitized.
    """
    text = _LINE_OF_TABS.sub(" ", text)
    parts, sanitized_parts, prev_end = [], [], 0
    for match in _TAB_OR_BARE_COLON.finditer(text):
        start, end = match.span(match.lastgroup)
        separator = " " if (match["lead"] or " ")[-1] != " " else ""
        parts += [text[prev_end:start], text[start:end]]
        sanitized_parts += [text[prev_end:start], "_" if match["colon"] else separator]
        prev_end = end
    if not parts:
        return text

    boundaries = _scalar_boundaries("".join([*sanitized_parts, text[prev_end:], "\n"]))
    end_offsets = list(accumulate(map(len, sanitized_parts)))
    for i in range(1, len(parts), 2):
        is_colon = parts[i] == ":"
        # A bare colon ends its scalar, while separator tabs end where the next scalar starts.
        if bisect_right(boundaries, end_offsets[i] - (not is_colon)) % 2 == 0:
            parts[i] = ": " if is_colon else sanitized_parts[i]
    return "".join([*parts, text[prev_end:]])


def _scalar_boundaries(text: str) -> list[int]:
    """Return alternating scalar start and end offsets. Text after an error counts as one scalar."""
    line_starts = [
        int(text.startswith("\N{BOM}")),
        *(match.end() for match in LINE_BREAK.finditer(text)),
    ]
    marks, token = [], None
    with suppress(yaml.YAMLError):
        for token in iter(loader(text).get_token, None):
            if type(token) is yaml.ScalarToken:
                marks += [token.start_mark, token.end_mark]
    marks += [token.end_mark] if token else []
    return [
        line_starts[min(mark.line, len(line_starts) - 1)] + mark.column
        for mark in marks
    ] or [0]
