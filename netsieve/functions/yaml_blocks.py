"""Fast path for converting block-style YAML, with one key or list item per line, to JSON.

PyYAML spends most of its time building an event and two marks for every key and value. This parser
needs only one regex match per line. It bails out on any error or unusual syntax, such as tabs,
escapes, anchors or multiline values, so it affects decoding performance but never the result.
"""

import re
from collections.abc import Callable

# Characters that YAML forbids, or that some YAML versions treat as whitespace.
_SPECIAL = r"\x00-\x1f\x7f-\x9f\u2028\u2029\ud800-\udfff\ufeff\ufffe\uffff"

# Separator between content lines: usually one newline, but may include spaces and comments.
_LINE_END = rf" *+(?:(?<![^ \n])#[^{_SPECIAL}]*+)?+(?:\r?+\n|\Z)"
_GAP = rf"(?:\n(?= *+[^\s#])|(?:{_LINE_END})++)"

_STRING_KEY = r"(?!(?i:null|true|false):)[A-Za-z_][0-9A-Za-z_./-]{0,127}+"
_SPELLED_AS_JSON = rf'"[^"\\{_SPECIAL}]*+"|\[\]|\{{\}}'
_UNQUOTED = rf"[-+.]?\w(?: *+[^ :#{_SPECIAL}]++)*+"

_START = re.compile(rf"{_GAP}?(?:---{_GAP})?")
# An unsupported line consumes the remaining input and leaves all capture groups empty.
_LINE = re.compile(
    rf"(?!\Z)( *+)(- ++)?+(?:({_STRING_KEY}):(?![^ \r\n]) *+)?+"
    rf"(?:({_SPELLED_AS_JSON})|({_UNQUOTED}))?+{_GAP}|(?s:.+)"
)


def to_json(text: str, encode_unquoted: Callable[[str], str]) -> str | None:
    """Convert a single YAML mapping to compact JSON, or return None if the fast path cannot.

    None does not imply invalid YAML. ``encode_unquoted`` serializes an unquoted scalar as JSON.
    """
    # A mapping's level is twice its indent. Lists add one, as they may share their key's indent.
    level, seen_keys, stack = -1, set(), []
    parts, expects_value = [], True
    for indent, dash, key, value, unquoted in _LINE.findall(
        text, _START.match(text).end()
    ):
        if unquoted:
            value = encode_unquoted(unquoted)
        if not (key or (dash and value)):
            return None

        line_level = 2 * len(indent) + (1 if dash else 0)
        if expects_value and line_level > level:
            stack.append((level, seen_keys))
            level, seen_keys = line_level, set()
            parts.append("[" if dash else "{")
        else:
            if expects_value:
                parts.append("null")
            while line_level < level:
                parts.append(_closing_bracket(level))
                level, seen_keys = stack.pop()
            if line_level != level:
                return None
            parts.append(",")
        if dash and key:
            stack.append((level, seen_keys))
            level, seen_keys = 2 * len(indent + dash), set()
            parts.append("{")

        if key in seen_keys:
            return None
        if key:
            seen_keys.add(key)
        parts.append(f'"{key}":{value}' if key else value)
        expects_value = not value

    if parts[:1] != ["{"]:
        return None
    if expects_value:
        parts.append("null")
    while stack:
        parts.append(_closing_bracket(level))
        level, seen_keys = stack.pop()
    return "".join(parts)


def _closing_bracket(level: int) -> str:
    return "]" if level % 2 else "}"
