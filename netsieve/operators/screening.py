"""A validation fast path that accepts most valid documents without parsing them.

Each section's rules are compiled into one regex over the JSON text. The regex is conservative: a
match guarantees validity, and anything unusual, such as an escape sequence in a string or a custom
value type, falls back to full validation. The fast path therefore changes the cost of validation,
but never its result.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions import ipv4
from netsieve.operators.rules import VOCABULARY_TYPES, Rule, RuleBook

# A mapping's pattern embeds its field patterns twice, so deeper rules fall back to full validation.
_MAX_MAPPING_DEPTH = 4

_NOTHING = "(?!)"
_GAP = r"[\s,:]*+"
_CHARACTER = r'[^"\\]'

# Address prefixes of the three RFC 1918 ranges. Other private ranges are rare in a design.
_PRIVATE_START = r"10\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\."

# Patterns for the common form of each built-in type that is serialized as a string.
_STRING_PATTERNS = {
    "string": f"{_CHARACTER}*+",
    "ipv4addr": ipv4.ADDRESS,
    "privipv4addr": f"(?={_PRIVATE_START}){ipv4.ADDRESS}",
    "netmask": ipv4.NETMASK,
}


def is_surely_valid(section: Column, doc: Column, rule_book: RuleBook) -> Column:
    """Check whether well-formed JSON is guaranteed to pass every rule. False is inconclusive."""
    is_match = F.when(doc.isNull(), False)
    for name in rule_book.sections:
        pattern = _SectionPattern(rule_book.only(name)).mapping("")
        is_match = is_match.when(section == name, doc.rlike(rf"\A{_GAP}{pattern}"))
    return is_match.otherwise(False)


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns) or _NOTHING})"


def _is_plain_text(text: str) -> bool:
    """Check whether ``text`` needs no JSON escaping and lowercases by ASCII rules."""
    return bool(re.fullmatch(r"[\w +/:.-]+", text, re.ASCII))


def _bounded_number_pattern(limit: int) -> str:
    """Build a regex that matches the integers from 0 to ``limit``, inclusive."""
    if limit < 0:
        return _NOTHING
    digits = str(limit)
    shorter = f"[0-9]{{0,{len(digits) - 1}}}"
    smaller = [
        f"{digits[:pos]}[0-{int(digit) - 1}][0-9]{{{len(digits) - pos - 1}}}"
        for pos, digit in enumerate(digits)
        if digit != "0"
    ]
    return _any_of([shorter, *smaller, digits]) + "(?![0-9])"


def _integer_pattern(rule: Rule) -> str:
    min_check = (
        ""
        if rule.min_value is None
        else f"(?!{_bounded_number_pattern(rule.min_value - 1)})"
    )
    max_check = (
        ""
        if rule.max_value is None
        else f"(?={_bounded_number_pattern(rule.max_value)})"
    )
    return f"{min_check}{max_check}[0-9]++"


def _repeat_pattern(pattern: str, rule: Rule) -> str:
    """Add a quantifier to ``pattern`` that enforces the rule's length limits."""
    quantifier_limit = 2**31 - 1
    min_count = max(rule.min_length or 0, 0)
    max_count = (
        quantifier_limit
        if rule.max_length is None
        else min(rule.max_length, quantifier_limit)
    )
    return (
        f"{pattern}{{{min_count},{max_count}}}+" if min_count <= max_count else _NOTHING
    )


class _SectionPattern:
    """Regex builder for the values of one section. The patterns assume well-formed JSON."""

    def __init__(self, rule_book: RuleBook):
        self._book = rule_book
        self._rules = {rule.rule_path: rule for rule in rule_book.rules}

    def mapping(self, prefix: str) -> str:
        """Build the regex for a mapping whose fields' rule paths start with ``prefix``."""
        if prefix.count(".") > _MAX_MAPPING_DEPTH:
            return _NOTHING
        entries = {True: [], False: []}
        for path, rule in self._rules.items():
            key = path.removeprefix(prefix)
            if path.startswith(prefix) and "." not in key and not key.endswith("[]"):
                entry = f'"{re.escape(key)}"{_GAP}{self._value(rule)}{_GAP}'
                entries[bool(rule.required)].append(
                    entry if _is_plain_text(key) else _NOTHING
                )
        # Keys are unique, so counting the required entries proves that none is missing.
        optional = f"{_any_of(entries[False])}*+"
        required = _any_of(entries[True])
        return (
            rf"\{{{_GAP}{optional}(?:{required}{optional}){{{len(entries[True])}}}+\}}"
        )

    def _value(self, rule: Rule | None) -> str:
        if rule is None or rule.value_type in self._book.value_types:
            return _NOTHING
        match rule.value_type:
            case "dict":
                return self.mapping(f"{rule.rule_path}.")
            case "list":
                element = self._value(self._rules.get(f"{rule.rule_path}[]"))
                return rf"\[{_GAP}{_repeat_pattern(f'(?:{element}{_GAP})', rule)}\]"
            case "integer":
                return _integer_pattern(rule)
            case "boolean":
                return "(?:true|false)"
        has_length_limit = rule.min_length is not None or rule.max_length is not None
        length_check = (
            f'(?={_repeat_pattern(_CHARACTER, rule)}")' if has_length_limit else ""
        )
        return f'"{length_check}{self._string(rule.value_type)}"'

    def _string(self, value_type: str | None) -> str:
        if value_type not in VOCABULARY_TYPES:
            return _STRING_PATTERNS.get(value_type, _NOTHING)
        terms = self._book.vocabularies.get(VOCABULARY_TYPES[value_type], ())
        plain_terms = [
            term
            for term in sorted(terms)
            if _is_plain_text(term) and term == term.lower()
        ]
        return f"(?i:{_any_of(map(re.escape, plain_terms))})"
