"""Convert YAML to JSON text, the only ingestion step with no built-in Spark function.

PyYAML parses the syntax. It follows YAML 1.1, where ``yes`` is a boolean and ``010`` is eight, so
types are resolved here using the YAML 1.2 core schema instead. Syntax specific to 1.2 is rewritten
for PyYAML, which parses each input at most twice. Simple block-style YAML bypasses PyYAML through
the ``yaml_blocks`` fast path.
"""

import hashlib
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from enum import Enum, auto
from functools import lru_cache, partial
from itertools import accumulate
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from netsieve.functions import yaml_blocks, yaml_spelling
from netsieve.functions.yaml_spelling import LINE_BREAK, yaml
from netsieve.session import ship_package

# Aliases can expand a few lines into gigabytes. Input is rejected if alias expansion adds more
# characters than this session setting allows.
ALIAS_LIMIT_SETTING = "spark.netsieve.maxAliasChars"
MAX_ALIAS_CHARS = 64 * 2**20

_DECODED = pa.struct(
    [
        ("doc", pa.string()),
        ("parse_error", pa.string()),
        ("well_formed", pa.bool_()),
        ("repeated_key_lines", pa.list_(pa.int64())),
    ]
)
_MEMBER = pa.struct(
    dict.fromkeys(["name", "json", "identity"], pa.string())
    | {"has_string_key": pa.bool_()}
)

# Unquoted scalars that the core schema resolves to non-string types. JSON has no literals for
# infinity or NaN, so they are encoded as floats outside the range of a double.
_WORDS = {
    **dict.fromkeys(["", "~", "null", "Null", "NULL"], "null"),
    **dict.fromkeys(["true", "True", "TRUE"], "true"),
    **dict.fromkeys(["false", "False", "FALSE"], "false"),
    **dict.fromkeys([".inf", ".Inf", ".INF", "+.inf", "+.Inf", "+.INF"], "1e999"),
    **dict.fromkeys(["-.inf", "-.Inf", "-.INF"], "-1e999"),
    **dict.fromkeys([".nan", ".NaN", ".NAN"], "9e999"),
}
_NUMBER = re.compile(
    r"(?P<decimal>[-+]?[0-9]+)|(?P<prefixed>0o[0-7]+|0x[0-9a-fA-F]+)"
    r"|[-+]?(?:\.[0-9]+|[0-9]+(?:\.[0-9]*)?)(?:[eE][-+]?[0-9]+)?"
)

_FLOAT_TAG = "tag:yaml.org,2002:float"
_TYPED_TAGS = {f"tag:yaml.org,2002:{name}" for name in ("null", "bool", "int", "float")}


def _typed_json(text: str, is_float: bool = False) -> str:
    if text in _WORDS:
        return _WORDS[text]
    if not (number := _NUMBER.fullmatch(text)):
        return encode_basestring(text)
    # Unlike int, Decimal has no digit limit on string conversion.
    if number["prefixed"]:
        return str(Decimal(int(text, 0)))
    if number["decimal"] and not is_float:
        return str(Decimal(text) or 0)
    return repr(float(text)).replace("inf", "1e999")


@lru_cache(maxsize=4096)
def _scalar_json(text: str, tag: str | None = None, style: str | None = None) -> str:
    if tag in _TYPED_TAGS or not (style or tag):
        return _typed_json(text, tag == _FLOAT_TAG)
    return encode_basestring(text)


class _OutputFormat(Enum):
    """Serialization format for mappings: JSON, or a digest that distinguishes key types."""

    AS_WRITTEN = auto()
    SORTED = auto()
    DIGEST = auto()


class _SerializedMapping(str):
    """A serialized mapping, with its ``entries`` by JSON-encoded key and their output ``names``."""

    entries: dict[str, str]
    names: list[str]


@dataclass
class _ParsedYaml:
    """Parsed documents as JSON, with any validation problems. Nesting depth is unlimited."""

    max_alias_chars: int
    form: _OutputFormat
    has_stand_ins: bool
    documents: list[str] = field(default_factory=list)
    repeated_key_lines: list[int] = field(default_factory=list)
    alias_chars: int = 0
    is_expandable: bool = True

    def read(self, text: str) -> None:
        anchors: dict[str, str | None] = {}
        # Nodes and start events of the current container; the stack holds those of its ancestors.
        nodes = self.documents
        start_events = []
        stack = []
        for event in iter(yaml_spelling.loader(text).get_event, None):
            event_type = type(event)
            if event_type is yaml.ScalarEvent:
                if self.has_stand_ins:
                    event.value = yaml_spelling.restore_placeholders(event.value)
                node = _scalar_json(event.value, event.tag, event.style)
            elif (
                event_type is yaml.MappingStartEvent
                or event_type is yaml.SequenceStartEvent
            ):
                anchors[event.anchor] = None
                stack.append((event, nodes, start_events))
                nodes, start_events = [], []
                continue
            elif event_type is yaml.MappingEndEvent:
                node = self._mapping(nodes, start_events)
                event, nodes, start_events = stack.pop()
            elif event_type is yaml.SequenceEndEvent:
                node = f"[{','.join(nodes)}]"
                event, nodes, start_events = stack.pop()
            elif event_type is yaml.AliasEvent:
                node = self._alias(event, anchors)
            else:
                anchors.clear()
                continue
            if event.anchor and event_type is not yaml.AliasEvent:
                anchors[event.anchor] = node
            nodes.append(node)
            start_events.append(event)

    def _alias(self, event, anchors: dict[str, str | None]) -> str:
        if event.anchor not in anchors:
            raise yaml.MarkedYAMLError(problem_mark=event.start_mark)
        node = anchors[event.anchor]
        self.alias_chars += len(node or "")
        self.is_expandable &= (
            node is not None and self.alias_chars <= self.max_alias_chars
        )
        return node if self.is_expandable else encode_basestring(f"*{event.anchor}")

    def _mapping(self, nodes: list[str], start_events: list) -> str:
        keys, values = nodes[::2], nodes[1::2]
        used_names = set(keys)
        if len(used_names) < len(keys):
            first_events = dict(zip(keys[::-1], start_events[-2::-2], strict=True))
            duplicate_events = set(start_events[::2]) - set(first_events.values())
            self.repeated_key_lines += [
                event.start_mark.line for event in duplicate_events
            ]
        names = keys.copy()
        for i, key in enumerate(keys):
            if key[0] != '"' and not self.repeated_key_lines:
                names[i] = _unique_key_name(
                    getattr(start_events[2 * i], "value", key), used_names
                )
        pairs = zip(names, values, strict=True)
        if self.form is _OutputFormat.AS_WRITTEN:
            return "{" + ",".join(map(":".join, pairs)) + "}"

        entries = dict(zip(keys, values, strict=True))
        if self.form is _OutputFormat.DIGEST:
            content = _digest(json.dumps(sorted(entries.items())))
        else:
            content = ",".join(
                map(":".join, sorted(pairs, key=lambda pair: _unquote(pair[0])))
            )
        mapping = _SerializedMapping(f"{{{content}}}")
        mapping.entries, mapping.names = entries, names
        return mapping


def _unquote(name: str) -> str:
    return json.loads(name) if name[0] == '"' else name


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()


def _unique_key_name(key_text: str, used_names: set[str]) -> str:
    """Name a non-string key after its source text, prepending '? ' until the name is unique."""
    while (name := encode_basestring(key_text)) in used_names:
        key_text = f"? {key_text}"
    used_names.add(name)
    return name


def _line_numbers(text: str, indexes: list[int]) -> list[int]:
    """Convert PyYAML line indexes to 1-based line numbers, ignoring lone carriage returns."""
    if not indexes:
        return []
    numbers = list(
        accumulate((end != "\r" for end in LINE_BREAK.findall(text)), initial=1)
    )
    return sorted({numbers[min(index, len(numbers) - 1)] for index in indexes})


def _parse_yaml(
    text: str, max_alias_chars: int, output_format: _OutputFormat
) -> tuple[_ParsedYaml | None, str | None]:
    """Return the parse result (None if malformed) and an error message (None if valid)."""
    escaped = yaml_spelling.insert_placeholders(text)
    make_parser = partial(
        _ParsedYaml, max_alias_chars, output_format, has_stand_ins=escaped != text
    )
    try:
        try:
            (parsed := make_parser()).read(escaped)
        except yaml.YAMLError:
            if (normalized := yaml_spelling.normalize_separators(escaped)) == escaped:
                raise
            (parsed := make_parser()).read(normalized)
    except yaml.YAMLError as error:
        mark = getattr(error, "problem_mark", None)
        return None, "malformed YAML" + (f" at line {mark.line + 1}" if mark else "")

    duplicate_lines = parsed.repeated_key_lines = _line_numbers(
        text, parsed.repeated_key_lines
    )
    if len(parsed.documents) != 1:
        return parsed, f"{len(parsed.documents)} documents instead of one"
    if not parsed.documents[0].startswith("{"):
        return parsed, "no mapping at the top"
    if duplicate_lines:
        return parsed, f"repeated key at line {duplicate_lines[0]}"
    return parsed, (
        None if parsed.is_expandable else "aliases are circular or expand too far"
    )


def decode_text(
    text: str, max_alias_chars: int = MAX_ALIAS_CHARS
) -> tuple[str | None, str | None, bool, list[int]]:
    """Decode a YAML string into the fields documented in ``decode``."""
    if doc := yaml_blocks.to_json(text, _scalar_json):
        return doc, None, True, []
    parsed, error = _parse_yaml(text, max_alias_chars, _OutputFormat.AS_WRITTEN)
    if parsed is None:
        return None, error, False, []
    return (
        None if error else parsed.documents[0],
        error,
        True,
        parsed.repeated_key_lines,
    )


def _compute_value_digests(
    text: str, max_alias_chars: int
) -> list[tuple[str, str]] | None:
    parsed, error = _parse_yaml(text, max_alias_chars, _OutputFormat.DIGEST)
    if error:
        return None
    entries = parsed.documents[0].entries.items()
    return [(json.loads(key), _digest(node)) for key, node in entries if key[0] == '"']


def _extract_members(
    text: str, max_alias_chars: int, is_one_entry: bool, key: str
) -> list[list[tuple]] | None:
    def parse_mappings(output_format: _OutputFormat) -> list[str | None] | None:
        parsed, error = _parse_yaml(text, max_alias_chars, output_format)
        if error:
            return None
        entries = (
            parsed.documents if is_one_entry else parsed.documents[0].entries.values()
        )
        return [
            getattr(entry, "entries", {}).get(encode_basestring(key))
            for entry in entries
        ]

    def build_members(
        json_mapping: str | None, digest_mapping: str | None
    ) -> list[tuple]:
        if not isinstance(json_mapping, _SerializedMapping):
            return []
        return [
            (
                json.loads(name),
                value,
                digest_mapping.entries[typed_key],
                typed_key[0] == '"',
            )
            for name, (typed_key, value) in zip(
                json_mapping.names, json_mapping.entries.items(), strict=True
            )
        ]

    json_mappings = parse_mappings(_OutputFormat.SORTED)
    return json_mappings and list(
        map(build_members, json_mappings, parse_mappings(_OutputFormat.DIGEST))
    )


def _apply_yaml_udf(
    parse_fn: Callable, return_type: pa.DataType, text: Column, *options: Column
) -> Column:
    if yaml is None:
        raise ImportError("reading YAML files needs the PyYAML package")
    ship_package(spark := SparkSession.active())
    limit = int(spark.conf.get(ALIAS_LIMIT_SETTING, str(MAX_ALIAS_CHARS)))

    def read_yaml(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [parse_fn(content or "", limit, *args) for content, *args in rows],
            return_type,
        )

    return F.arrow_udf(read_yaml, from_arrow_type(return_type))(text, *options)


def decode(text: Column) -> Column:
    """Decode YAML into ``struct<doc, parse_error, well_formed, repeated_key_lines>``.

    Valid input is exactly one document with a top-level mapping and no duplicate keys. In that
    case ``doc`` holds it as compact JSON, with aliases expanded and key order preserved.
    Otherwise ``parse_error`` gives the reason without quoting the input, which may hold secrets.
    """
    return _apply_yaml_udf(decode_text, _DECODED, text)


def value_digests(text: Column) -> Column:
    """Return a digest of each top-level key's value, or null if the input is invalid.

    Digests match when structure, types and scalars match, regardless of key order or formatting.
    """
    return _apply_yaml_udf(
        _compute_value_digests, pa.map_(pa.string(), pa.string()), text
    )


def mapping_members(text: Column, key: str, is_one_entry: Column) -> Column:
    """Extract the members of the ``key`` mapping in each top-level entry, or null if invalid.

    Each member has a ``name``, a ``has_string_key`` flag, its value as compact ``json`` with
    sorted keys, and an ``identity`` that matches when structure, types and scalars match. For a
    value without mappings, ``identity`` equals ``json``. If ``is_one_entry`` is true, the whole
    document is treated as a single entry.
    """
    parse_fn = partial(_extract_members, key=key)
    return _apply_yaml_udf(parse_fn, pa.list_(pa.list_(_MEMBER)), text, is_one_entry)
