"""Strict JSON parsing into variants, preserving the type information needed for validation."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions.arrays import let

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NON_BRACKET_TOKEN = rf'(?:{_STRING}|[^"\[\]{{}}]++)'

# A variant stores 1500.0 as a decimal, like a very large integer, and prints it as 1500. Appending
# an exponent makes it a double, so floats stay distinct from integers.
_UP_TO_FRACTION = rf'\G((?:[^".]++|{_STRING}|\.[0-9]++[eE])*+\.[0-9]++)'

# Integers of over 38 digits would become doubles, and Spark rejects numbers of over 1,000 digits.
# Both are stored as strings with a marker prefix, which ``json_type`` and ``to_canonical_text``
# decode. The marker is random and never persisted, so no document can forge it.
_OVERSIZED_NUMBER_MARKER = secrets.token_hex(16)
_LONG_FLOAT = (
    r"(?=[0-9.eE+-]{900})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
)
_OVERSIZED_NUMBER = (
    rf"(?<![0-9.eE+-])-?(?:[1-9][0-9]{{38,}}+|{_LONG_FLOAT})(?=\s*+[,\]}}])"
)
_UP_TO_OVERSIZED_NUMBER = (
    rf'\G((?:{_STRING}|(?!{_OVERSIZED_NUMBER})[^"])*+)({_OVERSIZED_NUMBER})'
)

# A cheap pre-check that lets most documents skip both rewrites.
_MAY_NEED_REWRITE = r"[0-9](?:\.[0-9]++\s*+[,\]}]|[0-9]{38})"

# Spark rejects a nesting depth of 1,000, so deeper documents are parsed in layers of this depth.
MAX_PARSED_DEPTH = 900

# Maps the first three letters of each variant type name to its JSON type name.
_TYPE_NAMES = "STR:string,BIG:integer,DEC:integer,DOU:float,BOO:boolean,VOI:null,ARR:list,OBJ:dict"

# The characters with a two-character JSON escape sequence, and their escape letters.
_SHORT_ESCAPES = '"\\\b\f\n\r\t', '"\\bfnrt'


def is_valid_document(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, with no duplicate keys at any depth."""
    # Spark stops parsing after the first value, so append the text's own hash as a sentinel. It is
    # parsed as the second element only if the text was exactly one value.
    sentinel = F.xxhash64(text)
    wrapped = _parse_variant(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "long") == sentinel
    return (text.rlike(r"\A\s*+\{") & is_single_value).eqNullSafe(True)


def parse_document(text: Column) -> Column:
    """Parse JSON text into a map of variants. The input must be valid JSON or null.

    If it exceeds Spark's nesting limit, containers deeper than ``MAX_PARSED_DEPTH`` are emptied.
    """
    return as_mapping(_parse_variant(text))


def _parse_variant(text: Column) -> Column:
    with_markers = F.regexp_replace(
        text, _UP_TO_OVERSIZED_NUMBER, f'$1"{_OVERSIZED_NUMBER_MARKER}$2"'
    )
    rewritten = F.regexp_replace(with_markers, _UP_TO_FRACTION, "$1e0")
    preprocessed = F.when(text.rlike(_MAY_NEED_REWRITE), rewritten).otherwise(text)

    def parse_truncated(doc: Column) -> Column:
        return F.when(
            depth(doc) > MAX_PARSED_DEPTH, F.try_parse_json(_truncate_deep_nesting(doc))
        )

    return let(
        preprocessed,
        lambda doc: F.coalesce(F.try_parse_json(doc), parse_truncated(doc)),
    )


def _truncate_deep_nesting(text: Column) -> Column:
    """Validate and empty each layer beyond ``MAX_PARSED_DEPTH``; null if one is malformed."""

    def consume_token(state: Column, token: Column) -> Column:
        level, layers = state["level"], state["layers"]
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        inner = F.concat(F.get(layers, 0), token)
        outer = F.slice(layers, 2, F.size(layers))
        empty_container = F.when(
            F.try_parse_json(inner).isNotNull(),
            F.concat(F.left(inner, F.lit(1)), token),
        )
        parent = F.concat(F.get(layers, 1), empty_container)
        next_level = level + is_open.cast("int") - is_close.cast("int")
        is_boundary = (F.least(level, next_level) % MAX_PARSED_DEPTH == 0) & (level > 1)
        layers = (
            F.when(is_open & is_boundary, F.array_prepend(layers, token))
            .when(
                is_close & is_boundary,
                F.array_prepend(F.slice(layers, 3, F.size(layers)), parent),
            )
            .otherwise(F.array_prepend(outer, inner))
        )
        return F.struct(next_level.alias("level"), layers.alias("layers"))

    tokens = F.regexp_extract_all(text, F.lit(rf"(?s){_NON_BRACKET_TOKEN}++|."), 0)
    initial = F.struct(
        F.lit(0).alias("level"), F.lit([""]).cast("array<string>").alias("layers")
    )
    return F.element_at(F.aggregate(tokens, initial, consume_token)["layers"], -1)


def as_mapping(value: Column) -> Column:
    """Convert a variant to a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_list(value: Column) -> Column:
    """Convert a variant to an array, or null if it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a dotted key path, or null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def cast_to_string(value: Column) -> Column:
    """Cast a variant to a string. Slow, so ``json_type`` and ``to_canonical_text`` share it."""
    return value.try_cast("string")


def json_type(value: Column, value_str: Column) -> Column:
    """Return the type name: 'string', 'integer', 'float', 'boolean', 'null', 'list' or 'dict'."""
    type_name = F.str_to_map(F.lit(_TYPE_NAMES))[
        F.schema_of_variant(value).substr(1, 3)
    ]
    oversized_type = F.when(
        to_canonical_text(value_str).rlike("[.eE]"), "float"
    ).otherwise("integer")
    return F.when(
        value_str.startswith(_OVERSIZED_NUMBER_MARKER), oversized_type
    ).otherwise(type_name)


def to_canonical_text(value_str: Column) -> Column:
    """Return a string unchanged and any other value as canonical JSON; null for null."""
    return F.replace(value_str, F.lit(_OVERSIZED_NUMBER_MARKER))


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null. Types are not coerced."""
    text = cast_to_string(value)
    return F.when(
        (F.schema_of_variant(value) == "STRING")
        & ~text.startswith(_OVERSIZED_NUMBER_MARKER),
        text,
    )


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer, otherwise null. Types are not coerced."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_strings(value: Column) -> Column:
    """Return the value if it is an array containing only strings, otherwise null."""
    strings = F.transform(as_list(value), as_string)
    return F.when(F.forall(strings, F.isnotnull), strings)


def quoted(text: Column, also_escaped: str = "") -> Column:
    """JSON-encode a string, escaping only the required characters and ``also_escaped`` ranges."""
    special_chars = rf'"\\\x00-\x1f{also_escaped}'

    def escape_token(token: Column) -> Column:
        letter = F.when(
            token.isin(*_SHORT_ESCAPES[0]), F.translate(token, *_SHORT_ESCAPES)
        )
        escape = F.concat(
            F.lit("\\"), F.coalesce(letter, F.format_string("u%04x", F.ascii(token)))
        )
        return F.when(token.rlike(f"[{special_chars}]"), escape).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"[^{special_chars}]++|[{special_chars}]"), 0
    )
    content = F.when(
        text.rlike(f"[{special_chars}]"),
        F.array_join(F.transform(tokens, escape_token), ""),
    )
    return F.concat(F.lit('"'), content.otherwise(text), F.lit('"'))


def quoted_list(texts: Column) -> Column:
    """Serialize an array of nullable strings as compact JSON."""
    elements = F.array_join(F.transform(texts, lambda s: quoted(s)), ",", "null")
    return F.concat(F.lit("["), elements, F.lit("]"))


def unquote(text: Column) -> Column:
    """Decode a JSON string literal. Any other JSON text is returned unchanged."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(text.startswith('"'), F.get(parsed, 0)).otherwise(text)


def extract_all_keys(text: Column) -> Column:
    """Extract the keys at every depth of compact JSON text."""
    strings = F.regexp_extract_all(text, F.lit(f"{_STRING}:?"), 0)
    keys = F.filter(strings, lambda s: s.endswith(":"))
    return F.transform(keys, lambda key: unquote(F.left(key, F.length(key) - 1)))


def collapse_strings(text: Column) -> Column:
    """Replace every string in JSON text, including keys, with one quotation mark."""
    return F.regexp_replace(text, _STRING, '"')


def is_within_depth(text: Column, max_depth: int) -> Column:
    """Check whether valid JSON stays within a small ``max_depth``. Much faster than ``depth``."""
    pattern = f"{_NON_BRACKET_TOKEN}*+"
    for _ in range(max_depth):
        pattern = rf"(?:{_NON_BRACKET_TOKEN}|[\[{{]{pattern}[\]}}])*+"
    return text.rlike(rf"\A{pattern}\z")


def depth(text: Column) -> Column:
    """Return the maximum nesting depth of the arrays and objects in JSON text."""
    brackets = F.regexp_replace(text, f"{_NON_BRACKET_TOKEN}++", "")

    def update_depth(state: Column, bracket: Column) -> Column:
        level = state[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(level, F.greatest(level, state[1]))

    return F.aggregate(
        F.split(brackets, ""), F.array(F.lit(0), F.lit(0)), update_depth
    )[1]
