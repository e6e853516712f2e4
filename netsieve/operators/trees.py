"""Flatten JSON documents into one row per value, for use in joins and aggregations."""

import json
import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from netsieve.functions import json_text
from netsieve.session import save_step, ship_package

# A trail is an encoded field path without list indexes. It uses control characters as separators
# instead of "." and "[]", so that a key named "a.b" is not mistaken for the key "b" under "a".
# These characters are escaped when they appear in a key.
KEY_SEPARATOR = "\x1f"
ITEM_SEPARATOR = "\x1e"
_ESCAPES = {"\x1d": "\x1d0", ITEM_SEPARATOR: "\x1d1", KEY_SEPARATOR: "\x1d2"}

# Documents nested deeper than this are rare; ``walk_all_levels`` handles them in a Python UDF.
TYPICAL_DEPTH = 6

_LEVELS_PER_PASS = 10
_TOKEN = re.compile(r'("(?:[^"\\]++|\\.)*+"|[\[\]{}]|[\w.+-]++)\s*+(:?)')
_NODE = pa.struct(
    [(name, pa.string()) for name in ("path", "trail", "kind", "scalar")]
    + [("size", pa.int32())]
)


def encode_field_path(field_path: str) -> str:
    """Encode a field path such as ``ospf.nets[].ip`` as a trail."""
    return KEY_SEPARATOR + _escape_key(field_path).replace(".", KEY_SEPARATOR).replace(
        "[]", ITEM_SEPARATOR
    )


def decode_field_path(trail: Column) -> Column:
    """Decode a trail into a field path such as ``ospf.nets[].ip``."""
    unescapes = {escape: character for character, escape in reversed(_ESCAPES.items())}
    return _replace_all(
        F.substr(trail, F.lit(2)),
        {KEY_SEPARATOR: ".", ITEM_SEPARATOR: "[]", **unescapes},
    )


def _escape_key(key: str) -> str:
    return key.translate(str.maketrans(_ESCAPES))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements.items(), text
    )


def max_depth(docs: DataFrame) -> int:
    """Return the maximum nesting depth of the JSON documents in column ``doc``."""
    return docs.agg(F.max(json_text.depth(F.col("doc")))).first()[0] or 0


def expand_levels(
    nodes: DataFrame,
    expand_level: Callable[[DataFrame], DataFrame],
    depth: int,
    is_closed: Column,
) -> DataFrame:
    """Apply ``expand_level`` ``depth`` times, without a shuffle.

    Typical depths take one pass. Beyond that, only unexpanded nodes (``is_closed``) are
    checkpointed and processed further, so one very deep document is cheap and the plan stays small.
    """
    completed = []
    for level in range(1, depth + 1):
        nodes = expand_level(nodes)
        if level % _LEVELS_PER_PASS == 0 and level < depth:
            completed.append(nodes.where(~is_closed))
            nodes = save_step(nodes.where(is_closed))
            if nodes.isEmpty():
                break
    return reduce(DataFrame.unionByName, completed, nodes)


def _container_entries(kind: str, keys: Column, values: Column) -> Column:
    """Build an array of the container's ``shape``, then each child's ``key`` and ``value``."""
    shape = F.struct(
        F.lit(kind).alias("kind"), F.size(values).alias("size"), keys.alias("keys")
    )
    # arrays_zip pads shorter arrays with nulls, so children have no shape and list items no key.
    return F.arrays_zip(
        F.coalesce(F.array_prepend(keys, None), F.array()).alias("key"),
        F.array_prepend(values, None).alias("value"),
        F.array(shape).alias("shape"),
    )


def _child_path(column: str, key_suffix: Column, item_suffix: Column) -> Column:
    """Build a child's path or trail from its parent's. The parent's own row is unchanged."""
    child_path = F.concat(column, F.coalesce(key_suffix, item_suffix))
    return F.when(F.col("_pos") > 0, child_path).otherwise(F.col(column)).alias(column)


def _make_level_expander(
    passthrough_columns: list[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that explodes one level of containers.

    A row with ``_entries`` or ``_items`` becomes one row with its ``_shape`` and one per child.
    Other rows pass through unchanged, so levels need no union and the documents are scanned once.
    """
    entries = F.col("_entries")
    items = F.col("_items")
    dict_members = _container_entries(
        "dict", F.map_keys(entries), F.map_values(entries)
    )
    list_members = _container_entries("list", F.lit(None).cast("array<string>"), items)
    members = F.when(entries.isNotNull(), dict_members).when(
        items.isNotNull(), list_members
    )
    unexpanded_value = F.when(entries.isNull() & items.isNull(), F.col("_value")).alias(
        "_value"
    )
    node_columns = [*passthrough_columns, "path", "trail", "_shape"]
    exploded = F.posexplode_outer("_members").alias("_pos", "_member")
    key = F.col("_member.key")
    index = F.col("_pos") - 1
    next_level_columns = [
        _child_path(
            "path", F.concat(F.lit("."), key), F.concat(F.lit("["), index, F.lit("]"))
        ),
        _child_path(
            "trail",
            F.concat(F.lit(KEY_SEPARATOR), _replace_all(key, _ESCAPES)),
            F.lit(ITEM_SEPARATOR),
        ),
        F.coalesce("_member.value", "_value").alias("_value"),
        F.coalesce("_member.shape", "_shape").alias("_shape"),
    ]
    return lambda nodes: (
        nodes.select(*node_columns, unexpanded_value, members.alias("_members"))
        .select(*node_columns, "_value", exploded)
        .select(*passthrough_columns, *next_level_columns)
    )


def walk(
    docs: DataFrame, depth: int, enter: Callable[[str], Column] | None = None
) -> DataFrame:
    """Flatten each JSON document in column ``doc`` to one row per value, down to ``depth`` levels.

    Other columns are repeated on each row. Adds ``path`` (such as ``ospf.nets[0].ip``), ``trail``,
    ``kind``, ``text`` for scalars, ``size`` for containers and ``keys`` for mappings. Every
    document has a root row, whose trail is ''. Each document must be well-formed or null. A null
    document yields only the root row, with a null kind.

    ``enter(kind)`` returns a predicate on ``trail`` and the other columns that selects which
    'list' or 'dict' nodes below the root to expand. By default all are expanded.
    """
    root_values = {"path": "", "trail": "", "_value": None, "_shape": None}
    return _walk(
        docs.withColumns({name: F.lit(value) for name, value in root_values.items()}),
        depth,
        enter,
    )


def walk_all_levels(docs: DataFrame) -> DataFrame:
    """Flatten like ``walk`` but to any depth and without ``keys``, in one pass with no shuffle."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(_NODE)))
    def list_nodes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and list(_iter_nodes(text)) for text in texts.to_pylist()],
            pa.list_(_NODE),
        )

    node = F.col("_node")
    is_deep = ~json_text.is_within_depth(F.col("doc"), TYPICAL_DEPTH)
    null_keys = F.lit(None).cast("array<string>").alias("keys")
    shape = F.struct(node["kind"].alias("kind"), node["size"].alias("size"), null_keys)
    return _walk(
        docs.withColumn("_deep", F.when(is_deep, F.col("doc")))
        .withColumn("doc", F.when(F.isnull("_deep"), F.col("doc")))
        .withColumn("_node", F.explode_outer(list_nodes("_deep")))
        .select(
            *docs.columns,
            *(
                F.coalesce(node[name], F.lit("")).alias(name)
                for name in ("path", "trail")
            ),
            json_text.parse_document(node["scalar"])["it"].alias("_value"),
            F.when(node["kind"].isNotNull(), shape).alias("_shape"),
        ),
        TYPICAL_DEPTH,
    ).drop("keys")


def _iter_nodes(text: str) -> Iterator[tuple]:
    """Yield every node of well-formed JSON at any depth. Scalars stay JSON for Spark to parse."""
    stack, key = [], None
    for token, colon in _TOKEN.findall(text):
        if colon:
            key = json.loads(token).encode(errors="replace").decode()
        elif token in "]}":
            yield tuple(stack.pop())
        else:
            path = trail = ""
            if stack:
                path, trail, kind, _, size = parent = stack[-1]
                parent[-1] += 1
                path += f".{key}" if kind == "dict" else f"[{size}]"
                trail += (
                    KEY_SEPARATOR + _escape_key(key)
                    if kind == "dict"
                    else ITEM_SEPARATOR
                )
            if token in "[{":
                stack.append([path, trail, "dict" if token == "{" else "list", None, 0])
            else:
                yield path, trail, None, f'{{"it":{token}}}', None


def _walk(
    start_nodes: DataFrame, depth: int, enter: Callable[[str], Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` of each start node. Nodes with a null ``doc`` pass through."""
    passthrough_columns = start_nodes.drop(
        "doc", "path", "trail", "_value", "_shape"
    ).columns
    expand_level = _make_level_expander(passthrough_columns)
    value = F.col("_value")
    root_nodes = start_nodes.withColumns(
        {
            "_entries": json_text.parse_document(F.col("doc")),
            "_items": F.lit(None).cast("array<variant>"),
        }
    )
    entries = json_text.as_mapping(value)
    items = json_text.as_list(value)
    container_columns = {
        "_entries": F.when(enter("dict"), entries) if enter else entries,
        "_items": F.when(enter("list"), items) if enter else items,
    }
    nodes = expand_levels(
        expand_level(root_nodes),
        lambda df: expand_level(df.withColumns(container_columns)),
        depth - 1,
        is_closed=entries.isNotNull() | items.isNotNull(),
    )
    value_text = F.col("_printed")
    return nodes.withColumn("_printed", json_text.cast_to_string(value)).select(
        *passthrough_columns,
        F.substr("path", F.lit(2)).alias("path"),
        "trail",
        F.coalesce("_shape.kind", json_text.json_type(value, value_text)).alias("kind"),
        json_text.to_canonical_text(value_text).alias("text"),
        F.coalesce("_shape.size", F.array_size(items)).alias("size"),
        F.col("_shape.keys").alias("keys"),
    )
