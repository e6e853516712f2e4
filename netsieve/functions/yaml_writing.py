"""Serialize typed columns to block-style YAML using native string expressions.

Every scalar ends its own line and every string is quoted, so ``true``, ``010`` and ``a: b``
round-trip as strings in any YAML version.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from netsieve.functions import json_text
from netsieve.functions.arrays import let

_INDENT = "  "
# Characters that JSON leaves unescaped, but YAML forbids or older versions treat as line breaks.
_UNPRINTABLE = r"\x7f-\x9f\u2028\u2029\ufeff\ufffe\uffff"


def document(
    fields: Sequence[StructField], numeric_fields: Collection[str] = ()
) -> Column:
    """Render a YAML document that maps each given column name to its value.

    Null columns and fields are omitted; null array elements are kept. A string in one of the
    ``numeric_fields`` is written as an integer if it is a canonical unsigned 32-bit decimal.
    """
    entries = _render_entries(
        [(field, F.col(field.name)) for field in fields], "", numeric_fields
    )
    return F.concat(F.lit("---"), _default_if_empty(entries, "\n{}"), F.lit("\n"))


def count_scalars(text: Column) -> Column:
    """Count the scalars in ``document`` output, including nulls but excluding keys."""
    return F.regexp_count(text, F.lit(r"\n(?<![-:\]}]\n)")).cast("long")


def count_strings(text: Column) -> Column:
    """Count the string scalars in ``document`` output."""
    return F.regexp_count(text, F.lit('"\n')).cast("long")


def _default_if_empty(text: Column, default: str) -> Column:
    return let(text, lambda x: F.when(x == "", default).otherwise(x))


def _render_entries(
    fields: Sequence[tuple[StructField, Column]],
    indent: str,
    numeric_fields: Collection[str],
) -> Column:
    def render_entry(field: StructField, value: Column) -> Column:
        node = _render_node(value, field.name, field.dataType, indent, numeric_fields)
        return F.concat(F.lit(f"\n{indent}{field.name}:"), node)

    return F.concat_ws("", *(render_entry(*pair) for pair in fields))


def _render_node(
    value: Column,
    name: str | None,
    data_type: DataType,
    indent: str,
    numeric_fields: Collection[str],
) -> Column:
    """Render the text after the key ``name``, or after a list item's dash if ``name`` is None."""
    child_indent = indent + _INDENT
    if isinstance(data_type, StructType):
        entries = _render_entries(
            [(field, value[field.name]) for field in data_type],
            child_indent,
            numeric_fields,
        )
        if name is None:
            entries = F.substr(entries, F.lit(len(child_indent) + 1))
        return F.when(value.isNotNull(), _default_if_empty(entries, " {}"))
    if isinstance(data_type, ArrayType):

        def render_element(item: Column) -> Column:
            rendered = _render_node(
                item, None, data_type.elementType, child_indent, numeric_fields
            )
            return F.concat(
                F.lit(f"\n{child_indent}-"), F.coalesce(rendered, F.lit(" null"))
            )

        return _default_if_empty(
            F.array_join(F.transform(value, render_element), ""), " []"
        )
    if not isinstance(data_type, StringType):
        return F.concat(F.lit(" "), value.cast("string"))
    text = json_text.quoted(value, _UNPRINTABLE)
    if name in numeric_fields:
        is_number = value.rlike(r"\A(?:0|[1-9][0-9]{0,9})\z") & (
            value.try_cast("long") < 2**32
        )
        text = F.when(is_number, value).otherwise(text)
    return F.concat(F.lit(" "), text)
