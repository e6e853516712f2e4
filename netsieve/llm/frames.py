"""Skew-resistant joins, global row numbering and cumulative sums.

Only built-in DataFrame functions are used here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.steps import save

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def valid_text() -> Column:
    """Return text that is safe to decode: never null, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a non-null document key that sorts by ``doc_id`` with null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*(_quote_identifier(name) for name in df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per join key; ``how`` is 'inner' or 'left'.

    Rows are salted with a hash of ``spread_by`` to distribute hot keys across tasks. Each lookup
    row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), shuffle_partitions(df))
    )
    # Both sides are shuffled before their size is known, so a broadcast would only cost memory.
    salted_lookup = salted.select(on, "_salt").distinct().join(lookup.hint("merge"), on)
    return salted.join(salted_lookup.hint("merge"), [on, "_salt"], how).drop("_salt")


def numbered(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number by ``order``, avoiding a single-partition sort.

    Sorted range partitions are materialised, then offset by the row count of preceding partitions.
    The broadcast offset table has one row per shuffle partition. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = save(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_range", F.shiftright("_id", _POSITION_BITS))
    sizes = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = sizes.select("_range", (rows_before - F.col("first")).alias("_shift"))
    return (
        indexed.join(F.broadcast(offsets), "_range")
        .withColumn(output_col, F.col("_id") + F.col("_shift"))
        .drop("_range", "_id", "_shift")
    )


def exclusive_prefix_sums(
    df: DataFrame, group_col: str, order: str, band: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` by ``group_col`` and ``order``, adding exclusive prefix sums per group.

    The prefix sums are named ``<column>_before``. ``band`` must be a coarse, non-decreasing
    function of ``order``. Each window partition then holds either one band of a group or one row
    per band, never a whole group. ``group_col`` must not contain nulls.
    """
    sums = [F.sum(c).alias(c) for c in value_cols]
    totals = df.groupBy(group_col, order).agg(*sums).withColumn("_band", band)

    def sum_preceding(value_col: str, keys: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    # Seed each band with an offset row that sorts first and holds the sums of all preceding bands.
    band_offsets = (
        totals.groupBy(group_col, "_band")
        .agg(*sums)
        .withColumns({c: sum_preceding(c, [group_col], "_band") for c in value_cols})
    )
    return (
        totals.withColumn("_place", F.struct(order))
        .unionByName(band_offsets, allowMissingColumns=True)
        .withColumns(
            {
                f"{c}_before": sum_preceding(c, [group_col, "_band"], "_place")
                for c in value_cols
            }
        )
        .filter(F.col("_place").isNotNull())
        .drop("_band", "_place")
    )


def bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` less than ``value`` by binary search; return 0 for null."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(list(bounds))
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), advance)
