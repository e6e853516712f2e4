"""Shard rows along a Hilbert curve, so that a filter on any clustering column can skip most files.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.frames import bucket_index, numbered, unpack_row, pack_row
from netsieve.llm.steps import save
from netsieve.operators.skew import MAX_TASKS

MAX_BITS = 12
ROWS_PER_FILE = 250_000


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 6,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within the shard.

    Each dimension (a numeric, string or temporal column) is bucketed by exact quantiles into
    ``2 ** bits`` cells. Rows are sorted by their cell's Hilbert index and split into contiguous
    shards whose row counts differ by at most one.

    Nulls go in the lowest cell. Rows within a cell are ordered by ``tie_break`` and may span
    shards, so a hot value does not cause skew. Duplicate rows each get their own slot. With fewer
    rows than shards, some shards are empty. ``df`` is scanned several times.
    """
    if n_shards < 1 or not 1 <= bits <= MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"need a shard, 1 to {MAX_BITS} bits a dimension and 1 to 63 bits in all"
        )
    n_rows = df.count()
    cells = [
        bucket_index(F.col(name), _quantile_bounds(df, name, 1 << bits))
        for name in dimensions
    ]
    bucketed = df.select(pack_row(df), F.array(*cells).alias("cell"))
    indexed = bucketed.select(
        "row", hilbert_index(F.col("cell"), len(dimensions), bits).alias("curve_index")
    )
    sort_keys = ["curve_index", *(F.col("row")[name] for name in tie_break)]
    sharded = (
        numbered(indexed, sort_keys, "place")
        .withColumn("shard", _integer_divide(F.col("place") * n_shards, max(n_rows, 1)))
        .withColumn(
            "slot",
            F.col("place")
            - _integer_divide(F.col("shard") * n_rows + n_shards - 1, n_shards),
        )
        .withColumn("shard", F.col("shard").cast("int"))
    )
    return unpack_row(sharded, "curve_index", "shard", "slot")


def write_shards(
    sharded: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write each shard as Parquet files in slot order. ``folder`` must not already exist.

    Each file holds up to ``rows_per_file`` consecutive slots, so many tasks write a large shard.
    Returns each shard's ``n_rows`` and the min and max of each dimension. Readers can skip files
    using these ranges or Parquet's own statistics.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    min_max_aggs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    shard_stats = save(
        sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_aggs)
    )
    n_files = (
        shard_stats.agg(F.sum(F.ceil(F.col("n_rows") / rows_per_file))).first()[0] or 1
    )
    file_index = _integer_divide(F.col("slot"), rows_per_file)
    partitioned = sharded.repartitionByRange(
        min(n_files, MAX_TASKS), "shard", file_index
    )
    writer = partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return shard_stats


def hilbert_index(cell: Column, n_axes: int, bits: int) -> Column:
    """Return the Hilbert index of ``cell``, an array of coordinates below ``2 ** bits``.

    Follows Skilling (2004): undo the sub-cube rotations and reflections from the coarsest level
    down, interleave the coordinates' bits, and decode the result as a Gray code.
    """

    def undo_rotation(axes: Column, step: Column) -> Column:
        level_bit = _bit_mask(bits - 1 - _integer_divide(step, n_axes))
        axis = step % n_axes
        should_invert = axes[axis].bitwiseAND(level_bit) != 0
        swap_mask = axes[0].bitwiseXOR(axes[axis]).bitwiseAND(level_bit - 1)
        return F.transform(
            axes,
            lambda value, i: F.when(
                should_invert & (i == 0), value.bitwiseXOR(level_bit - 1)
            )
            .when(
                ~should_invert & ((i == 0) | (i == axis)), value.bitwiseXOR(swap_mask)
            )
            .otherwise(value),
        )

    def decode_gray(axes: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            gray_bit = F.getbit(
                axes[step % n_axes],
                (bits - 1 - _integer_divide(step, n_axes)).cast("int"),
            )
            return index * 2 + (index % 2).bitwiseXOR(gray_bit)

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    steps = F.sequence(F.lit(0), F.lit(n_axes * bits - 1))
    return F.aggregate(steps, cell.cast("array<long>"), undo_rotation, decode_gray)


def _quantile_bounds(df: DataFrame, column: str, n_cells: int) -> list:
    """Return the inclusive upper bound of each cell but the last. Frequent values may repeat.

    Only the distinct value counts are range-partitioned and sorted. The broadcast table of
    partition offsets has one row per shuffle partition, and at most ``n_cells`` values are collected.
    """
    counts = (
        df.groupBy(F.col(column).alias("value")).count().filter(F.isnotnull("value"))
    )
    partitioned = save(
        counts.repartitionByRange("value").withColumn("range", F.spark_partition_id())
    )
    partition_size = F.sum("count")
    partition_offsets = partitioned.groupBy("range").agg(
        (F.sum(partition_size).over(Window.orderBy("range")) - partition_size).alias(
            "n_before"
        ),
        F.sum(partition_size).over(Window.partitionBy()).alias("n_values"),
    )
    running_count = F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    n_bounds = F.expr(
        f"reach * {n_cells} div n_values - (reach - count) * {n_cells} div n_values"
    )
    bounds = (
        partitioned.join(F.broadcast(partition_offsets), "range")
        .withColumn("reach", F.col("n_before") + running_count)
        .select("reach", "value", n_bounds.alias("n_ended"))
        .filter(F.col("n_ended") > 0)
    )
    return [row.value for row in sorted(bounds.collect()) for _ in range(row.n_ended)][
        :-1
    ]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
