"""Aggregations and joins for skewed data, where one key holds a large share of the rows."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from netsieve.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_TASKS = 100_000
ROWS_PER_TASK = 1_000_000


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Iterable[str | Column],
) -> DataFrame:
    """Return ``columns`` of the latest row for each key, as sorted by ``order``.

    Spark plans a filter on the first row number as a partial group limit. Each task therefore keeps
    one row per key before the shuffle, so hot keys and duplicates add no extra cost.
    """
    sort_keys = {f"_order{index}": F.col(name) for index, name in enumerate(order)}
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, sort_keys))
    return (
        rows.select(
            *keys, *columns, *(key.alias(name) for name, key in sort_keys.items())
        )
        .withColumn("_number", F.row_number().over(window))
        .filter(F.col("_number") == 1)
        .drop("_number", *sort_keys)
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` rows, no lower than the default parallelism."""
    n_tasks = min(math.ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)
    return max(spark.sparkContext.defaultParallelism, n_tasks)


def total_bytes() -> Column:
    """Return an aggregate that estimates data size in bytes, to decide whether to broadcast."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution cannot split a skewed join whose other side is aggregated by the same
    key. So the lookup is measured and broadcast if it is small; otherwise the hot keys are salted.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Detecting hot keys scans the join keys
    of ``rows`` a second time, so materialize it first if it is expensive to compute.

    If the lookup is already materialized and measured, pass its ``total_bytes`` as ``n_bytes``.
    """
    on = list(on)
    if n_bytes is None:
        lookup = lookup if lookup.isLocal() else materialize(lookup)
        n_bytes = lookup.agg(total_bytes()).first()[0]
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    return join_salted(rows, lookup, on, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup`` with a salted shuffle, for lookups with a row per host or subnet.

    Broadcasting many short rows takes several times their raw size. ``rows`` is scanned twice.
    """
    on = list(on)
    # A key outside the MAX_TASKS most frequent holds less than one task's share of the rows.
    hot_key_counts = rows.groupBy(on).count().filter(F.col("count") > ROWS_PER_TASK)
    hot_keys = F.broadcast(
        hot_key_counts.orderBy(F.desc("count"), *on)
        .limit(MAX_TASKS)
        .select(*on, F.ceil(F.col("count") / ROWS_PER_TASK).alias("_ways"))
    )
    n_salts = F.coalesce("_ways", F.lit(1))
    # Derive the salt from the row and its partition ID, so that it is deterministic across task
    # retries and duplicates from different partitions stay spread out.
    scalar_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.xxhash64(*scalar_columns, F.spark_partition_id()), n_salts)
    salted = rows.join(hot_keys, on, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = salted.drop("_ways").join(
        replicated.drop("_ways").hint("merge"), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def join_stored_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_lookup`` against a stored table without materializing it again."""
    return join_lookup(rows, lookup, on, how, lookup.agg(total_bytes()).first()[0])
