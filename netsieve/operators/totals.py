"""Single-pass subtotals that include a grand total even for empty input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = "level"


def _with_sentinel_row(df: DataFrame) -> DataFrame:
    """Append an all-null sentinel row, since Spark's rollup returns no rows for empty input."""
    sentinel = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_real")
    )
    return df.withColumn("_real", F.lit(True)).unionByName(
        sentinel, allowMissingColumns=True
    )


def _should_keep_group(keys: Sequence[str]) -> Column:
    return (F.bool_or("_real") | (F.grouping_id() == 2 ** len(keys) - 1)).alias(
        "_wanted"
    )


def rollup(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by each prefix of ``keys``. The measures must ignore nulls.

    ``level`` holds the name of the row's last grouping key, or 'fleet' for the grand total.
    """
    level_names = [F.when(F.grouping(key) == 0, key) for key in reversed(keys)]
    level = F.coalesce(*level_names, F.lit("fleet")).alias(LEVEL)
    totals = (
        _with_sentinel_row(df)
        .rollup(*keys)
        .agg(level, _should_keep_group(keys), *measures)
    )
    return totals.filter("_wanted").select(
        LEVEL, *totals.drop(LEVEL, "_wanted").columns
    )


def cube(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by each subset of ``keys`` (null means all). The measures must ignore nulls."""
    totals = _with_sentinel_row(df).cube(*keys).agg(_should_keep_group(keys), *measures)
    return totals.filter("_wanted").drop("_wanted")


def counts_per_key(keys: DataFrame, **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each named table, using one aggregation instead of outer joins.

    The tables must contain only keys that are present in ``keys``.
    """
    combined = keys.withColumn("_table", F.lit(None).cast("string"))
    for name, table in tables.items():
        combined = combined.union(table.select(*keys.columns, F.lit(name)))
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return combined.groupBy(keys.columns).agg(*counts)
