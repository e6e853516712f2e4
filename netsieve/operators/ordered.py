"""Skew-tolerant window calculations over ordered groups of any size.

A plain window sends each group to one task. Here, large groups are range-partitioned into slices.
The window runs within each slice, and one summary row per slice propagates the result to later
slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.operators import skew
from netsieve.session import materialize

# When this column is present, windows are computed per slice. Slice IDs must be non-negative
# and non-decreasing in sort order.
SLICE = "_slice"

_UNSLICED_ID = -1


def _null_safe_add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried + local, carried, local)


def sort_with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Sort ``df`` once and add 1-based row numbers. The result preserves the sort order."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    # The upper bits hold the partition ID; the lower 33 hold the row's position in that partition.
    partition = F.shiftright(output_col, 33).cast("int")
    offsets = [0]
    n_before = 0
    for partition_id, size in sorted(sorted_df.groupBy(partition).count().collect()):
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id], n_before = (
            n_before + 1 - (partition_id << 33),
            n_before + size,
        )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + F.lit(np.array(offsets))[partition]
    )


@dataclass(frozen=True)
class Ordering:
    """Window specification that partitions by non-null ``keys`` and sorts by ``order``.

    ``row_weight`` is a row's cost relative to an ordinary row, for rows that hold whole documents.
    """

    keys: Sequence[str]
    order: Sequence[str]
    row_weight: int = 1

    def prepare(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows and slice oversized groups. Runs a count to detect them."""
        sizes = df.groupBy(*self.keys).agg(
            (F.count("*") * self.row_weight).alias("_work")
        )
        largest, total = (
            size or 0 for size in sizes.agg(F.max("_work"), F.sum("_work")).first()
        )
        n_tasks = skew.task_count(df.sparkSession, total)
        if not self.keys:
            return self._sliced(df, n_tasks)
        skew_threshold = skew.ROWS_PER_TASK // 4
        if largest <= skew_threshold:
            return df.repartition(n_tasks, *self.keys).distinct()
        hot_keys = materialize(
            sizes.filter(F.col("_work") > skew_threshold).drop("_work")
        )
        sliced = self._sliced(
            skew.join_lookup(df, hot_keys, self.keys, "left_semi"), n_tasks
        )
        unsliced = skew.join_lookup(df, hot_keys, self.keys, "left_anti").withColumn(
            SLICE, F.lit(_UNSLICED_ID)
        )
        return (
            unsliced.unionByName(sliced)
            .repartition(n_tasks, *self.keys, SLICE)
            .distinct()
        )

    def _sliced(self, df: DataFrame, n_slices: int) -> DataFrame:
        partitioned = df.distinct().repartitionByRange(
            n_slices, *self.keys, *self.order
        )
        # Range bounds are sampled, so materialize the slices to keep them stable on reuse.
        return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (null for the first row). ``value`` must not be null."""
        return self._before(
            df,
            output_col,
            value,
            running=F.last,
            summary=lambda column: F.max_by(column, F.struct(*self.order)),
            merge=lambda carried, local: F.coalesce(local, carried),
        )

    def sum_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows (0 for the first row)."""
        return self._before(df, output_col, value, F.sum, F.sum, _null_safe_add).fillna(
            0, output_col
        )

    def max_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows (null for the first row)."""
        return self._before(df, output_col, value, F.max, F.max, F.greatest)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Deduplicate rows and add 1-based row numbers within each group."""
        counted = self.sum_before(self.prepare(df), output_col, F.lit(1))
        return counted.withColumn(output_col, F.col(output_col) + 1).drop(SLICE)

    def runs(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Collapse consecutive distinct rows with equal ``value_cols`` into one row per run.

        Returns the keys, a 1-based ``run_no``, the values, ``n_rows``, and the first order column
        of the first row of this run (``run_start``) and of the next run (``run_end``).
        """
        state = F.struct(*value_cols).alias("_state")
        df = self.prepare(df.select(*self.keys, *self.order, state))
        df = self.previous(df, "_previous", F.col("_state"))
        is_run_start = ~F.col("_state").eqNullSafe(F.col("_previous"))
        df = self.sum_before(df, "_earlier", is_run_start.cast("long"))

        def build_marker(
            run_no: Column, state_col: str, n_rows: int, start: Column, end: Column
        ) -> Column:
            return F.struct(
                run_no.alias("run_no"),
                F.col(state_col).alias("_values"),
                F.lit(n_rows).alias("n_rows"),
                start.alias("run_start"),
                end.alias("run_end"),
            )

        # Each row counts towards its own run, and a run's first row also closes the previous run.
        position = F.col(self.order[0])
        null = F.lit(None)
        n_prior_starts = F.col("_earlier")
        row_marker = build_marker(
            n_prior_starts + is_run_start.cast("long"), "_state", 1, position, null
        )
        end_marker = F.when(
            is_run_start, build_marker(n_prior_starts, "_previous", 0, null, position)
        )
        return (
            df.select(*self.keys, F.inline(F.array(row_marker, end_marker)))
            .filter(F.col("run_no") > 0)
            .select(*self.keys, "run_no", "_values.*", "n_rows", "run_start", "run_end")
            .groupBy(*self.keys, "run_no", *value_cols)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("run_start").alias("run_start"),
                F.min("run_end").alias("run_end"),
            )
        )

    def extended_runs(
        self,
        runs: DataFrame,
        recent_rows: DataFrame,
        new_rows: DataFrame,
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Incrementally update ``runs`` with distinct ``new_rows``, which may be arbitrarily late.

        Each group is recomputed only from its earliest new row, so ``recent_rows`` need not hold
        anything older. If a run spans that cutoff, one placeholder row represents its earlier
        rows. All inputs are read twice.
        """
        keys = list(self.keys)
        time_col = self.order[0]
        cutoff = F.col("_cut")
        cutoffs = materialize(new_rows.groupBy(keys).agg(F.min(time_col).alias("_cut")))
        n_bytes = cutoffs.agg(skew.total_bytes()).first()[0]
        replayed = skew.join_lookup(recent_rows, cutoffs, keys, n_bytes=n_bytes).filter(
            F.col(time_col) >= cutoff
        )
        runs_with_cutoff = skew.join_lookup(runs, cutoffs, keys, "left", n_bytes)
        is_reopened = cutoff.isNotNull() & (F.coalesce("run_end", cutoff) >= cutoff)
        first_row = F.struct(
            "run_no", F.col("run_start").alias(time_col), *value_cols
        ).alias("_first")
        run_prefixes = materialize(
            runs_with_cutoff.filter(is_reopened)
            .select(*keys, "n_rows", first_row)
            .unionByName(
                replayed.select(*keys, F.lit(-1).alias("n_rows")),
                allowMissingColumns=True,
            )
            .groupBy(keys)
            .agg(F.min("_first").alias("_first"), F.sum("n_rows").alias("_n_before"))
            .filter(F.col("_n_before") > 0)
        )
        combined = new_rows.unionByName(replayed.drop("_cut")).unionByName(
            run_prefixes.select(*keys, "_first.*"), allowMissingColumns=True
        )
        n_omitted = F.when(F.col("run_no") == 1, F.col("_n_before") - 1)
        rebuilt = skew.join_lookup(
            self.runs(combined, value_cols), run_prefixes, keys, "left"
        ).withColumns(
            {
                "run_no": F.col("run_no")
                + F.coalesce(F.col("_first.run_no") - 1, F.lit(0)),
                "n_rows": F.col("n_rows") + F.coalesce(n_omitted, F.lit(0)),
            }
        )
        return runs_with_cutoff.filter(~is_reopened)[runs.columns].unionByName(
            rebuilt[runs.columns]
        )

    def _before(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        running: Callable[[Column], Column],
        summary: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def agg_preceding(
            column: Column, keys: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*order)
            return running(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if SLICE not in df.columns:
            return df.withColumn(
                output_col, agg_preceding(value, self.keys, self.order)
            )
        slice_keys = [*self.keys, SLICE]
        # This window sees one row per slice, so it is small even when there are no keys.
        carryover = (
            df.filter(F.col(SLICE) != _UNSLICED_ID)
            .groupBy(slice_keys)
            .agg(summary(value).alias("_total"))
            .select(
                *slice_keys,
                agg_preceding(F.col("_total"), self.keys, [SLICE]).alias("_carry")
            )
            .filter(F.col("_carry").isNotNull())
        )
        return (
            df.withColumn(output_col, agg_preceding(value, slice_keys, self.order))
            .join(carryover, slice_keys, "left")
            .withColumn(output_col, merge(F.col("_carry"), F.col(output_col)))
            .drop("_carry")
        )
