"""Shared streaming utilities: options, deduplication and query execution.

No stream uses a watermark, so late rows are never dropped by Spark. Per-row state is stored in
logs partitioned by day, and each micro-batch reads only the partitions it needs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.functions import times
from netsieve.operators.skew import latest
from netsieve.session import materialize
from netsieve.small_tables import create_small_df
from netsieve.sources.results import Results

# Id of the empty batch that creates the output tables when a stream has received no input.
_BEFORE_FIRST_BATCH = -1

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger settings for a stream.

    A stream stops after processing the available input, unless ``every`` sets a trigger interval.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def run(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        results: Results,
        name: str,
        mode: str = "append",
    ) -> DataFrame:
        """Run ``batch_handler`` on each micro-batch and return the rows of its output log ``name``.

        The stream resumes from its checkpoint. If it has never had input, its tables are empty.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=results.checkpoint(name))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not results.log(name).exists():
            batch_handler(
                create_small_df(results.spark, [], stream.schema), _BEFORE_FIRST_BATCH
            )
        return results.log(name).read()


DEFAULT_OPTIONS = StreamOptions()


class StreamDeduplicator:
    """Deduplicates rows by id across batches. Duplicates must have the same ``time_column`` value."""

    def __init__(self, results: Results, name: str, id_column: str, time_column: str):
        self._seen = results.log(name, day=times.utc_date(F.col(time_column)))
        self._id, self._time = id_column, time_column

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per id not seen in an earlier batch, materialized for reuse."""
        seen_ids = self._seen.on_days_of(batch.select(self._id, self._time), batch_id)
        deduplicated = latest(
            batch, [self._id], [self._id], batch.drop(self._id).columns
        )
        new_rows = materialize(
            deduplicated.join(seen_ids, self._id, "left_anti")[batch.columns]
        )
        self._seen.append(new_rows.select(self._id, self._time), batch_id)
        return new_rows
