"""A persisted history of runs of equal values, updated from batches that may arrive out of order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.functions import times
from netsieve.operators.ordered import Ordering
from netsieve.sources.logs import BATCH, BatchLog
from netsieve.sources.results import Results


@dataclass(frozen=True)
class RunHistory:
    """A table of ``Ordering.runs`` output, with ``renamed`` applied, plus a log of its input rows.

    A late row can split a run, so all rows are logged, partitioned by day. Each batch reads the
    stored runs and only the log partitions from its earliest day onward. Rows are ordered by
    timestamp, then by id.
    """

    results: Results
    name: str
    log_name: str
    ordering: Ordering
    values: Sequence[str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _log(self) -> BatchLog:
        return self.results.log(
            self.log_name, day=times.utc_date(F.col(self.ordering.order[0]))
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge the rows that are not yet logged and return all runs. ``batch`` is read twice."""
        table = self.results.table(self.name)
        log = self._log
        df = batch.select(*self.ordering.keys, *self.ordering.order, *self.values)
        first_pending_id = self._first_pending()
        batch_id = next(i for i in count(first_pending_id) if not log.has_batch(i))
        logged_rows = log.on_days_of(df, batch_id)
        new_rows = df.distinct().join(logged_rows, self.ordering.order[-1], "left_anti")
        log.append(new_rows[df.columns], batch_id)

        # Includes rows that an interrupted earlier call logged but never merged.
        pending_rows = log.read(F.col(BATCH) >= first_pending_id)
        if table.exists():
            original_names = {new: old for old, new in self.renamed.items()}
            stored_runs = table.read().withColumnsRenamed(original_names)
            recent_rows = log.since_first_day_of(pending_rows, first_pending_id)
            runs = self.ordering.extended_runs(
                stored_runs, recent_rows, pending_rows, self.values
            )
        else:
            runs = self.ordering.runs(pending_rows, self.values)
        return table.replace(
            runs.withColumnsRenamed(dict(self.renamed)), batch_id=batch_id
        )

    def rows_since(self, batch: DataFrame) -> DataFrame:
        """Return the merged rows from the earliest day in ``batch`` onward."""
        return self._log.since_first_day_of(batch, self._first_pending())

    def _first_pending(self) -> int:
        table = self.results.table(self.name)
        return table.latest_version().batch_id + 1 if table.exists() else 0
