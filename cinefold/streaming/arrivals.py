"""Deduplication of log records within and across micro-batches."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.dates import add_duration
from cinefold.storage.scratch import materialize
from cinefold.storage.store import Append, TableStore


@dataclass(frozen=True)
class NewRecords:
    """A batch's new `rows`, its event-time range, and the write that records them as seen."""

    rows: DataFrame
    first: Column
    last: Column
    record: Append

    def near(self, timestamp: Column, before: timedelta, after: timedelta) -> Column:
        """Check if `timestamp` is in the batch's time range, extended by `before` and `after`."""
        return timestamp.between(
            add_duration(self.first, -before), add_duration(self.last, after)
        )


def find_new_records(
    batch: DataFrame, store: TableStore, table: str, key: list[str], time_col: str
) -> NewRecords | None:
    """Return the batch's distinct rows that are not yet in `table`, or None if the batch is empty.

    Duplicates have the same `time_col`, so only the batch's time range is scanned and Parquet
    statistics skip the rest. The cost scales with the batch, not with the age of the stream.
    """
    time_range = batch.select(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if time_range[0] is None:
        return None
    min_time, max_time = (F.timestamp_micros(F.lit(bound)) for bound in time_range)
    existing_df = store.read(table, batch.schema).filter(
        F.col(time_col).between(min_time, max_time)
    )
    new_df = materialize(
        batch.distinct().join(existing_df, key, "left_anti").select(*batch.columns)
    )
    return NewRecords(new_df, min_time, max_time, Append(table, new_df))
