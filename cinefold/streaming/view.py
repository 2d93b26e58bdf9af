"""Base class for all streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinefold.catalog import Catalog
from cinefold.model import LOG_SCHEMAS
from cinefold.storage.location import Location
from cinefold.storage.scratch import scratch_scope
from cinefold.storage.store import StagedWrite, TableStore, Write

# Approximate limit on the bytes read from each log per micro-batch when processing a backlog.
BATCH_BYTES_SETTING = "spark.cinefold.maxBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


class LiveView(ABC):
    """Tables in `store` that are initialized from `catalog` and updated incrementally from `logs`.

    Each micro-batch's writes are committed atomically with its batch id and query id. A batch that
    Spark retries after a failure is therefore either skipped or applied to exactly the state it saw
    the first time. If the checkpoint is lost, a new query reprocesses all files, which is safe
    because duplicate rows do not change any view. The catalog must not change for as long as the
    store is used.
    """

    logs: tuple[str, ...]

    def __init__(self, catalog: Catalog, store: TableStore):
        self.catalog = catalog
        self.store = store
        self._progress = store.folder / "progress"
        self._stream = cache(self._read_logs)

    @abstractmethod
    def select(self, logs: Mapping[str, DataFrame]) -> DataFrame:
        """Combine the log streams, using row-wise transformations, into the input of `update`."""

    def initial(self) -> list[Write]:
        """Return the writes that initialize the tables before the first batch."""
        return []

    @abstractmethod
    def update(self, batch: DataFrame) -> list[Write | StagedWrite]:
        """Return the writes that apply a micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the view's current contents from the store."""

    def load(self) -> None:
        """Write the initial tables, unless the store has them already."""
        if not self.store.version:
            with scratch_scope():
                self.store.commit(*self.initial())

    def follow(
        self, input_dir: Location, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the Parquet files that arrive in `<input_dir>/<log name>/`.

        `every` sets the trigger interval. By default the query processes available data and stops.
        """
        self.load()
        trigger_options = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self._stream(input_dir.uri)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger_options)
        )
        return writer.option("checkpointLocation", self._progress.uri).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, unless it is a replay of the last committed batch."""
        metadata = self._progress / "metadata"
        query_id = (
            json.loads(metadata.read_bytes())["id"] if metadata.exists() else None
        )
        batch_key = f"{query_id}/{batch_id}"
        if query_id is None or batch_key != self.store.last_batch:
            with scratch_scope():
                self.store.commit(*self.update(batch), batch=batch_key)

    def _read_logs(self, input_uri: str) -> DataFrame:
        def read_log(log: str) -> DataFrame:
            folder = Location(self.store.spark, input_uri) / log
            folder.make_folder()
            reader = self.store.spark.readStream.schema(LOG_SCHEMAS[log])
            max_bytes = self.store.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
            reader = reader.option("maxBytesPerTrigger", max_bytes)
            return reader.parquet(folder.uri, recursiveFileLookup=True)

        return self.select({log: read_log(log) for log in self.logs})
