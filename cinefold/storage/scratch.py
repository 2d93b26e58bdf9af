"""Intermediate results stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinefold.storage.location import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For documents and other rows full of random ids, which Spark's default codec cannot compress.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """The library's place in the folder that the session names in `spark.checkpoint.dir`.

    A session on a single machine that names none gets a temporary folder. On a cluster that would
    lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinefold-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / "cinefold"


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return `output_dir` as a location if given, otherwise a new path in the shared folder."""
    return (
        Location(spark, output_dir)
        if output_dir
        else shared_folder(spark).fresh("output")
    )


def read_folders(spark: SparkSession, schema: StructType, uris: list[str]) -> DataFrame:
    """Read Parquet folders. With no `uris`, return a DataFrame that Catalyst knows is empty."""
    if uris:
        return spark.read.schema(schema).parquet(*uris)
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back.

    This truncates the lineage and freezes nondeterministic values. Unlike a checkpoint, the table
    also gives Catalyst accurate size statistics and allows column pruning downstream.
    It is deleted when the application exits, or when the enclosing `scratch_scope` ends.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _write(rows, codec=codec).uri
    )


class LoopState:
    """Materializes the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state. The previous state becomes unreadable."""
        previous, self._folder = self._folder, _write(rows)
        if previous:
            previous.remove()
        return rows.sparkSession.read.schema(rows.schema).parquet(self._folder.uri)


class MaterializedPartitions:
    """Like `materialize`, but partitioned by a low-cardinality column of path-safe strings.

    `names` lists the partition values without a Spark job, and Catalyst sees each partition's size.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._folder = _write(rows, column)
        self._prefix = f"{column}="
        self._schema = StructType(
            [field for field in rows.schema if field.name != column]
        )
        self.names = {
            n.removeprefix(self._prefix) for n in self._folder.names(f"{self._prefix}*")
        }

    def read(self, *names: str) -> DataFrame:
        """Read the given partitions, without the partition column."""
        paths = [
            (self._folder / f"{self._prefix}{name}").uri
            for name in self.names & {*names}
        ]
        return read_folders(self._folder.spark, self._schema, paths)


def _write(
    rows: DataFrame, partition_by: str | None = None, codec: str | None = None
) -> TemporaryFolder:
    folder = TemporaryFolder(shared_folder(rows.sparkSession))
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(folder.uri, partitionBy=partition_by, compression=codec)
    if scope is None:
        folder.remove_on_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, to limit disk usage in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
