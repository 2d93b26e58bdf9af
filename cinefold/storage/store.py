"""Atomic multi-table commits and upserts on Parquet, using plain Spark reads and writes.

Every write goes to a new folder. A commit then adds a small record listing each table's folders,
so readers see all of a commit or none of it and a failed job cannot corrupt a table. Upserts are
merge-on-read: only changed rows are written, and reads filter out superseded rows with one
anti-join. Once upserts make up a significant share of a partition, it is compacted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from operator import call
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinefold.operators.joins import union_all
from cinefold.storage.folders import (
    PARTITION,
    VERSION,
    DataFolder,
    RowFilter,
    TableFiles,
    buckets_of,
    partition_of,
)
from cinefold.storage.journal import Journal
from cinefold.storage.location import Location
from cinefold.storage.parallel import run_in_parallel
from cinefold.storage.scratch import output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SideOutput:
    """Routes rows matching `when` to another table, in the same pass over the data.

    `notes` lists the columns, such as rejection reasons, that only the side table keeps.
    """

    table: str
    when: Column
    notes: Sequence[str] = ()


@dataclass(frozen=True)
class Layout:
    """The partitioning and bucketing of a write.

    `partition` derives a path-safe partition value from the key. Reads prune unneeded partitions,
    and each is compacted independently. With `buckets`, stored rows are joined to the keys that
    supersede them without a shuffle; the key must then be non-null and not skewed.
    """

    partition: Column | None = None
    buckets: int = 0


@dataclass(frozen=True)
class Write:
    """Rows to write to one table. `key` lists the columns that later upserts match on."""

    table: str
    rows: DataFrame
    key: Sequence[str] = ()
    aside: SideOutput | None = None
    layout: Layout = field(default=Layout(), kw_only=True)


class Replace(Write):
    """Overwrites the whole table."""


class Append(Write):
    """Appends rows to the table."""


@dataclass(frozen=True)
class Upsert(Write):
    """Replaces all stored rows that share a key with the new rows.

    If given, `touched` must cover the keys of `rows`. All stored rows with its keys are removed, so
    a key without new rows is deleted. Otherwise, side output rows replace nothing in this table.
    """

    touched: DataFrame | None = None


@dataclass(frozen=True)
class StagedWrite:
    """A write whose files are saved but not yet committed."""

    added: dict[str, TableFiles]
    replaces: bool


def _apply_staged_writes(
    tables: dict[str, TableFiles], staged: Sequence[StagedWrite]
) -> dict[str, TableFiles]:
    replaced = {name for write in staged if write.replaces for name in write.added}
    tables = {name: files for name, files in tables.items() if name not in replaced}
    for write in staged:
        for name, files in write.added.items():
            tables[name] = files.on_top_of(tables.get(name))
    return tables


class TableStore:
    """A folder of versioned tables updated by atomic commits. Supports one writer at a time.

    An instance reads the version that was current when it was opened, or that it last committed.
    DataFrames are snapshots, unaffected by later commits. `properties` holds JSON metadata that is
    saved with every commit.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark
        self._data = DataFolder(folder / "data")
        self._journal = Journal(folder / "commits")
        self._publishing = Lock()
        self.version = self._journal.last_number()
        record = self._journal.read(self.version) if self.version else {}
        tables = record.get("tables", {})
        self._tables = {name: TableFiles(**files) for name, files in tables.items()}
        self.last_batch: str | None = record.get("last_batch")
        self.properties: dict = record.get("properties", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        partitions: Iterable[str] | None = None,
        narrow: RowFilter | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally limited to `partitions`.

        Given a `schema`, a table that was never written reads as empty. `narrow` is a key filter
        that is applied before the join that removes superseded rows.
        """
        return self.read_versioned(table, schema, partitions, narrow).drop(VERSION)

    def read_versioned(
        self,
        table: str,
        schema: StructType | str | None = None,
        partitions: Iterable[str] | None = None,
        narrow: RowFilter | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Like `read`, but include each row's commit version in the `VERSION` column.

        With `after_version`, only rows from later commits are read and older files are skipped.
        """
        if schema is not None and table not in self:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            files = TableFiles([column.jsonValue() for column in fields], [])
        else:
            files = self._tables[table].only(partitions).written_after(after_version)
        df = self._data.live_rows(files, narrow)
        if after_version:
            df = df.filter(F.col(VERSION) > after_version)
        return df.drop(PARTITION) if files.partitioned else df

    def read_history(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Like `read_versioned`, but include superseded rows still on disk. Needs no join."""
        files = replace(self._tables[table].only(partitions), superseding=())
        return self._data.live_rows(files).drop(PARTITION)

    def has_history(self, table: str, partitions: Iterable[str] | None = None) -> bool:
        """Check if a table or its `partitions` may hold superseded rows, without opening files."""
        return bool(self._tables[table].only(partitions).superseding)

    def read_with(
        self, table: str, right_df: DataFrame, schema: str | None = None
    ) -> DataFrame:
        """Left-join `read_versioned` to `right_df`, which must have at most one row per table key.

        The same join removes superseded rows, so even an unbucketed table is shuffled only once.
        """
        if table not in self:
            return union_all([self.read_versioned(table, schema), right_df.limit(0)])
        return self._data.live_rows_with(self._tables[table], right_df).drop(PARTITION)

    def buckets(self, table: str, partitions: Iterable[str] | None = None) -> int:
        """Return the maximum bucket count of a table or its `partitions`, or 0 if unbucketed."""
        folders = self._tables[table].only(partitions).rows if table in self else ()
        return max(map(buckets_of, folders), default=0)

    def size(self, table: str, partitions: Iterable[str] | None = None) -> int:
        """Return the size in bytes of a table or its `partitions`, without opening files."""
        return self._data.size(self._tables[table].only(partitions))

    def stage(self, write: Write) -> StagedWrite:
        """Save the files of a write. They are invisible to readers until committed."""
        version = self.version + 1
        key = list(write.key)
        side_output = write.aside
        layout = write.layout
        metadata_cols = [F.lit(version).cast("long").alias(VERSION)]
        if layout.partition is not None:
            metadata_cols.append(layout.partition.cast("string").alias(PARTITION))

        def save(df: DataFrame, *partition_by: str) -> list[str]:
            versioned_df = df.select("*", *metadata_cols)
            return self._data.save(
                versioned_df, version, key, layout.buckets, *partition_by
            )

        save_tasks = [partial(save, write.rows)]
        if side_output:
            flagged_df = write.rows.withColumn(
                "aside", F.coalesce(side_output.when, F.lit(False))
            )
            save_tasks = [partial(save, flagged_df, "aside")]
        if isinstance(write, Upsert) and write.touched is not None:
            save_tasks.append(partial(save, write.touched.select(*key)))
        saved_folders, *touched_folders = run_in_parallel(self.spark, call, save_tasks)
        main_folders = [
            folder for folder in saved_folders if "/aside=true" not in folder
        ]

        def build_files(
            row_folders: list[str], key_folders: list[str], exclude: Sequence[str] = ()
        ) -> TableFiles:
            columns = [
                c.jsonValue() for c in write.rows.schema if c.name not in exclude
            ]
            superseding = (
                (touched_folders or [key_folders])[0]
                if isinstance(write, Upsert)
                else []
            )
            return TableFiles(
                columns, key, row_folders, superseding, (), layout.partition is not None
            )

        added = {
            write.table: build_files(
                main_folders, main_folders, side_output.notes if side_output else ()
            )
        }
        if side_output:
            added[side_output.table] = build_files(
                sorted({*saved_folders} - {*main_folders}), saved_folders
            )
        return StagedWrite(added, isinstance(write, Replace))

    def preview(self, staged: StagedWrite) -> TableStore:
        """Return a copy of this store with a staged write applied. Use it for reading only."""
        snapshot = copy(self)
        snapshot._tables = _apply_staged_writes(self._tables, [staged])
        return snapshot

    def commit(self, *writes: Write | StagedWrite, batch: str | None = None) -> None:
        """Run the writes in parallel and commit them atomically, with an optional micro-batch id.

        Written partitions that need compaction are compacted in the same commit. Threads may commit
        concurrently through one instance, as long as their keys are disjoint.
        """
        staged = [write for write in writes if isinstance(write, StagedWrite)]
        staged += run_in_parallel(
            self.spark, self.stage, (w for w in writes if isinstance(w, Write))
        )
        written_partitions: dict[str, set[str]] = {}
        for write in staged:
            for name, files in write.added.items():
                folders = [*files.rows, *files.superseding]
                written_partitions.setdefault(name, set()).update(
                    map(partition_of, folders)
                )
        tables = _apply_staged_writes(self._tables, staged)
        compactions = {
            name: self._data.compaction(tables[name].only(partitions), self.version + 1)
            for name, partitions in written_partitions.items()
        }
        self._publish(staged, compactions, batch)
        log.info("published %s in %s", list(written_partitions), self.folder.uri)

    def compact(self) -> None:
        """Rewrite every upserted partition without its superseded rows, so reads need no join."""
        compactions = run_in_parallel(
            self.spark,
            lambda files: self._data.compaction(files, self.version + 1, thorough=True),
            self._tables.values(),
        )
        self._publish([], dict(zip(self._tables, compactions)), None)

    def rearrange(self, layouts: Mapping[str, Layout], **properties) -> None:
        """Rewrite whole tables in new layouts and commit them with the `properties` describing them.

        The rows are unchanged but take this commit's version. On failure, neither the store nor
        this instance is modified.
        """
        rewrites = [
            Replace(table, self.read(table), self._tables[table].key, layout=layout)
            for table, layout in layouts.items()
        ]
        self._publish(
            run_in_parallel(self.spark, self.stage, rewrites), {}, None, properties
        )
        log.info("rearranged %s in %s", list(layouts), self.folder.uri)

    def unused_folders(self) -> list[Location]:
        """List folders that this version does not reference. Deleting them is up to the owner."""
        used = {
            f
            for files in self._tables.values()
            for f in (*files.rows, *files.superseding)
        }
        parents = {
            folder.rsplit("/", levels)[0] for folder in used for levels in (1, 2)
        } - used

        def find_unused(prefix: str, pattern: str) -> Iterable[Location]:
            for name in (self._data.root / prefix).names(pattern):
                if prefix + name in parents:
                    yield from find_unused(f"{prefix}{name}/", "*=*")
                elif prefix + name not in used:
                    yield self._data.root / (prefix + name)

        return list(find_unused("", "*"))

    def _publish(
        self,
        staged: Sequence[StagedWrite],
        compactions: dict[str, tuple[TableFiles, TableFiles]],
        batch: str | None,
        new_properties: Mapping | None = None,
    ) -> None:
        with self._publishing:
            tables = _apply_staged_writes(self._tables, staged)
            for name, (old, new) in compactions.items():
                tables[name] = tables[name].exchanged(old, new)
            last_batch = self.last_batch if batch is None else batch
            record = {
                "tables": {name: asdict(files) for name, files in tables.items()},
                "last_batch": last_batch,
                "properties": {**self.properties, **(new_properties or {})},
            }
            self._journal.add(self.version + 1, record)
            self.properties.update(new_properties or {})
            self.version, self._tables, self.last_batch = (
                self.version + 1,
                tables,
                last_batch,
            )


def open_store(spark: SparkSession, output_dir: str | None = None) -> TableStore:
    """Open the store in `output_dir`, or a new one in the session's shared folder."""
    return TableStore(output_folder(spark, output_dir))
