"""The folders that make up a stored table, and how Spark writes, reads and compacts them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.sieve import apply_to_candidates
from cinefold.operators.skew import fits_broadcast
from cinefold.storage.buckets import buckets_for_bytes, read_bucketed, write_bucketed
from cinefold.storage.location import Location
from cinefold.storage.scratch import HIGH_COMPRESSION_CODEC, read_folders

# Metadata columns: the commit version that wrote the row and, if partitioned, its partition.
VERSION, PARTITION = "_version", "_partition"

# A copy of the partition column for `partitionBy`, which moves its values into folder names.
_FOLDER_COLUMN = "_part"

MAX_FOLDERS = 24

# A partition is compacted once at least this many upserts have grown it by this fraction.
COMPACT_AFTER_UPSERTS = 8
COMPACTION_THRESHOLD = 0.25

# Folders whose bucket count is lower than others' by over this factor are small enough to shuffle.
_REBUCKET_FACTOR = 8

_SIZE_CACHE_ENTRIES = 2**18

RowFilter = Callable[[DataFrame], DataFrame]


def partition_of(folder: str) -> str:
    """Return the folder's partition value, or an empty string if the table is unpartitioned."""
    return folder.partition(f"/{_FOLDER_COLUMN}=")[2]


def buckets_of(folder: str) -> int:
    """Return the bucket count that a folder was written with, or 0 if it is unbucketed."""
    match = re.match(r"v\d+x(\d+)-", folder)
    return int(match[1]) if match else 0


def _group_folders[K](
    folders: Iterable[str], key_func: Callable[[str], K]
) -> dict[K, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key_func(folder)].append(folder)
    return groups


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest, as stored in a commit record.

    `rows` lists the data folders. `superseding` lists the folders whose keys supersede rows from
    earlier versions. `newest` lists the folders in `rows` with no later upsert in their partition.
    """

    columns: list[dict]
    key: list[str]
    rows: Sequence[str] = ()
    superseding: Sequence[str] = ()
    newest: Sequence[str] = ()
    partitioned: bool = False

    def schema(self, column_names: Collection[str] | None = None) -> StructType:
        """Return the schema of the given stored columns (default all) plus the metadata columns."""
        fields = map(StructField.fromJson, self.columns)
        schema = StructType(
            [
                field
                for field in fields
                if column_names is None or field.name in column_names
            ]
        )
        schema.add(VERSION, "long")
        return schema.add(PARTITION, "string") if self.partitioned else schema

    def only(self, partitions: Iterable[str] | None) -> TableFiles:
        """Prune the manifest to the given partitions. None keeps all partitions."""
        if partitions is None or not self.partitioned:
            return self
        selected = set(partitions)
        rows, superseding, newest = (
            [folder for folder in folders if partition_of(folder) in selected]
            for folders in (self.rows, self.superseding, self.newest)
        )
        return replace(self, rows=rows, superseding=superseding, newest=newest)

    def written_after(self, version: int) -> TableFiles:
        """Prune the manifest to the folders written after `version`."""
        rows, superseding = (
            [
                folder
                for folder in folders
                if int(re.match(r"v(\d+)", folder)[1]) > version
            ]
            for folders in (self.rows, self.superseding)
        )
        return replace(self, rows=rows, superseding=superseding)

    def on_top_of(self, base: TableFiles | None) -> TableFiles:
        """Return the manifest that results from applying this write to `base`."""
        base = base or replace(self, rows=(), superseding=())
        if base.partitioned != self.partitioned:
            raise ValueError("only a Replace can change whether a table is partitioned")
        existing_partitions = set(map(partition_of, base.rows))
        key_folders = [
            folder
            for folder in self.superseding
            if partition_of(folder) in existing_partitions
        ]
        upserted_partitions = set(map(partition_of, key_folders))
        return replace(
            self,
            key=self.key or base.key,
            rows=[*base.rows, *self.rows],
            superseding=[*base.superseding, *key_folders],
            newest=[
                *(f for f in base.newest if partition_of(f) not in upserted_partitions),
                *self.rows,
            ],
        )

    def exchanged(self, old: TableFiles, new: TableFiles) -> TableFiles:
        """Replace the folders of `old` with those of `new`. No-op if any were already removed."""
        old_rows = set(old.rows)
        old_keys = set(old.superseding)
        if not (old_rows.issubset(self.rows) and old_keys.issubset(self.superseding)):
            return self
        return replace(
            self,
            rows=[*(f for f in self.rows if f not in old_rows), *new.rows],
            superseding=[
                *(f for f in self.superseding if f not in old_keys),
                *new.superseding,
            ],
            newest=[f for f in self.newest if f not in old_rows],
        )


def _is_superseded() -> Column:
    return F.col("_rewritten_in") > F.col(VERSION)


class DataFolder:
    """The root folder for a store's data files. Its subfolders are immutable once written."""

    def __init__(self, root: Location):
        self.root = root
        self._size = lru_cache(_SIZE_CACHE_ENTRIES)(
            lambda folder: (root / folder).size()
        )

    def save(
        self,
        rows: DataFrame,
        version: int,
        key: Sequence[str],
        buckets: int,
        *split_by: str,
    ) -> list[str]:
        """Write rows and return the new folders, one per partition and value of `split_by`."""
        folder = self.root.fresh(f"v{version}x{buckets}" if buckets else f"v{version}")
        partition_cols = list(split_by)
        if PARTITION in rows.columns:
            rows = rows.withColumn(_FOLDER_COLUMN, F.col(PARTITION))
            partition_cols.append(_FOLDER_COLUMN)
            if not buckets:
                rows = rows.hint("rebalance", _FOLDER_COLUMN).sortWithinPartitions(
                    *partition_cols, *key
                )
        if buckets:
            write_bucketed(rows, folder, buckets, key, partition_cols)
        else:
            rows.write.parquet(
                folder.uri,
                partitionBy=partition_cols,
                compression=HIGH_COMPRESSION_CODEC,
            )
        paths = [folder.uri.removeprefix(self.root.uri + "/")]
        for _ in partition_cols:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in (self.root / parent).names("*=*")
            ]
        return paths

    def size(self, files: TableFiles) -> int:
        """Return the size of the stored rows in bytes, including superseded rows."""
        return sum(map(self._size, files.rows))

    def live_rows(
        self, files: TableFiles, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the rows that are not superseded. `narrow` filters by key before the join."""
        upserted_partitions = set(map(partition_of, files.superseding))
        newest = set(files.newest)

        def scan(folders: list[str], buckets: int) -> DataFrame:
            rows = self._scan(files, folders, buckets)
            return narrow(rows) if narrow else rows

        def read_live_rows(folders: list[str], buckets: int) -> DataFrame:
            stale_folders = [
                f
                for f in folders
                if partition_of(f) in upserted_partitions and f not in newest
            ]
            if not stale_folders:
                return scan(folders, buckets)
            affected_files = files.only(map(partition_of, stale_folders))
            keys = self._superseding_keys(affected_files)
            if narrow and not fits_broadcast(keys):
                keys = narrow(keys)
            if buckets and set(map(buckets_of, affected_files.superseding)) != {
                buckets
            }:
                keys = keys.repartition(buckets, *files.key)
            # If the join may shuffle entire folders, bypass it for those with no superseded rows.
            bypass_folders = (
                [] if buckets or narrow else sorted({*folders} - {*stale_folders})
            )
            rows = scan(stale_folders if bypass_folders else folders, buckets)
            rows = _drop_superseded(rows, keys, files.key, buckets)
            return rows.union(scan(bypass_folders, buckets)) if bypass_folders else rows

        return _union_bucket_groups(
            files.rows, read_live_rows, beside=files.superseding
        )

    def live_rows_with(self, files: TableFiles, lookup_df: DataFrame) -> DataFrame:
        """Left-join the live rows to `lookup_df`, reusing the join that drops superseded rows."""
        annotations_df = union_all([lookup_df, self._superseding_keys(files)])
        agg_exprs = [
            F.max(name).alias(name)
            for name in annotations_df.columns
            if name not in files.key
        ]

        def join_bucket_group(folders: list[str], buckets: int) -> DataFrame:
            copartitioned = (
                annotations_df.repartition(buckets, *files.key)
                if buckets
                else annotations_df
            )
            by_key = copartitioned.groupBy(*files.key).agg(*agg_exprs)
            return _join_stored_rows(
                self._scan(files, folders, buckets), by_key, files.key, buckets, "left"
            )

        rows = _union_bucket_groups(
            files.rows, join_bucket_group, beside=[*files.rows, *files.superseding]
        )
        return rows.filter(F.coalesce(~_is_superseded(), F.lit(True))).drop(
            "_rewritten_in"
        )

    def compaction(
        self, files: TableFiles, version: int, thorough: bool = False
    ) -> tuple[TableFiles, TableFiles]:
        """Compact partitions as needed, and return the obsolete folders and their replacements.

        Heavily upserted partitions (any upserted partition if `thorough`) are rewritten without
        their superseded rows. In other partitions with too many folders, the smallest half of the
        folders are merged into one.
        """
        row_folders, key_folders = (
            _group_folders(paths, partition_of)
            for paths in (files.rows, files.superseding)
        )
        old_rows, obsolete_keys, old_keys = [], [], []
        for partition in {*row_folders, *key_folders}:
            if key_folders[partition] and (
                thorough
                or self._is_worn(row_folders[partition], key_folders[partition])
            ):
                old_rows += row_folders[partition]
                obsolete_keys += key_folders[partition]
            else:
                old_rows += self._surplus(row_folders[partition])
                old_keys += self._surplus(key_folders[partition])

        def rewrite(folders: list[str], read_df: Callable[[], DataFrame]) -> list[str]:
            if not folders:
                return []
            if buckets := max(map(buckets_of, folders)):
                size_bytes = sum(map(self._size, folders))
                buckets = max(buckets, buckets_for_bytes(self.root.spark, size_bytes))
            return self.save(read_df(), version, files.key, buckets)

        def read_live_rows() -> DataFrame:
            return self.live_rows(replace(files, rows=old_rows))

        def read_latest_keys() -> DataFrame:
            versioned_keys = self._keys(files, old_keys)
            by_key = versioned_keys.groupBy(
                [name for name in versioned_keys.columns if name != VERSION]
            )
            return by_key.agg(F.max(VERSION).alias(VERSION))

        return (
            replace(files, rows=old_rows, superseding=obsolete_keys + old_keys),
            replace(
                files,
                rows=rewrite(old_rows, read_live_rows),
                superseding=rewrite(old_keys, read_latest_keys),
            ),
        )

    def _scan(
        self,
        files: TableFiles,
        folders: list[str],
        buckets: int,
        column_names: list[str] | None = None,
    ) -> DataFrame:
        if buckets:
            return read_bucketed(
                self.root, folders, files.schema(column_names), buckets, files.key
            )
        uris = [(self.root / folder).uri for folder in folders]
        return read_folders(self.root.spark, files.schema(column_names), uris)

    def _keys(self, files: TableFiles, folders: Sequence[str]) -> DataFrame:
        return _union_bucket_groups(
            folders, lambda group, buckets: self._scan(files, group, buckets, files.key)
        )

    def _superseding_keys(self, files: TableFiles) -> DataFrame:
        keys = self._keys(files, files.superseding)
        return keys.select(*files.key, F.col(VERSION).alias("_rewritten_in"))

    def _is_worn(self, rows: list[str], superseding: list[str]) -> bool:
        if len(superseding) < COMPACT_AFTER_UPSERTS:
            return False
        sizes = list(map(self._size, {*rows, *superseding}))
        return sum(sizes) >= (1 + COMPACTION_THRESHOLD) * max(sizes)

    def _surplus(self, folders: list[str]) -> list[str]:
        if len(folders) <= MAX_FOLDERS:
            return []
        return sorted(folders, key=self._size)[: len(folders) // 2]


def _union_bucket_groups(
    folders: Sequence[str],
    read_group: Callable[[list[str], int], DataFrame],
    beside: Sequence[str] = (),
) -> DataFrame:
    """Group folders by bucket count, read each group with `read_group`, and union the results.

    Folders with too few buckets to hold the keys of the `beside` folders are read as unbucketed.
    """
    min_buckets = max(map(buckets_of, beside), default=0) / _REBUCKET_FACTOR
    groups = _group_folders(
        folders, lambda f: buckets_of(f) if buckets_of(f) >= min_buckets else 0
    )
    return union_all(
        read_group(group, buckets) for buckets, group in (groups or {0: []}).items()
    )


def _drop_superseded(
    rows: DataFrame, keys: DataFrame, key: list[str], buckets: int
) -> DataFrame:
    """Drop superseded rows. If unbucketed, only rows that may match `keys` are shuffled."""

    def anti_join(df: DataFrame) -> DataFrame:
        return _join_stored_rows(df, keys, key, buckets, "left_anti", _is_superseded())

    return (
        anti_join(rows)
        if buckets
        else apply_to_candidates(rows, anti_join, keys.select(*key))
    )


def _join_stored_rows(
    rows: DataFrame,
    notes: DataFrame,
    key: list[str],
    buckets: int,
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Join the narrow `notes` table to stored rows without shuffling or sorting bucketed rows."""
    if not buckets:
        return lookup_join(rows, notes, key, how, also)
    key_aliases = {name: f"_noted_{name}" for name in key}
    conditions = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    conditions += [] if also is None else [also]
    notes = notes.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    return rows.join(notes, conditions, how).drop(*key_aliases.values())
