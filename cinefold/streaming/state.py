"""Streaming state for the edited catalog, hash-partitioned by key.

Every row is stored in the primary index `<table>.id`; the `shelf` column holds the index name.
Links are also stored in a secondary index per foreign key, to look up a film's links or the films
of a renamed person or genre. Each index is hash-partitioned by its key. A batch reads only the
partitions of the keys it looks up, and adds files only to those of the rows it changes. Oversized
partitions are split, so lookup cost stays roughly constant as the catalog grows after the initial
load.

Each row keeps the timestamp and id of its latest edit, and deleted rows remain as tombstones, so a
late or duplicate edit can neither overwrite a newer one nor restore a deleted row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import LINK_TABLES
from cinefold.operators.joins import union_all
from cinefold.operators.merge import compact_changes
from cinefold.operators.sieve import matching, bloom_filter_rows
from cinefold.operators.skew import HotKeys, estimated_bytes, fits_broadcast
from cinefold.plans.upkeep.changes import CHANGE_KEY, edited_columns
from cinefold.storage.buckets import (
    DEFAULT_BUCKET_BYTES,
    buckets_for_tables,
    buckets_for_bytes,
)
from cinefold.storage.folders import VERSION
from cinefold.storage.scratch import MaterializedPartitions, materialize
from cinefold.storage.store import Layout, Replace, StagedWrite, TableStore, Upsert

STATE_TABLE = "catalog_state"

# Partitions above this size are split back to the bucket size. That rewrites all rows, but only
# after severalfold growth, so the total cost of all splits is little more than that of the last.
PARTITION_BYTES_SETTING = "spark.cinefold.maxStatePartitionBytes"
DEFAULT_PARTITION_BYTES = 4 * DEFAULT_BUCKET_BYTES

_STATE_KEY = ["shelf", "key", "id"]
_PARTITION_COUNT_PROPERTY = "partitions_per_shelf"


@dataclass(frozen=True)
class _LinkForeignKey:
    """A foreign key from a link table to an entity table, with the link's opposite foreign key."""

    link: str
    column: str
    entity: str
    far_column: str
    far_entity: str

    @property
    def shelf(self) -> str:
        return f"{self.link}.{self.column}"


_LINK_FOREIGN_KEYS = tuple(
    fk
    for link in LINK_TABLES
    for fk in (
        _LinkForeignKey(
            link.name, "film_work_id", "film_work", link.target_key, link.target
        ),
        _LinkForeignKey(
            link.name, link.target_key, link.target, "film_work_id", "film_work"
        ),
    )
)


class _ProxySizedCatalog(Catalog):
    """A catalog that detects hot keys in a similar `proxy` catalog that is cheaper to read."""

    def __init__(self, open_table: Callable[[str], DataFrame], proxy: Catalog):
        super().__init__(open_table)
        self._similar = proxy

    def hot_credits(self, *columns: str) -> HotKeys:
        return self._similar.hot_credits(*columns)


def _get_latest_records(versions: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return the rows with the latest version for each `key`, including tombstones."""
    latest_version = F.max(VERSION).over(Window.partitionBy(*key))
    return versions.withColumn("current", F.col(VERSION) == latest_version).filter(
        "current"
    )


class CatalogState:
    """The state of the given catalog `tables`, including all edits committed to `store`."""

    def __init__(
        self, store: TableStore, tables: Sequence[str], partitions: int | None = None
    ):
        self._store = store
        self.tables = tables
        self._planned = partitions
        self.ends = [
            fk for fk in _LINK_FOREIGN_KEYS if fk.link in tables and fk.entity in tables
        ]

    @property
    def partitions(self) -> int:
        """The number of partitions per index: a power of two that grows with the catalog."""
        return self._planned or self._store.properties[_PARTITION_COUNT_PROPERTY]

    def slot(self, key: Column | str) -> Column:
        """Return the hash partition id of a key."""
        return F.pmod(F.hash(key), F.lit(self.partitions))

    def slots(self, ids: DataFrame) -> list[str]:
        """Return the distinct partition ids of the keys in a single-column DataFrame."""
        if self.partitions == 1:
            return ["0"]
        return [
            str(partition_id)
            for (partition_id,) in ids.select(self.slot(ids[0])).distinct().collect()
        ]

    def first_load(self, catalog: Catalog) -> Replace:
        """Return the write for a catalog's initial load. Its rows count as older than any edit."""
        num_partitions = max(
            buckets_for_tables(catalog[table]) for table in self.tables
        )
        self._store.properties[_PARTITION_COUNT_PROPERTY] = num_partitions

        def select_initial_rows(table: str) -> DataFrame:
            original = ["struct(created) AS original"] if table == "film_work" else []
            columns = [f"'{table}' AS table", *edited_columns(table), *original]
            return catalog[table].selectExpr(*columns)

        rows = union_all(map(select_initial_rows, self.tables)).selectExpr(
            "*",
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS deleted",
            "timestamp(NULL) AS first_saved",
        )
        indexed_rows = self._shelved(self._with_former_ends(rows))
        return Replace(
            STATE_TABLE, indexed_rows, _STATE_KEY, layout=Layout(self._partition())
        )

    def decide(self, changes: DataFrame) -> EditedRows:
        """Merge a batch of changes with the stored rows they target, keeping the latest edit.

        Superseded versions need not be filtered out first, as newer edits take precedence anyway.
        """
        # Union with the empty state so the result has the store's session and full schema.
        changes = union_all([self._store.read(STATE_TABLE, partitions=[]), changes])
        lookup_keys = changes.selectExpr(
            "table || '.id' AS shelf", "id AS key"
        ).distinct()
        partitions = self._partitions_of(
            lookup_keys, [f"{table}.id" for table in self.tables]
        )
        stored = self._with_former_ends(self._versions(partitions, lookup_keys))
        preserved_cols = [
            name for name in stored.columns if name.startswith(("original", "former_"))
        ]
        candidates = union_all([stored, changes]).drop("shelf", "key")
        last_stored = {
            name: F.max(F.struct(VERSION, name))[name] for name in preserved_cols
        }
        return EditedRows(
            compact_changes(candidates, CHANGE_KEY, **last_stored).drop(VERSION)
        )

    def with_room_for(self, edited: EditedRows) -> CatalogState:
        """Return the state with a partition count large enough for `edited`; see `reshelve`.

        Ids are unique and hash evenly, so one partition is enough to estimate a table's size.
        """

        def estimate_size(table: str) -> int:
            stored_bytes = self.partitions * self._store.size(
                STATE_TABLE, [f"{table}.id.0"]
            )
            return stored_bytes + estimated_bytes(edited.of(table))

        spark = self._store.spark
        max_table_bytes = max(map(estimate_size, edited.tables), default=0)
        limit = int(
            spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        required_partitions = (
            buckets_for_bytes(spark, max_table_bytes)
            if max_table_bytes > limit * self.partitions
            else 0
        )
        return CatalogState(
            self._store, self.tables, max(required_partitions, self.partitions)
        )

    def reshelve(self, result_layouts: Mapping[str, Layout]) -> None:
        """Repartition the stored state and rewrite the tables in `result_layouts` in one commit."""
        layouts = {STATE_TABLE: Layout(self._partition()), **result_layouts}
        self._store.rearrange(layouts, **{_PARTITION_COUNT_PROPERTY: self.partitions})

    def record(self, edited: EditedRows) -> Upsert:
        """Return the upsert that indexes edited rows and tombstones links under their old keys."""
        indexed_rows = self._shelved(edited.of(*self.tables))
        return Upsert(
            STATE_TABLE, indexed_rows, _STATE_KEY, layout=Layout(self._partition())
        )

    def after(self, staged: StagedWrite) -> CatalogState:
        """Return the state as it will be once a staged write is committed."""
        return CatalogState(self._store.preview(staged), self.tables)

    def touched(self, entity: str, edited: EditedRows) -> DataFrame:
        """Return the `id`s of entity rows affected by edits to them, their links or linked rows.

        A link whose foreign key changed affects both the old and the new referenced row.
        """
        id_dfs = [edited.ids(entity)]
        for fk in self.ends:
            if fk.entity == entity and fk.link in edited.tables:
                old_and_new_ids = f"explode(array_compact(array({fk.column}, former_{fk.column}))) AS id"
                id_dfs.append(edited.of(fk.link).selectExpr(old_and_new_ids))
        reverse_fks = [
            fk
            for fk in self.ends
            if fk.far_entity == entity and fk.entity in edited.tables
        ]
        if reverse_fks:
            lookup_keys = union_all(
                edited.of(fk.entity).selectExpr(f"'{fk.shelf}' AS shelf", "id AS key")
                for fk in reverse_fks
            )
            links = self._find(lookup_keys, [fk.shelf for fk in reverse_fks]).filter(
                "NOT deleted"
            )
            id_dfs.append(
                links.selectExpr(f"{reverse_fks[0].far_column} AS id").dropna()
            )
        return (
            materialize(union_all(id_dfs).distinct()) if len(id_dfs) > 1 else id_dfs[0]
        )

    def around(self, entity: str, ids: DataFrame) -> Catalog:
        """Return a catalog of the given entity rows, their links, and the rows they link to.

        A linked table small enough to fit in one partition is not filtered. If `ids` is too large
        to broadcast, some links of other rows may also be included.
        """
        if not fits_broadcast(ids):
            return self._around_many(entity, ids)
        fks_by_table = {fk.far_entity: fk for fk in self.ends if fk.entity == entity}
        indexes = [f"{entity}.id", *(fk.shelf for fk in fks_by_table.values())]
        partition_ids = self.slots(ids)
        matched_rows = self._read(
            [f"{index}.{n}" for index in indexes for n in partition_ids],
            ids.toDF("key"),
        )
        rows_by_table = MaterializedPartitions(
            matched_rows.filter("NOT deleted"), "table"
        )

        def read_table(table: str) -> DataFrame:
            if table not in fks_by_table:
                return rows_by_table.read(table)
            index, fk = f"{table}.id", fks_by_table[table]
            if self.partitions == 1:
                return self._store.read(STATE_TABLE, partitions=[f"{index}.0"]).filter(
                    "NOT deleted"
                )
            links = rows_by_table.read(fk.link)
            lookup_keys = links.selectExpr(
                f"'{index}' AS shelf", f"{fk.far_column} AS key"
            )
            return self._find(lookup_keys.distinct(), [index]).filter("NOT deleted")

        return Catalog(
            lambda table: read_table(table).selectExpr(*edited_columns(table))
        )

    def _around_many(self, entity: str, ids: DataFrame) -> Catalog:
        """Like `around`, but Bloom-filter links on read instead of shuffling or materializing them.

        Removing superseded rows takes a second pass over a large index, so it is avoided where
        possible. The entity's rows are deduplicated in the shuffle by `id` that downstream steps
        need anyway, and in hot key detection superseded links can only overestimate a group's size.
        """
        keys = ids.toDF("key")
        partition_ids = self.slots(ids)
        link_indexes = {fk.link: fk.shelf for fk in self.ends if fk.entity == entity}
        read_state = partial(self._store.read, STATE_TABLE)

        def read_history(index: str) -> DataFrame:
            partitions = [f"{index}.{n}" for n in partition_ids]
            return bloom_filter_rows(
                self._store.read_history(STATE_TABLE, partitions), keys
            )

        def read_table(table: str) -> DataFrame:
            if table == entity:
                rows = _get_latest_records(read_history(f"{table}.id")).join(
                    ids, "id", "left_semi"
                )
            elif table in link_indexes:
                rows = bloom_filter_rows(
                    read_state(
                        partitions=[f"{link_indexes[table]}.{n}" for n in partition_ids]
                    ),
                    keys,
                )
            else:
                rows = read_state(
                    partitions=[f"{table}.id.{n}" for n in range(self.partitions)]
                )
            # Most columns of an index are null, so Spark underestimates the size of the others.
            rows = rows if fits_broadcast(rows) else rows.hint("merge")
            return rows.filter("NOT deleted").selectExpr(*edited_columns(table))

        link_history = Catalog(
            lambda link: read_history(link_indexes[link]).filter("NOT deleted")
        )
        return _ProxySizedCatalog(read_table, link_history)

    def _partition(self) -> Column:
        return F.concat_ws(".", "shelf", self.slot("key"))

    def _find(self, lookup_keys: DataFrame, indexes: Sequence[str]) -> DataFrame:
        """Look up the current rows for each (`shelf`, `key`) pair in one scan of their partitions.

        All versions of a row share a key, so the matched rows are enough to determine the latest.
        """
        partitions = self._partitions_of(lookup_keys, indexes)
        versions = self._versions(partitions, lookup_keys)
        if not self._store.has_history(STATE_TABLE, partitions):
            return versions
        return _get_latest_records(versions, _STATE_KEY)

    def _partitions_of(
        self, lookup_keys: DataFrame, indexes: Sequence[str]
    ) -> list[str]:
        """Return the partitions holding the (`shelf`, `key`) pairs. Only names are collected."""
        if self.partitions == 1:
            return [f"{index}.0" for index in indexes]
        return [
            name
            for (name,) in lookup_keys.select(self._partition()).distinct().collect()
        ]

    def _versions(self, partitions: list[str], lookup_keys: DataFrame) -> DataFrame:
        return matching(self._store.read_history(STATE_TABLE, partitions), lookup_keys)

    def _read(self, partitions: list[str], lookup_keys: DataFrame) -> DataFrame:
        key_filter = partial(matching, keys=lookup_keys)
        return self._store.read(STATE_TABLE, partitions=partitions, narrow=key_filter)

    def _with_former_ends(self, rows: DataFrame) -> DataFrame:
        columns = dict.fromkeys(fk.column for fk in self.ends)
        return rows.selectExpr(
            "*", *(f"if(deleted, NULL, {c}) AS former_{c}" for c in columns)
        )

    def _shelved(self, rows: DataFrame) -> DataFrame:
        """Explode each row into its index entries, with tombstones for its former foreign keys."""
        entries = ["(table || '.id' AS shelf, id AS key, deleted AS deleted)"]
        for fk in self.ends:
            current_key = f"if(table = '{fk.link}' AND NOT deleted, {fk.column}, NULL)"
            former_col = f"former_{fk.column}"
            stale_key = f"if(table = '{fk.link}' AND NOT {former_col} <=> {current_key}, {former_col}, NULL)"
            for key, deleted in ((current_key, False), (stale_key, True)):
                entries.append(
                    f"('{fk.shelf}' AS shelf, {key} AS key, {deleted} AS deleted)"
                )
        payload_cols = (
            name for name in rows.columns if not name.startswith(("deleted", "former_"))
        )
        return rows.selectExpr(
            f"inline(array({', '.join(entries)}))", *payload_cols
        ).dropna(subset="key")


class EditedRows:
    """The resulting state of the rows edited by a batch, including tombstones.

    Links also carry their `former_` foreign keys, and films from the initial load their `original`
    creation timestamp. `tables` holds the names of the tables with edited rows.
    """

    def __init__(self, rows: DataFrame):
        self._parts = MaterializedPartitions(
            rows.withColumn("part", F.col("table")), "part"
        )
        self.tables = self._parts.names

    def of(self, *tables: str) -> DataFrame:
        """Return the edited rows of the given tables."""
        return self._parts.read(*tables)

    def ids(self, table: str) -> DataFrame:
        """Return the distinct ids of a table's edited rows."""
        return self.of(table).select("id")
