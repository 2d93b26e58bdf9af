"""Map the three edit logs to change records for the five catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import (
    CREDITS,
    DEFAULT_ROLE,
    FILM_FIELDS,
    GENRE_LINKS,
    LINK_TABLES,
    LinkTable,
)
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.merge import (
    CHANGE_COLUMNS,
    apply_changes,
    compact_changes,
    exclude_ids,
)
from cinefold.operators.sieve import bloom_filter_rows
from cinefold.storage.scratch import materialize

CHANGE_KEY = ["table", "id"]


@dataclass(frozen=True)
class _LogMapping:
    """Mapping from a table to its edit log.

    `columns` maps table columns to log columns. `selector` is the discriminator column that holds
    the table name when several tables share a log.
    """

    log: str
    columns: Mapping[str, str]
    selector: str | None = None


_LINK_COLUMNS = {"id": "link_id", "film_work_id": "film_id"}
_LOG_MAPPINGS = {
    "film_work": _LogMapping(
        "film_edits", {"id": "film_id"} | {field: field for field in FILM_FIELDS}
    ),
    "person": _LogMapping(
        "name_edits", {"id": "entity_id", "full_name": "name"}, "entity"
    ),
    "genre": _LogMapping(
        "name_edits",
        {"id": "entity_id", "name": "name", "description": "description"},
        "entity",
    ),
    CREDITS.name: _LogMapping(
        "link_edits",
        _LINK_COLUMNS | {"person_id": "target_id", "role": "role"},
        "link_table",
    ),
    GENRE_LINKS.name: _LogMapping(
        "link_edits", _LINK_COLUMNS | {"genre_id": "target_id"}, "link_table"
    ),
}


def edited_columns(table: str) -> list[str]:
    """Return a table's `id` and the columns an upsert sets: all except the audit timestamps."""
    return list(_LOG_MAPPINGS[table].columns)


def tables_in_log(log_name: str) -> list[str]:
    """Return the tables whose edits are recorded in the given log."""
    return [
        table for table, mapping in _LOG_MAPPINGS.items() if mapping.log == log_name
    ]


def to_log_columns(table: str, rows: DataFrame, *carry: str) -> DataFrame:
    """Rename a table's columns to match its log schema, passing through the `carry` columns."""
    mapping = _LOG_MAPPINGS[table]
    selector = [F.lit(table).alias(mapping.selector)] if mapping.selector else []
    renamed = (
        F.col(column).alias(log_column)
        for column, log_column in mapping.columns.items()
    )
    return rows.select(*selector, *renamed, *carry)


def _saved_value(log_column: str) -> Column:
    """Return the logged value unchanged, except that a null role defaults to `DEFAULT_ROLE`."""
    return (
        F.coalesce("role", F.lit(DEFAULT_ROLE))
        if log_column == "role"
        else F.col(log_column)
    )


def _table_changes(table: str, log_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    mapping = _LOG_MAPPINGS[table]
    is_delete = F.col("op") == "delete"
    table_edits = (
        log_df.filter(F.col(mapping.selector) == table) if mapping.selector else log_df
    )
    return table_edits.select(
        F.lit(table).alias("table"),
        *(
            _saved_value(log_column).alias(column)
            for column, log_column in mapping.columns.items()
        ),
        "edit_id",
        "edited_at",
        is_delete.alias("deleted"),
        F.when(~is_delete, F.col("edited_at")).alias("first_saved"),
        *carry,
    )


class CatalogChanges:
    """Changes to several tables in one DataFrame or stream, distinguished by the `table` column.

    The latest change to each row wins, ordered by `edited_at` and then `edit_id`. A delete removes
    the row, and any other op is an upsert.
    """

    def __init__(self, rows: DataFrame, is_net: bool = False):
        self.rows = rows
        self.is_net = is_net
        self._by_table: dict[str, DataFrame] = {}

    @classmethod
    def from_logs(
        cls,
        logs: Mapping[str, DataFrame],
        tables: tuple[str, ...] = tuple(_LOG_MAPPINGS),
        carry: Sequence[str] = (),
    ) -> CatalogChanges:
        """Build the changes to `tables` from edit logs keyed by name, keeping `carry` columns."""
        logged_tables = [table for table in tables if _LOG_MAPPINGS[table].log in logs]
        return cls(
            union_all(
                _table_changes(t, logs[_LOG_MAPPINGS[t].log], carry)
                for t in logged_tables
            )
        )

    def netted(self) -> CatalogChanges:
        """Compact to one change per row, materialized for plans that read it repeatedly."""
        return CatalogChanges(
            materialize(compact_changes(self.rows, CHANGE_KEY)), is_net=True
        )

    def of(self, table: str) -> DataFrame:
        """Return the changes to one table."""
        if table not in self._by_table:
            columns = [*_LOG_MAPPINGS[table].columns, *CHANGE_COLUMNS]
            self._by_table[table] = self.rows.filter(
                F.col("table") == table
            ).selectExpr(*columns)
        return self._by_table[table]

    def net(self, table: str) -> DataFrame:
        """Return the net change to each edited row of a table."""
        return self.of(table) if self.is_net else compact_changes(self.of(table))

    def ids(self, table: str) -> DataFrame:
        """Return the distinct ids of a table's edited rows."""
        return self.net(table).select("id")

    def applied_to(self, catalog: Catalog) -> Catalog:
        """Return the catalog with the changes applied."""
        return Catalog(lambda table: apply_changes(catalog[table], self.net(table)))

    def laid_over(self, catalog: Catalog) -> Catalog:
        """Return a view of the edited catalog, omitting the timestamps documents do not need."""
        return _MergedView(catalog, self)


class _MergedView(Catalog):
    """Union of unedited base rows and upserted rows, with filters pushed down to both sides."""

    def __init__(self, base: Catalog, changes: CatalogChanges):
        super().__init__(
            lambda table: self._merged(table, lambda catalog: catalog[table])
        )
        self._stored, self._changes = base, changes
        self._saved = Catalog(lambda table: changes.net(table).filter("NOT deleted"))

    def rows_with(self, table: str, column: str, values: DataFrame) -> DataFrame:
        return self._merged(
            table, lambda catalog: catalog.rows_with(table, column, values)
        )

    def _merged(self, table: str, read: Callable[[Catalog], DataFrame]) -> DataFrame:
        columns = edited_columns(table)
        base_rows = read(self._stored).selectExpr(*columns)
        unedited_rows = exclude_ids(base_rows, self._changes.ids(table))
        return unedited_rows.union(read(self._saved).selectExpr(*columns))


def bump_film_modified(
    films: DataFrame, changes: CatalogChanges, *extra_edits: DataFrame
) -> DataFrame:
    """Advance each film's `modified` to its latest link edit, so that the sync picks it up.

    `extra_edits` are additional DataFrames of `film_work_id` and `edited_at`, treated as link edits.
    """
    edits = union_all([*(changes.of(link.name) for link in LINK_TABLES), *extra_edits])
    edits_by_film = edits.groupBy(F.col("film_work_id").alias("id"))
    joined = films.join(
        edits_by_film.agg(F.max("edited_at").alias("touched")), "id", "left"
    )
    return joined.withColumn("modified", F.greatest("modified", "touched")).drop(
        "touched"
    )


def links_to_deleted(
    catalog: Catalog, changes: CatalogChanges, link: LinkTable
) -> DataFrame:
    """Return the `film_work_id` and deletion time for each link to a deleted person or genre."""
    deletes = changes.net(link.target).filter("deleted")
    deletes = deletes.select(F.col("id").alias(link.target_key), "edited_at")
    links = bloom_filter_rows(catalog[link.name], deletes.select(link.target_key))
    return lookup_join(links, deletes, link.target_key).select(
        "film_work_id", "edited_at"
    )
