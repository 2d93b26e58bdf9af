"""Access to the five catalogue tables and the common views that jobs build on."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.model import (
    CATALOG_SCHEMAS,
    CREDITS,
    LABEL_COLUMNS,
    LINK_TABLES,
    LinkTable,
)
from cinefold.operators.joins import lookup_join
from cinefold.operators.sieve import prefilter_for_join, matching, bloom_filter_rows
from cinefold.operators.skew import (
    HotKeys,
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
)
from cinefold.storage.parallel import memoize
from cinefold.storage.scratch import materialize

# Maximum size of the credits table at which Spark can still broadcast the ids it references.
_FEW_CREDITS_BYTES = 32 * 2**20

_CREDIT_GROUPINGS = (("film_work_id",), ("person_id", "role"))


def _table(name: str) -> property:
    return property(lambda catalog: catalog[name], doc=f"The `{name}` table.")


class Catalog:
    """The film, person and genre tables and the two link tables between them.

    Tables are loaded lazily through `load_table`, so a job never lists the files of a table it
    does not read. Ids are unique within a table. No other constraints are assumed: links may be
    duplicated or reference a missing row, and any other column may be null.
    """

    film_work = _table("film_work")
    person = _table("person")
    genre = _table("genre")
    person_film_work = _table("person_film_work")
    genre_film_work = _table("genre_film_work")

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)
        self._hot_credits = memoize(
            lambda: find_hot_keys(self.person_film_work, *_CREDIT_GROUPINGS)
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> Catalog:
        """Create a catalogue from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables keyed by name."""
        return {name: self[name] for name in CATALOG_SCHEMAS}

    def with_tables(self, **tables: DataFrame) -> Catalog:
        """Return a catalogue with the given tables replaced."""
        return Catalog(lambda name: tables[name] if name in tables else self[name])

    def staged(self, tables: Collection[str]) -> Catalog:
        """Return a catalogue suited to repeated full scans of `tables`. A no-op by default."""
        return self

    def stamps(self, table: str) -> DataFrame:
        """Return `modified` timestamps that include the table's latest, or no rows if it is empty."""
        return self[table].select("modified")

    def hot_credits(self, *columns: str) -> HotKeys:
        """Return the hot keys of the credits, by film or by person and role. Computed only once."""
        return self._hot_credits()[_CREDIT_GROUPINGS.index(columns)]

    def films(self, *columns: Column | str) -> DataFrame:
        """Select film columns along with `film_id`, the join key for links."""
        return self.film_work.select(F.col("id").alias("film_id"), *columns)

    def links(self, link: LinkTable) -> DataFrame:
        """Return a link table in the common link schema. Genre links have a null `role`."""
        return self[link.name].select(
            F.lit(link.name).alias("link_table"),
            "id",
            F.col("film_work_id").alias("film_id"),
            F.col(link.target_key).alias("target_id"),
            "role" if link.has_role else F.lit(None).cast("string").alias("role"),
            "created",
        )

    def targets(self, link: LinkTable) -> DataFrame:
        """Return a link's target table (people or genres) as `target_id` and `label`."""
        return self[link.target].select(
            F.col("id").alias("target_id"),
            F.col(LABEL_COLUMNS[link.target]).alias("label"),
        )

    def pairs(self, link: LinkTable) -> DataFrame:
        """Return the distinct pairs of `film_id` and linked person or genre, if the latter exists.

        The film itself may be missing; callers join the film columns they need afterwards.
        """
        links = self[link.name].select(
            F.col("film_work_id").alias("film_id"), link.target_key
        )
        target_ids = self[link.target].select(F.col("id").alias(link.target_key))
        return lookup_join(links.distinct(), target_ids, link.target_key, "left_semi")

    def rows_with(self, table: str, column: str, values: DataFrame) -> DataFrame:
        """Filter a table to rows whose `column` is in `values`, one column of distinct values.

        All exact key filtering goes through this method, so subclasses can override it with a
        faster strategy. A local DataFrame becomes an IN predicate, which lets the scan skip files.
        """
        if values.isLocal():
            return self[table].filter(
                F.col(column).isin([value for (value,) in values.collect()])
            )
        df, keys = self[table], values.toDF(column)
        if column == "id":
            # Ids are never skewed, and a plain join keeps the rows partitioned for the next id join.
            return prefilter_for_join(df, keys).join(keys, column, "left_semi")
        return matching(df, keys)

    def rows_covering(self, table: str, column: str, values: DataFrame) -> DataFrame:
        """Return a superset of `rows_with`, using a Bloom filter to avoid a shuffle."""
        return bloom_filter_rows(self[table], values.toDF(column))

    def for_films(self, keys: DataFrame) -> Catalog:
        """Filter the catalogue to the films whose `id` is in `keys` and their links.

        Catalyst does not push a join below an aggregate, so jobs that need a subset of the
        documents filter the links here, before aggregating them into nested columns.
        """
        return self._narrowed(
            keys,
            film_work="id",
            person_film_work="film_work_id",
            genre_film_work="film_work_id",
        )

    def for_people(self, keys: DataFrame) -> Catalog:
        """Filter the catalogue to the people whose `id` is in `keys` and their credits."""
        return self._narrowed(keys, person="id", person_film_work="person_id")

    def around_films(self, keys: DataFrame) -> Catalog:
        """Like `for_films`, but also filter to the credited people for small incremental batches."""
        return self._with_far_ends(self.for_films(keys), "person", "person_id")

    def around_people(self, keys: DataFrame) -> Catalog:
        """Like `for_people`, but also filter to their films for small incremental batches."""
        return self._with_far_ends(self.for_people(keys), "film_work", "film_work_id")

    def for_documents(self, source: str, keys: DataFrame) -> Catalog:
        """Filter to the data needed for the documents of the films or people with `id` in `keys`.

        The `source` table is filtered exactly. If the keys are too large to broadcast, unrelated
        links may remain: filtering them out exactly would cost more than processing them.
        """
        ids = keys.select("id")
        is_film = source == "film_work"
        if keys.isLocal() or fits_broadcast(ids):
            return self.around_films(keys) if is_film else self.around_people(keys)
        links, join_key = (
            (LINK_TABLES, "film_work_id")
            if is_film
            else ([CREDITS], CREDITS.target_key)
        )
        filtered_links = {
            link.name: self.rows_covering(link.name, join_key, ids) for link in links
        }
        return self.with_tables(
            **filtered_links, **{source: self.rows_with(source, "id", ids)}
        )

    def _narrowed(self, keys: DataFrame, **key_columns: str) -> Catalog:
        ids = keys if keys.columns == ["id"] else keys.select("id")

        def load_table(name: str) -> DataFrame:
            if name in key_columns:
                return self.rows_with(name, key_columns[name], ids)
            return self[name]

        return Catalog(load_table)

    def _with_far_ends(
        self, filtered: Catalog, table: str, foreign_key: str
    ) -> Catalog:
        """Filter `table` to the rows referenced by the filtered credits, if those are small.

        The credits are materialized so that Spark knows their size and avoids a full-table
        shuffle. A table that is already small enough to broadcast is left unfiltered.
        """
        if fits_broadcast(self[table]):
            return filtered
        credits = materialize(filtered.person_film_work)
        filtered = filtered.with_tables(person_film_work=credits)
        if estimated_bytes(credits) > _FEW_CREDITS_BYTES:
            return filtered
        referenced_df = self.rows_with(
            table, "id", credits.select(foreign_key).distinct()
        )
        return filtered.with_tables(**{table: referenced_df})


def to_link_table(links: DataFrame, link: LinkTable, *extra_columns: str) -> DataFrame:
    """Convert rows from the `Catalog.links` schema back to the link table's own schema."""
    return links.select(
        "id",
        F.col("film_id").alias("film_work_id"),
        F.col("target_id").alias(link.target_key),
        *(["role"] if link.has_role else []),
        "created",
        *extra_columns,
    )
