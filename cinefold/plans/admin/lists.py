"""Batch evaluation of all saved admin list views, with one pass over each table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.paging import page_for_position
from cinefold.operators.joins import union_all
from cinefold.operators.ordering import (
    MAX_TOP_K,
    RangePartitionedGroupOps,
    WindowGroupOps,
    top_k_with_totals,
)
from cinefold.operators.search import match_searches
from cinefold.operators.skew import group_limit
from cinefold.plans.admin.filters import (
    passes_film_filters,
    passes_name_filter,
    with_period,
)
from cinefold.storage.scratch import materialize

LIST_PAGE_SIZE = 100


@dataclass(frozen=True)
class Listing:
    """Admin list configuration for a table: display columns, search fields and filters."""

    entity: str
    shown: tuple[str, ...]
    searched: tuple[str, ...]
    passes_filters: Callable[[Column], Column]

    def rows(self, catalog: Catalog) -> DataFrame:
        """Return the table, renaming `full_name` so that people and genres both have `name`."""
        return catalog[self.entity].withColumnRenamed("full_name", "name")

    def own(self, views: DataFrame) -> DataFrame:
        """Filter the saved views to those for this table."""
        return views.filter(F.col("entity") == self.entity)

    def search(self, catalog: Catalog, views: DataFrame) -> DataFrame:
        """Return `search_id`, `id` and the display columns of rows matching each view's query."""
        queries = self.own(views).select("search_id", "q")
        return match_searches(
            self.rows(catalog), queries, self.searched, ["id", *self.shown]
        )

    def entries(
        self,
        catalog: Catalog,
        views: DataFrame,
        *passthrough_cols: str,
        reused: bool = False,
    ) -> DataFrame:
        """Apply each view's filters and then its search, keeping the view's `passthrough_cols`."""
        df = self.rows(catalog)
        entity_views = with_period(self.own(views))
        output_cols = ["id", *self.shown]
        return match_searches(
            df,
            entity_views,
            self.searched,
            output_cols,
            reused,
            self.passes_filters,
            passthrough_cols,
        )


# Display columns (also used for sorting) and search fields for each list.
FILM_LIST = Listing(
    "film_work",
    shown=("title", "type", "creation_date", "rating"),
    searched=("title", "description", "id"),
    passes_filters=passes_film_filters,
)
PERSON_LIST = Listing(
    "person",
    shown=("name",),
    searched=("name", "id"),
    passes_filters=passes_name_filter,
)
GENRE_LIST = Listing(
    "genre",
    shown=("name",),
    searched=("description", "id"),
    passes_filters=passes_name_filter,
)
NAME_LISTINGS = (PERSON_LIST, GENRE_LIST)
LISTINGS = {listing.entity: listing for listing in (FILM_LIST, *NAME_LISTINGS)}


def _with_sort_keys(
    entries: DataFrame, sortable_cols: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Build one ordering for all views; each sort key is null unless the row's view sorts by it."""
    sort_keys, order = {}, []
    for column in sortable_cols:
        sort_keys[f"{column}_up"] = F.when(F.col("sort_key") == column, F.col(column))
        sort_keys[f"{column}_down"] = F.when(
            F.col("sort_key") == f"-{column}", F.col(column)
        )
        order += [
            F.asc_nulls_last(f"{column}_up"),
            F.desc_nulls_first(f"{column}_down"),
        ]
    return entries.withColumns(sort_keys), [*order, F.desc("id")]


def get_requested_pages(
    catalog: Catalog,
    views: DataFrame,
    *listings: Listing,
    page_size: int = LIST_PAGE_SIZE,
) -> DataFrame:
    """Return each view's requested page of entries, with their `position` and the list's `total`.

    The listings must have the same display columns. Most views request an early page, which a
    single top-k pass computes along with the total, without materializing anything. A list is only
    fully sorted, in a second pass, when the view requests a deep page that exists.
    """
    page = F.col("page")
    position = F.col("position")
    display_cols = listings[0].shown
    views = views.fillna({"page": 1}).filter(page >= 1)
    is_early_page = page <= MAX_TOP_K // page_size
    max_early_page, has_deep_pages = views.select(
        F.max(F.when(is_early_page, page)), F.some(~is_early_page)
    ).first()

    def get_entries(
        views: DataFrame, *passthrough_cols: str, reused: bool
    ) -> tuple[DataFrame, list[Column]]:
        columns = ("entity", "sort_key", "page", *passthrough_cols)
        matches = (
            listing.entries(catalog, views, *columns, reused=reused)
            for listing in listings
        )
        return _with_sort_keys(union_all(matches), display_cols)

    entries, order = get_entries(views, reused=False)
    row_limit = max_early_page * page_size if max_early_page else 1
    numbered = top_k_with_totals(entries, ["search_id"], order, row_limit, "position")
    if has_deep_pages:
        page_exists = page <= page_for_position(F.col("total"), page_size)
        is_needed = F.when(
            is_early_page, page_for_position(position, page_size) == page
        ).otherwise(position == 1)
        numbered = materialize(numbered.filter(page_exists & is_needed))
        totals = numbered.filter(~is_early_page).select("search_id", "total")
        if largest_view := totals.orderBy(F.desc("total")).first():
            ops_cls = (
                RangePartitionedGroupOps
                if largest_view.total > group_limit(entries)
                else WindowGroupOps
            )
            deep_entries, _ = get_entries(
                views.join(totals, "search_id"), "total", reused=True
            )
            numbered = (
                ops_cls(["search_id"])
                .number(deep_entries, order, "position")
                .unionByName(numbered.filter(is_early_page))
            )
    return numbered.filter(page_for_position(position, page_size) == page).select(
        "search_id", position.cast("long"), "total", "entity", "id", *display_cols
    )
