"""Pagination helpers. Page numbers and row positions are 1-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.text import is_full_match


def page_count(row_count: int, page_size: int) -> int:
    """Return the total number of pages. An empty result has one empty page."""
    return max(1, -(-row_count // page_size))


def page_for_position(position: Column, page_size: int) -> Column:
    """Return the number of the page that contains a row position."""
    return F.call_function("div", position - 1, F.lit(page_size)) + 1


def resolve_page(page_param: Column, total_pages: int) -> Column:
    """Resolve a request's page parameter to a page number, or null if there is no such page.

    Null or empty means the first page and 'last' the last. Any other value must be an integer.
    """
    number = F.when(
        is_full_match(page_param, " *[+-]?[0-9]+ *"), page_param.try_cast("long")
    )
    return (
        F.when(page_param.isNull() | (page_param == ""), 1)
        .when(page_param == "last", total_pages)
        .when(number.between(1, total_pages), number)
    )


def pagination_metadata(
    page: Column, row_count: int, page_size: int
) -> dict[str, Column]:
    """Return the `count`, `total_pages`, `prev` and `next` columns for a page."""
    total_pages = page_count(row_count, page_size)
    return {
        "count": F.lit(row_count).cast("long"),
        "total_pages": F.lit(total_pages).cast("long"),
        "prev": F.when(page > 1, page - 1),
        "next": F.when(page < total_pages, page + 1),
    }
