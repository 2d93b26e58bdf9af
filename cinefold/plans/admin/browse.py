"""Ad hoc admin queries: one page of a list, or the links of one film.

Both results share a schema, so the same screen can display either.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.catalog import Catalog
from cinefold.model import SCHEMAS
from cinefold.operators.joins import lookup_join
from cinefold.plans.admin.inlines import inline_links
from cinefold.plans.admin.lists import LISTINGS, get_requested_pages
from cinefold.snapshot import TODAY

_RESULT_SCHEMA = (
    "source string, position bigint, total bigint, id string, label string, type string, "
    "creation_date date, rating double, role string"
)


@dataclass(frozen=True)
class ListRequest:
    """A request for a `film_work`, `person` or `genre` list view. None means not set.

    `date_filter` is today, past_7_days, this_month or this_year, relative to `asked_on`.
    `sort_key` is a displayed column, prefixed with `-` for descending order.
    """

    entity: str
    q: str | None = None
    type_filter: str | None = None
    date_filter: str | None = None
    name_filter: str | None = None
    sort_key: str | None = None
    page: int | None = None
    asked_on: date = TODAY


def requests_to_views(
    spark: SparkSession, requests: Sequence[ListRequest]
) -> DataFrame:
    """Convert requests to a DataFrame of saved views, with `search_id` starting at 0."""
    rows = [
        {"search_id": search_id, **asdict(request)}
        for search_id, request in enumerate(requests)
    ]
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["admin_searches"]))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


def filter_catalog_to_film(catalog: Catalog, film_id: str) -> Catalog:
    """Restrict the catalog to one film, pushing the ID filter down to the scans."""
    return catalog.around_films(
        catalog.film_work.sparkSession.createDataFrame(pa.table({"id": [film_id]}))
    )


def get_list_page(catalog: Catalog, request: ListRequest) -> DataFrame:
    """Return the entries on the requested page, with their `position` and the list's `total`."""
    listing = LISTINGS[request.entity]
    views = requests_to_views(catalog[request.entity].sparkSession, [request])
    entries = get_requested_pages(catalog, views, listing)
    renamed = entries.withColumnsRenamed(
        {"entity": "source", listing.shown[0]: "label"}
    )
    return renamed.to(StructType.fromDDL(_RESULT_SCHEMA))


def get_film_links(catalog: Catalog, film_id: str) -> DataFrame:
    """Return a film's credits and genre links, or no rows for an unknown or malformed ID."""
    links = inline_links(filter_catalog_to_film(catalog, film_id))
    totals = links.groupBy("link_table").agg(F.count("*").alias("total"))
    links_with_totals = lookup_join(links, totals, "link_table")
    renamed = links_with_totals.withColumnsRenamed(
        {"link_table": "source", "link_id": "id"}
    )
    return renamed.to(StructType.fromDDL(_RESULT_SCHEMA))
