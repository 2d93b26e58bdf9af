"""Parse the API request log and compute its responses in batch."""

from datetime import timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import to_micros, period_index
from cinefold.functions.paging import page_count, resolve_page
from cinefold.functions.text import is_uuid
from cinefold.operators.joins import flag_matches, lookup_join
from cinefold.plans.api.pages import PAGE_SIZE, build_page_directory
from cinefold.plans.api.records import build_records
from cinefold.storage.scratch import materialize

LIST_PATH = "/api/v1/movies/"

OK = HTTPStatus.OK.value
NOT_FOUND = HTTPStatus.NOT_FOUND.value
METHOD_NOT_ALLOWED = HTTPStatus.METHOD_NOT_ALLOWED.value


def _is_get() -> Column:
    return F.col("http_method") == "GET"


def _path_key() -> Column:
    """Extract the text between `LIST_PATH` and the trailing slash, or null for any other path."""
    path = F.col("url_path")
    has_key = path.startswith(LIST_PATH) & path.endswith("/") & (path != LIST_PATH)
    return F.when(
        has_key,
        F.substring(path, len(LIST_PATH) + 1, F.length(path) - len(LIST_PATH) - 1),
    )


def _is_lookup() -> Column:
    return (F.col("key") != "") & ~F.col("key").contains("/")


def _lookup_error_status() -> Column:
    """Return the error status for a malformed id or a non-GET method, otherwise null."""
    return F.when(~is_uuid(F.col("key")), NOT_FOUND).when(
        ~_is_get(), METHOD_NOT_ALLOWED
    )


def _list_status(page_number: Column) -> Column:
    error_status = F.when(~_is_get(), METHOD_NOT_ALLOWED).when(
        page_number.isNull(), NOT_FOUND
    )
    return error_status.otherwise(OK)


def film_lookups(requests: DataFrame) -> DataFrame:
    """Return the GET requests for a single film, with their `film_id`. Duplicates are kept."""
    lookups = requests.filter(_is_get() & F.col("url_path").startswith(LIST_PATH))
    parsed = lookups.select(
        "request_id", "client_id", "requested_at", _path_key().alias("film_id")
    )
    return parsed.filter(F.col("film_id").isNotNull())


def film_views(requests: DataFrame, catalog: Catalog, *columns: str) -> DataFrame:
    """Return the distinct combinations of `film_id` and `columns` in lookups of existing films."""
    lookups = film_lookups(requests).select("film_id", *columns)
    return lookup_join(lookups.distinct(), catalog.films(), "film_id", "left_semi")


def requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct, well-formed film ids that were requested, as column `id`."""
    ids = film_lookups(requests).select(F.col("film_id").alias("id")).distinct()
    return ids.filter(is_uuid(F.col("id")))


def build_list_responses(
    requests: DataFrame, films: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the `status` of each list request and, for status 200, the page's metadata."""
    page_directory, total_pages = build_page_directory(films, page_size)
    page_number = F.when(_is_get(), resolve_page(F.col("page"), total_pages))
    list_requests = requests.filter(F.col("url_path") == LIST_PATH).withColumn(
        "page_number", page_number
    )
    status = _list_status(F.col("page_number"))
    responses = list_requests.select(
        "request_id", status.alias("status"), "page_number"
    ).distinct()
    return lookup_join(
        responses,
        page_directory.withColumnRenamed("page", "page_number"),
        "page_number",
        "left",
    )


def build_detail_responses(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the `status` of each detail request and, for status 200, the film's record.

    Records are built only for requested films, and only once per film.
    """
    key = F.col("key")
    error_status = _lookup_error_status()
    detail_requests = requests.withColumn("key", _path_key()).filter(_is_lookup())
    validated = detail_requests.select(
        "request_id",
        error_status.alias("refusal"),
        F.when(error_status.isNull(), key).alias("key"),
    )
    records = build_records(catalog.around_films(materialize(requested_ids(requests))))
    responses = lookup_join(
        validated.distinct(), records.withColumn("key", F.col("id")), "key", "left"
    )
    status = F.coalesce(
        "refusal", F.when(F.col("id").isNull(), NOT_FOUND).otherwise(OK)
    )
    return responses.select("request_id", status.alias("status"), *records.columns)


def hourly_traffic(
    requests: DataFrame, films: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Aggregate requests by UTC `hour`, `endpoint` and `status`, with peak minute and top client.

    Grouping sets pre-aggregate the requests by minute and by client in a single pass, so neither
    a crawler nor a busy hour skews the final aggregation.
    """
    is_list = F.col("url_path") == LIST_PATH
    list_status = _list_status(
        resolve_page(F.col("page"), page_count(films.count(), page_size))
    )
    classified = requests.withColumn("key", _path_key()).select(
        "request_id",
        "client_id",
        "requested_at",
        "key",
        F.when(is_list, "list")
        .when(_is_lookup(), "detail")
        .otherwise("other")
        .alias("endpoint"),
        F.when(is_list, list_status)
        .when(_is_lookup(), _lookup_error_status())
        .alias("status"),
    )
    detail_status = F.when(
        F.col("endpoint") == "detail", F.when(F.col("found"), OK).otherwise(NOT_FOUND)
    )
    hour = timedelta(hours=1)
    minute = timedelta(minutes=1)
    film_keys = films.select(F.col("id").alias("key"))
    responses = flag_matches(classified.distinct(), film_keys, "key", "found").select(
        F.timestamp_micros(
            period_index(F.col("requested_at"), hour) * to_micros(hour)
        ).alias("hour"),
        "endpoint",
        F.coalesce("status", detail_status).alias("status"),
        period_index(F.col("requested_at"), minute).alias("minute"),
        "client_id",
    )
    group_keys = ["hour", "endpoint", "status"]
    count = F.col("count")
    grouped = responses.groupingSets(
        [[*group_keys, "minute"], [*group_keys, "client_id"]], *responses.columns
    )
    minute_count, client_count = (
        F.when(F.isnotnull(name), count) for name in ("minute", "client_id")
    )
    top_client = F.min(F.when(F.isnotnull("client_id"), F.struct(-count, "client_id")))
    return (
        grouped.count()
        .groupBy(*group_keys)
        .agg(
            F.sum(minute_count).alias("requests"),
            (F.sum(minute_count) - F.zeroifnull(F.sum(client_count))).alias(
                "anonymous"
            ),
            F.count("client_id").alias("clients"),
            F.max(minute_count).alias("peak_minute_requests"),
            top_client["client_id"].alias("top_client_id"),
            F.zeroifnull(F.max(client_count)).alias("top_client_requests"),
        )
    )
