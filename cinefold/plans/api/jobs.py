"""Jobs that publish the read API's content and compute responses for its request log."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.job import job
from cinefold.operators.rules import is_valid
from cinefold.plans.api.pages import PAGE_SIZE, build_all_pages, build_page
from cinefold.plans.api.records import build_records, validate_records, find_record
from cinefold.plans.api.requests import (
    build_detail_responses,
    build_list_responses,
    hourly_traffic,
    requested_ids,
)
from cinefold.sinks.json_files import publish_json
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.scratch import materialize, output_folder


@job
def api_movie_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every film's API record as JSON."""
    records = build_records(read_catalog(spark, data_dir))
    return publish_json(records, output_folder(spark, output_dir))


@job
def api_movie_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish every page of the film list as JSON, with its pagination metadata."""
    pages = build_all_pages(read_catalog(spark, data_dir), page_size)
    return publish_json(pages, output_folder(spark, output_dir))


@job
def api_movie_list(
    spark: SparkSession, data_dir: str, page: str | None = None
) -> DataFrame:
    """Return one page of the film list, selected by number or 'last'. Defaults to the first."""
    return build_page(read_catalog(spark, data_dir), page)


@job
def api_movie_detail(
    spark: SparkSession, data_dir: str, film_id: str | None = None
) -> DataFrame:
    """Build the record of one film, or by default of every film in the request log."""
    catalog = read_catalog(spark, data_dir)
    if film_id is not None:
        return find_record(catalog, film_id)
    film_ids = materialize(requested_ids(read_table(spark, data_dir, "api_requests")))
    return build_records(catalog.around_films(film_ids))


@job
def api_list_requests(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Resolve every logged list request to its page and pagination metadata, or an error status."""
    requests = read_table(spark, data_dir, "api_requests")
    return build_list_responses(
        requests, read_table(spark, data_dir, "film_work"), page_size
    )


@job
def api_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged detail request to the film's record, or an error status."""
    requests = read_table(spark, data_dir, "api_requests")
    return build_detail_responses(requests, read_catalog(spark, data_dir))


@job
def api_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films whose record violates the published response schema."""
    return validate_records(read_catalog(spark, data_dir)).filter(~is_valid())


@job
def api_traffic_report(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report hourly traffic and errors by endpoint, for capacity planning and crawler detection."""
    requests = read_table(spark, data_dir, "api_requests")
    return hourly_traffic(requests, read_table(spark, data_dir, "film_work"), page_size)
