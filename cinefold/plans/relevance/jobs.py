"""Jobs for full-text search."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.job import job
from cinefold.operators.skew import repartition_if_small
from cinefold.plans.admin.lists import FILM_LIST
from cinefold.plans.documents.movies import build_movie_documents
from cinefold.plans.relevance.ranking import rank_films
from cinefold.plans.relevance.terms import INDEX_KEY, build_term_index
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.store import Replace, open_store


@job
def search_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an inverted index of the movie documents, with positions and document frequencies."""
    catalog = read_catalog(spark, data_dir)
    documents = build_movie_documents(
        catalog.with_tables(film_work=repartition_if_small(catalog.film_work, "id"))
    )
    index = build_term_index(documents)
    store = open_store(spark, output_dir)
    store.commit(Replace("terms", index, INDEX_KEY))
    return store.read("terms")


@job
def search_ranked_films(
    spark: SparkSession, data_dir: str, best: int = 10
) -> DataFrame:
    """Return the most relevant films for each saved film search."""
    searches = FILM_LIST.own(read_table(spark, data_dir, "admin_searches"))
    return rank_films(
        repartition_if_small(read_table(spark, data_dir, "film_work"), "id"),
        searches,
        best,
    )
