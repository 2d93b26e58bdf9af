"""Debug jobs that expose each step of the document pipeline, for tracing data lineage.

These jobs are read-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.credits import (
    credit_struct,
    last_director_name,
    distinct_people_in_roles,
)
from cinefold.functions.json_values import to_json_line
from cinefold.job import job
from cinefold.plans.documents.collections import (
    GENRES,
    MOVIES,
    PEOPLE,
    build_genre_documents,
)
from cinefold.plans.documents.flat import (
    credit_columns,
    flatten_films,
    flatten_people,
    genre_columns,
)
from cinefold.plans.documents.movies import (
    INDEXED_WRITER_ROLES,
    build_movie_documents,
    named_credits,
    with_genre_names,
    with_people,
)
from cinefold.plans.documents.people import build_person_documents, group_films_by_role
from cinefold.sources.tables import read_catalog


@job
def films_with_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their credits; a film with no credits keeps one row."""
    catalog = read_catalog(spark, data_dir)
    return flatten_films(catalog, credit_columns(catalog))


@job
def films_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genre links; a film with no links keeps one row."""
    catalog = read_catalog(spark, data_dir)
    return flatten_films(catalog, genre_columns(catalog))


@job
def people_with_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join people to their credits; a person with no credits keeps one row."""
    return flatten_people(read_catalog(spark, data_dir))


@job
def credit_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit as it is embedded in the film document, as a struct and as JSON."""
    credits = named_credits(read_catalog(spark, data_dir))
    credit_structs = credits.select(
        "credit_id", "film_id", credit_struct().alias("entry")
    )
    return credit_structs.withColumn("json", to_json_line(F.col("entry")))


@job
def film_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each film's distinct credits, across all roles, into an array."""
    catalog = read_catalog(spark, data_dir)
    return with_people(catalog.film_work.select("id"), catalog)


@job
def film_genre_names(
    spark: SparkSession, data_dir: str, keep_null: bool = False
) -> DataFrame:
    """Collect each film's distinct genre names into an array."""
    catalog = read_catalog(spark, data_dir)
    return with_genre_names(catalog.film_work.select("id"), catalog, keep_null)


@job
def films_with_empty_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films whose people or genres default to an empty array."""
    films = with_genre_names(
        film_people(spark, data_dir), read_catalog(spark, data_dir)
    )
    return films.filter((F.size("people") == 0) | (F.size("genre") == 0))


@job
def film_role_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each film's credits into arrays of actors and writers."""
    return film_people(spark, data_dir).select(
        "id",
        distinct_people_in_roles(F.col("people"), ["actor"]).alias("actors"),
        distinct_people_in_roles(F.col("people"), INDEXED_WRITER_ROLES).alias(
            "writers"
        ),
    )


@job
def film_role_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the names of each film's actors and writers, preserving array order."""
    return film_role_lists(spark, data_dir).select(
        "id",
        F.col("actors.name").alias("actors_names"),
        F.col("writers.name").alias("writers_names"),
    )


@job
def film_role_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ids of each film's actors and writers as arrays."""
    return film_role_lists(spark, data_dir).select(
        "id",
        F.col("actors.id").alias("actor_ids"),
        F.col("writers.id").alias("writer_ids"),
    )


@job
def film_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single director name shown in each film's document."""
    return film_people(spark, data_dir).select(
        "id", last_director_name(F.col("people")).alias("director")
    )


@job
def person_role_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films by credited person id and role."""
    return group_films_by_role(read_catalog(spark, data_dir))


@job
def draft_movie_documents(
    spark: SparkSession,
    data_dir: str,
    writer_roles: tuple[str, ...] = INDEXED_WRITER_ROLES,
    keep_null_genre: bool = False,
) -> DataFrame:
    """Build the movie documents without validating them."""
    return build_movie_documents(
        read_catalog(spark, data_dir), writer_roles, keep_null_genre
    )


@job
def draft_person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person documents without validating them."""
    return build_person_documents(read_catalog(spark, data_dir))


@job
def draft_genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre documents without validating them."""
    return build_genre_documents(read_catalog(spark, data_dir))


@job
def movie_document_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that fail validation in each movie document, including non-UUID ids."""
    validated = MOVIES.check(draft_movie_documents(spark, data_dir), require_uuid=True)
    return validated.select("id", "errors")


@job
def person_document_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that fail validation in each person document, including non-UUID ids."""
    validated = PEOPLE.check(draft_person_documents(spark, data_dir), require_uuid=True)
    return validated.select("id", "role", "errors")


@job
def genre_document_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that fail validation in each genre document, including non-UUID ids."""
    validated = GENRES.check(draft_genre_documents(spark, data_dir), require_uuid=True)
    return validated.select("id", "errors")
