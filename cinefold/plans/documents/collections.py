"""The three search index collections and how each is built, validated and serialized to JSON."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.json_values import to_json_object
from cinefold.functions.text import is_uuid
from cinefold.operators.joins import union_all
from cinefold.operators.rules import filter_valid_rows, with_errors
from cinefold.plans.documents.movies import INDEXED_WRITER_ROLES, build_movie_documents
from cinefold.plans.documents.people import (
    build_indexed_person_documents,
    build_person_document_parts,
)

RATING_FIELD = "imdb_rating"


def build_genre_documents(catalog: Catalog) -> DataFrame:
    """Build one document per genre, including genres that no film uses."""
    return catalog.genre.select("id", "name")


@dataclass(frozen=True)
class Collection:
    """A collection of search documents built from the rows of its `source` table.

    `outdated_by` lists the tables whose changes trigger a document rebuild during a sync. Each
    source row produces one document, or several if `parted_by` is set, in which case the values
    of those columns are appended to the document id.
    """

    name: str
    source: str
    outdated_by: tuple[str, ...]
    build: Callable[[Catalog], DataFrame]
    body_keys: tuple[str, ...]
    required_text: tuple[str, ...]
    parted_by: tuple[str, ...] = ()

    def check(self, documents: DataFrame, require_uuid: bool = False) -> DataFrame:
        """Add `errors`, the invalid fields that prevent a document from being indexed."""
        error_conditions = {
            field: F.col(field).isNull() for field in self.required_text
        }
        if require_uuid:
            error_conditions["id"] = ~is_uuid(F.col("id"), any_case=True)
        return with_errors(documents, error_conditions)

    def body(self) -> Column:
        """Serialize a document as single-line JSON."""
        return to_json_object(self.body_keys, number=RATING_FIELD)

    def addressed(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert rows of `id` and `body` to the sink schema: `index_name`, `doc_id` and `body`."""
        doc_id = (
            F.concat_ws("/", "id", *self.parted_by) if self.parted_by else F.col("id")
        )
        return documents.select(
            F.lit(self.name).alias("index_name"),
            doc_id.alias("doc_id"),
            "body",
            *extra_columns
        )

    def source_id(self) -> Column:
        """Extract the source row's id from `doc_id`."""
        return (
            F.substring_index("doc_id", "/", 1) if self.parted_by else F.col("doc_id")
        )

    def entries(self, catalog: Catalog) -> DataFrame:
        """Return `index_name`, `doc_id`, `body` and `errors` for every document, valid or not."""
        return self.addressed(
            self.check(self.build(catalog)).withColumn("body", self.body()), "errors"
        )


# Collection definitions. `body_keys` lists the JSON keys in serialization order.
MOVIES = Collection(
    name="movies",
    source="film_work",
    outdated_by=("film_work", "person", "genre"),
    build=build_movie_documents,
    body_keys=(
        "actors",
        "actors_names",
        "description",
        "director",
        "genre",
        "id",
        "imdb_rating",
        "title",
        "writers",
        "writers_names",
    ),
    required_text=("title", "director"),
)
PEOPLE = Collection(
    name="person",
    source="person",
    outdated_by=("person",),
    build=build_indexed_person_documents,
    body_keys=("film_ids", "id", "full_name", "role"),
    required_text=("full_name", "role"),
)
GENRES = Collection(
    name="genre",
    source="genre",
    outdated_by=("genre",),
    build=build_genre_documents,
    body_keys=("id", "name"),
    required_text=("name",),
)
COLLECTIONS = (MOVIES, PEOPLE, GENRES)
PERSON_PARTS_NAME = "person_parts"
COLLECTION_NAMES = (*(collection.name for collection in COLLECTIONS), PERSON_PARTS_NAME)


def configure_collections(
    writer_roles: Sequence[str] = INDEXED_WRITER_ROLES,
    films_per_part: int | None = None,
) -> tuple[Collection, ...]:
    """Return `COLLECTIONS`, configured to treat `writer_roles` as a film's writers.

    If `films_per_part` is set, `person_parts` replaces the person collection. It covers all of a
    person's roles, using size-bounded documents with ids of the form `<person>/<role>/<part>`.
    """
    movies = replace(
        MOVIES, build=partial(build_movie_documents, writer_roles=writer_roles)
    )
    if films_per_part is None:
        return (movies, PEOPLE, GENRES)
    person_parts = replace(
        PEOPLE,
        name=PERSON_PARTS_NAME,
        build=partial(build_person_document_parts, films_per_part=films_per_part),
        body_keys=(*PEOPLE.body_keys, "part"),
        parted_by=("role", "part"),
    )
    return (movies, person_parts, GENRES)


def valid_entries(
    catalog: Catalog, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Return `index_name`, `doc_id` and `body` for every valid document in `collections`."""
    return union_all(
        filter_valid_rows(collection.entries(catalog)) for collection in collections
    )
