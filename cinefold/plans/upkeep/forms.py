"""Validate submitted "add a film" forms and convert the valid ones to catalog rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cinefold.functions.text import is_full_match, trim_to_null
from cinefold.model import (
    CREDITS,
    DEFAULT_FILM_TYPE,
    DEFAULT_ROLE,
    FILM_TYPES,
    GENRE_LINKS,
    MAX_CERTIFICATE_CHARS,
    ROLES,
    LinkTable,
)
from cinefold.operators.joins import flag_matches, lookup_join
from cinefold.operators.rules import is_valid, filter_valid_rows, with_errors
from cinefold.storage.scratch import materialize, scratch_scope
from cinefold.storage.store import Append, Replace, TableStore, Upsert

IMPORTED_FORMS_TABLE = "imported_forms"
REJECTED_FORMS_TABLE = "refused_forms"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Plain decimals from 0 to 100. Validated as a string, since a double rounds 100.00...01 to 100.
_RATING_PATTERN = r"\+?0*([0-9]{1,2}(\.[0-9]+)?|100(\.0+)?)|-0+(\.0+)?"


def _cleaned_field(field: str) -> Column:
    return trim_to_null(F.col(field))


def _cleaned_field_or_default(field: str, default: str) -> Column:
    return F.coalesce(_cleaned_field(field), F.lit(default))


def _parse_creation_date() -> Column:
    text = _cleaned_field("creation_date")
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def _role_or_default(credit: Column) -> Column:
    return F.coalesce(trim_to_null(credit["role"]), F.lit(DEFAULT_ROLE))


def validate_forms(forms: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the deduplicated forms with their raw values and an `errors` column of error codes."""

    def find_forms_with_unknown_ids(ids_col: str, link: LinkTable) -> DataFrame:
        references = forms.select("form_id", F.explode(ids_col).alias("target_id"))
        unmatched = lookup_join(
            references, catalog.targets(link), "target_id", "left_anti"
        )
        return unmatched.select("form_id").distinct()

    flagged = flag_matches(
        forms.distinct(),
        find_forms_with_unknown_ids("genre_ids", GENRE_LINKS),
        "form_id",
        "genre",
    )
    flagged = flag_matches(
        flagged,
        find_forms_with_unknown_ids("credits.person_id", CREDITS),
        "form_id",
        "person",
    )
    error_conditions = {
        "certificate": F.length(_cleaned_field("certificate")) > MAX_CERTIFICATE_CHARS,
        "creation_date": _parse_creation_date().isNull(),
        "genre": F.col("genre"),
        "person": F.col("person"),
        "rating": ~is_full_match(
            _cleaned_field_or_default("rating", "0"), _RATING_PATTERN
        ),
        "role": F.exists(
            "credits", lambda credit: ~_role_or_default(credit).isin(*ROLES)
        ),
        "type": ~_cleaned_field("type").isin(*FILM_TYPES),
    }
    return with_errors(flagged, error_conditions).drop("genre", "person")


def build_insert_rows(valid_forms: DataFrame) -> dict[str, DataFrame]:
    """Build the film, credit and genre link rows for valid forms that have a `film_work_id`."""
    created = F.col("submitted_at").alias("created")
    films = valid_forms.select(
        F.col("film_work_id").alias("id"),
        _cleaned_field_or_default("title", "").alias("title"),
        _cleaned_field_or_default("description", "").alias("description"),
        _parse_creation_date().alias("creation_date"),
        F.abs(_cleaned_field("rating").cast("double")).alias("rating"),
        _cleaned_field_or_default("type", DEFAULT_FILM_TYPE).alias("type"),
        _cleaned_field_or_default("certificate", "").alias("certificate"),
        _cleaned_field("file_path").alias("file_path"),
        created,
        F.col("submitted_at").alias("modified"),
    )

    def build_links(entries: Column) -> DataFrame:
        exploded = valid_forms.select(
            "film_work_id", F.inline(F.array_distinct(entries)), created
        )
        return exploded.select(F.uuid().alias("id"), "*")

    credits = F.transform(
        "credits", lambda credit: credit.withField("role", _role_or_default(credit))
    )
    genres = F.transform(
        "genre_ids", lambda genre_id: F.struct(genre_id.alias("genre_id"))
    )
    return {
        "film_work": films,
        CREDITS.name: build_links(credits),
        GENRE_LINKS.name: build_links(genres),
    }


def import_forms(forms: DataFrame, catalog: Catalog, store: TableStore) -> None:
    """Append the valid forms to the store's film and link tables in a single commit.

    A new store is seeded with the catalog's tables. The commit also records the form-to-film
    mapping, so a form is never imported twice.
    """
    imported = store.read(IMPORTED_FORMS_TABLE, "form_id bigint, id string")
    validated = validate_forms(
        lookup_join(forms, imported.select("form_id"), "form_id", "left_anti"), catalog
    )
    with scratch_scope():
        # Materialize the UUIDs before use; a recomputed task would generate different ones.
        validated = materialize(validated.withColumn("film_work_id", F.uuid()))
        valid_forms = filter_valid_rows(validated)
        inserts = build_insert_rows(valid_forms)
        store.commit(
            *(
                Replace(table, catalog[table], ["id"])
                for table in inserts
                if table not in store
            ),
            *(Append(table, df) for table, df in inserts.items()),
            Append(
                IMPORTED_FORMS_TABLE,
                valid_forms.select("form_id", F.col("film_work_id").alias("id")),
            ),
            Upsert(
                REJECTED_FORMS_TABLE,
                validated.filter(~is_valid()).drop("film_work_id"),
                ["form_id"],
                touched=validated,
            ),
        )


def imported_films(store: TableStore) -> DataFrame:
    """Return the stored films that were imported from forms, with `genre_ids` and `credits`."""
    imported_forms = store.read(IMPORTED_FORMS_TABLE)
    catalog = Catalog(store.read).for_films(imported_forms)
    film_id = F.col("film_work_id").alias("id")
    genres = catalog.genre_film_work.groupBy(film_id).agg(
        collect_sorted_set("genre_id").alias("genre_ids")
    )
    credit = F.struct("person_id", "role")
    credits = catalog.person_film_work.groupBy(film_id).agg(
        collect_sorted_set(credit).alias("credits")
    )
    films = store.read("film_work")
    joined = (
        imported_forms.join(films, "id")
        .join(genres, "id", "left")
        .join(credits, "id", "left")
    )
    array_cols = (
        coalesce_to_empty_array(name).alias(name) for name in ("genre_ids", "credits")
    )
    return joined.select("form_id", *films.columns, *array_cols)
