"""Table-level validation of the data model's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinefold.catalog import Catalog
from cinefold.functions.ratings import rating_in_range
from cinefold.model import (
    CATALOG_SCHEMAS,
    CREDITS,
    FILM_TYPES,
    GENRE_LINKS,
    LINK_TABLES,
    MAX_CERTIFICATE_CHARS,
    MAX_GENRE_NAME_CHARS,
    ROLES,
)
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import collect_sorted_list

LINK_KEY = ["link_table", "film_id", "target_id", "role"]

# Validation rules by column name. All other columns only have a not-null check.
_NULLABLE_FIELDS = {"file_path"}
_NON_EMPTY_FIELDS = {"name", "type", "role"}
_MAX_CHARS = {"name": MAX_GENRE_NAME_CHARS, "certificate": MAX_CERTIFICATE_CHARS}
_ALLOWED_VALUES = {"type": FILM_TYPES, "role": ROLES}


def _first_violated_rule(field: str) -> Column:
    """Return the name of the first rule that the field's value violates, or null if it is valid."""
    value = F.col(field)
    rule = F.when(value.isNull(), "required")
    if field in _NON_EMPTY_FIELDS:
        rule = rule.when(value == "", "required")
    if field in _MAX_CHARS:
        rule = rule.when(F.length(value) > _MAX_CHARS[field], "length")
    if field == "rating":
        rule = rule.when(~rating_in_range(value), "range")
    if field in _ALLOWED_VALUES:
        rule = rule.when(~value.isin(*_ALLOWED_VALUES[field]), "choice")
    return rule


def violates_rule(field: str) -> Column:
    """Return a boolean column that is true where `field` violates a validation rule."""
    return (
        F.lit(False)
        if field in _NULLABLE_FIELDS
        else _first_violated_rule(field).isNotNull()
    )


def field_violations(catalog: Catalog) -> DataFrame:
    """Return `source`, `id`, `field` and `rule` for each invalid value, without a shuffle."""

    def validate_table(name: str, table: DataFrame) -> DataFrame:
        fields = [field for field in table.columns if field not in _NULLABLE_FIELDS]
        rules = F.map_from_arrays(
            F.lit(fields), F.array(*map(_first_violated_rule, fields))
        )
        return table.select(
            F.lit(name).alias("source"), "id", F.explode(rules).alias("field", "rule")
        )

    results = union_all(
        validate_table(name, table) for name, table in catalog.tables().items()
    )
    return results.filter(F.col("rule").isNotNull())


def find_duplicate_links(catalog: Catalog) -> DataFrame:
    """Return each duplicated `LINK_KEY` with its row count (`copies`) and `link_ids`."""
    grouped = collect_sorted_list(
        union_all(map(catalog.links, LINK_TABLES)), LINK_KEY, F.col("id"), "link_ids"
    )
    counts = grouped.select(
        *LINK_KEY, F.size("link_ids").cast("long").alias("copies"), "link_ids"
    )
    return counts.filter(F.col("copies") > 1)


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Return the key values that violate a primary key or a link table's unique constraint."""
    constraints = [(name, ["id"]) for name in CATALOG_SCHEMAS]
    constraints.append((CREDITS.name, ["film_work_id", "person_id", "role"]))
    constraints.append((GENRE_LINKS.name, ["film_work_id", "genre_id"]))
    keys = union_all(
        catalog[name].select(
            F.lit(name).alias("source"),
            F.lit(",".join(key_columns)).alias("fields"),
            F.array(*key_columns).alias("key"),
        )
        for name, key_columns in constraints
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def find_orphan_links(catalog: Catalog) -> DataFrame:
    """Return one row per link and foreign key that references a missing parent row."""

    def find_orphans(link_table: str, field: str, parent_table: str) -> DataFrame:
        links = catalog[link_table].select(
            F.lit(link_table).alias("link_table"),
            F.col("id").alias("link_id"),
            F.lit(field).alias("field"),
            F.col(field).alias("missing_id"),
        )
        parent_ids = catalog[parent_table].select(F.col("id").alias("missing_id"))
        return lookup_join(links, parent_ids, "missing_id", "left_anti")

    return union_all(
        find_orphans(link.name, field, parent_table)
        for link in LINK_TABLES
        for field, parent_table in (
            ("film_work_id", "film_work"),
            (link.target_key, link.target),
        )
    )


def control_totals(catalog: Catalog) -> DataFrame:
    """Compute per-table control totals for reconciling two copies of the catalog."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        string_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, StringType)
        ]
        non_null_count = sum(map(F.count, table.columns), F.lit(0))
        return table.select(
            F.lit(name).alias("source"),
            F.count("*").alias("rows"),
            (F.count("*") * len(table.columns) - non_null_count).alias("null_values"),
            F.coalesce(
                F.sum(F.length(F.concat_ws("", *string_columns))), F.lit(0)
            ).alias("text_chars"),
            F.max("created").alias("latest_created"),
        )

    return union_all(
        compute_totals(name, table) for name, table in catalog.tables().items()
    )
