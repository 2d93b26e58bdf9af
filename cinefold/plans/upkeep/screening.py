"""Validation of the edit logs before they are merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import CREDITS, ENTITY_TABLES, FILM_FIELDS, LINK_TABLES
from cinefold.operators.joins import flag_matches, union_all
from cinefold.operators.ordering import GroupOps, transform_groups
from cinefold.operators.rules import with_errors
from cinefold.plans.quality.checks import violates_rule
from cinefold.plans.upkeep.changes import CHANGE_KEY, CatalogChanges
from cinefold.storage.scratch import materialize

_POINT_IN_TIME_KEY = [*CHANGE_KEY, "edited_at"]


def validate_edits(
    catalog: Catalog, logs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Deduplicate each log and add `errors`, listing the columns that fail validation."""
    is_genre = F.col("entity") == "genre"
    name_rules = {
        "name": F.when(is_genre, violates_rule("name")).otherwise(F.isnull("name")),
        "description": is_genre & violates_rule("description"),
    }
    return {
        "film_edits": _apply_edit_rules(
            logs["film_edits"].distinct(),
            {field: violates_rule(field) for field in FILM_FIELDS},
        ),
        "name_edits": _apply_edit_rules(
            logs["name_edits"].distinct(), name_rules, "entity", ["person", "genre"]
        ),
        "link_edits": _validate_link_edits(catalog, logs),
    }


def filter_existing_at(
    lookups: DataFrame, catalog: Catalog, changes: CatalogChanges
) -> DataFrame:
    """Filter distinct (`table`, `id`, `edited_at`) lookups to those whose row existed at that time.

    Inserts count as 1 and deletes as -1, so the running sum shows whether the row exists.
    This needs only one sort, regardless of the number of edits or lookups per row.
    """
    initial_states = (
        catalog[table].select(
            F.lit(table).alias("table"), "id", F.lit(1).alias("alive")
        )
        for table in ENTITY_TABLES
    )
    edits = changes.rows.select(
        *_POINT_IN_TIME_KEY, "edit_id", (~F.col("deleted")).cast("int").alias("alive")
    )
    is_lookup = F.col("alive").isNull()
    order_by = [F.asc_nulls_first("edited_at"), F.asc_nulls_last("edit_id")]

    def resolve_lookups(events: DataFrame, group_ops: GroupOps) -> DataFrame:
        states = group_ops.previous(
            events.filter(~is_lookup), order_by, "alive", "before"
        )
        deltas = union_all([states, events.filter(is_lookup)]).withColumn(
            "step", F.zeroifnull("alive") - F.zeroifnull("before")
        )
        running_totals = group_ops.running_sum(deltas, order_by, "step", "exists")
        return running_totals.filter(is_lookup & (F.col("exists") > 0)).select(
            *_POINT_IN_TIME_KEY
        )

    return transform_groups(
        union_all([lookups, edits.distinct(), *initial_states]),
        CHANGE_KEY,
        resolve_lookups,
    )


def _apply_edit_rules(
    edits: DataFrame,
    violations: Mapping[str, Column],
    table_col: str = "",
    tables: Sequence[str] = (),
) -> DataFrame:
    """Add `errors`, applying the rules only to upserts and only if `table_col` is a known table."""
    is_known_table = F.col(table_col).isin(*tables) if table_col else F.lit(True)
    is_upsert = is_known_table & (F.col("op") != "delete")
    rules = {name: is_upsert & condition for name, condition in violations.items()}
    return with_errors(edits, rules | {"table": ~is_known_table})


def _validate_link_edits(catalog: Catalog, logs: Mapping[str, DataFrame]) -> DataFrame:
    log = logs["link_edits"]
    link_table = F.col("link_table")
    target_table = F.coalesce(
        *(F.when(link_table == link.name, link.target) for link in LINK_TABLES)
    )
    foreign_keys = {
        "film_id": {"table": F.lit("film_work"), "id": F.col("film_id")},
        "target_id": {"table": target_table, "id": F.col("target_id")},
    }
    lookups = union_all(
        log.withColumns(ref).select(*_POINT_IN_TIME_KEY)
        for ref in foreign_keys.values()
    ).dropna()
    changes = CatalogChanges.from_logs(logs, ENTITY_TABLES)
    existing = materialize(filter_existing_at(lookups.distinct(), catalog, changes))
    edits = log.distinct()
    for column, ref in foreign_keys.items():
        edits = flag_matches(
            edits.withColumns(ref), existing, _POINT_IN_TIME_KEY, f"has_{column}"
        )
    violations = {column: ~F.col(f"has_{column}") for column in foreign_keys}
    violations["role"] = (
        (link_table == CREDITS.name) & F.isnotnull("role") & violates_rule("role")
    )
    validated = _apply_edit_rules(
        edits, violations, "link_table", [link.name for link in LINK_TABLES]
    )
    return validated.select(*log.columns, "errors")
