"""Film version history (SCD Type 2) and an audit trail of each edit's effect."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import matching_condition_names, coalesce_to_empty_array
from cinefold.functions.dates import timestamp_literal
from cinefold.model import FILM_FIELDS
from cinefold.operators.joins import union_all
from cinefold.operators.merge import CHANGE_COLUMNS, latest_per_key
from cinefold.operators.ordering import GroupOps, transform_groups
from cinefold.plans.upkeep.changes import CHANGE_KEY, CatalogChanges


def build_history(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 film history with `version`, `valid_from` and `valid_to` columns.

    The base row has a null `valid_from`, and the current version has a null `valid_to`. Edits that
    change nothing create no version, and a delete closes a version without opening a new one. Only
    edited films are sorted; all others pass through as version 1.
    """
    state_struct = F.struct(*FILM_FIELDS)
    base_states = films.select("id", state_struct.alias("state"))
    edited_ids = changes.select("id").distinct()
    edited_states = latest_per_key(changes, ["id", "edited_at"], ["edit_id"]).select(
        "id",
        F.when(~F.col("deleted"), state_struct).alias("state"),
        F.col("edited_at").alias("valid_from"),
    )
    ascending = [F.asc_nulls_first("valid_from")]
    descending = [F.desc_nulls_last("valid_from")]

    def assign_versions(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        lagged = group_ops.previous(df, ascending, "state", "before")
        transitions = lagged.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
            "before"
        )
        periods = group_ops.previous(transitions, descending, "valid_from", "valid_to")
        return group_ops.number(
            periods.filter(F.col("state").isNotNull()), ascending, "version"
        )

    states = union_all([edited_states, base_states.join(edited_ids, "id", "left_semi")])
    history = union_all(
        [
            transform_groups(states, ["id"], assign_versions, sized_like=changes),
            base_states.join(edited_ids, "id", "left_anti").withColumn(
                "version", F.lit(1)
            ),
        ]
    )
    return history.select(
        "id", F.col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )


def films_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the film table."""
    has_started = F.col("valid_from").isNull() | (
        F.col("valid_from") <= timestamp_literal(as_of)
    )
    has_not_ended = F.col("valid_to").isNull() | (
        F.col("valid_to") > timestamp_literal(as_of)
    )
    return history.filter(has_started & has_not_ended).select("id", *FILM_FIELDS)


def audit_trail(catalog: Catalog, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct edit with its `effect` on the row's prior state and changed `fields`.

    All five tables are unioned into one schema, so their edits are sorted together.
    """
    edits = CatalogChanges.from_logs(logs, carry=["editor_id"]).rows
    fields = edits.drop(*CHANGE_KEY, *CHANGE_COLUMNS, "editor_id").columns
    base_rows = union_all(
        df.select(F.lit(table).alias("table"), "*")
        for table, df in catalog.tables().items()
    )
    base_rows = base_rows.join(
        edits.select(*CHANGE_KEY).distinct(), CHANGE_KEY, "left_semi"
    )
    states = union_all([edits.distinct(), base_rows]).select(
        *CHANGE_KEY,
        "edit_id",
        "editor_id",
        "edited_at",
        F.when(~F.col("deleted").eqNullSafe(True), F.struct(*fields)).alias("now"),
    )

    def with_previous_state(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.previous(
            df, [F.asc_nulls_first("edited_at"), "edit_id"], "now", "was"
        )

    before, after = F.col("was"), F.col("now")
    effect = F.when(before.eqNullSafe(after), "none").when(before.isNull(), "added")
    effect = effect.when(after.isNull(), "deleted").otherwise("changed")
    changed_fields = matching_condition_names(
        {field: ~before[field].eqNullSafe(after[field]) for field in fields}
    )
    transitions = transform_groups(
        states, CHANGE_KEY, with_previous_state, sized_like=edits
    )
    return transitions.filter(F.col("edit_id").isNotNull()).select(
        F.col("table").alias("source"),
        "edit_id",
        "id",
        "editor_id",
        "edited_at",
        effect.alias("effect"),
        coalesce_to_empty_array(F.when(effect == "changed", changed_fields)).alias(
            "fields"
        ),
    )
