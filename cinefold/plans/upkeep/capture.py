"""Snapshot-based change data capture (CDC) for a catalog that has no edit logs.

A watermark-based sync cannot detect deletes or changed links. Diffing two full snapshots can, and
the resulting logs feed the same jobs and streams as natively recorded logs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cinefold.catalog import Catalog
from cinefold.functions.arrays import matching_condition_names, coalesce_to_empty_array
from cinefold.functions.dates import timestamp_literal
from cinefold.model import CATALOG_SCHEMAS, EDIT_LOGS, LINK_TABLES, LOG_SCHEMAS
from cinefold.operators.joins import union_all
from cinefold.operators.ordering import add_global_row_number
from cinefold.operators.sieve import bloom_filter_rows
from cinefold.plans.upkeep.changes import to_log_columns, edited_columns, tables_in_log
from cinefold.storage.store import Replace, TableStore

# Strings of at least this many bytes are compared by their SHA-256 hex digest, which cannot
# collide with a shorter, unhashed string.
_DIGEST_BYTES = 64


def capture_changes(
    old_snapshot: Catalog,
    new_snapshot: Catalog,
    captured_at: datetime,
    store: TableStore,
    first_edit_id: int = 1,
) -> DataFrame:
    """Diff two snapshots, commit the three resulting edit logs, and return the changes.

    Each changed row produces one edit, with timestamp `captured_at` and no editor. An upsert
    contains the full new row; a delete contains the row's id and, for a link, its film id. Edit ids
    are consecutive from `first_edit_id`, ordered by table and id, so a rerun writes identical logs.
    The result has the `source` (table), `id`, `op` and `fields` columns of `changed_rows`.
    """
    changes = union_all(
        changed_rows(old_snapshot, new_snapshot, table) for table in CATALOG_SCHEMAS
    )
    changes, _ = add_global_row_number(changes, ["source", "id"])
    timestamp_cols = dict.fromkeys(
        ("edited_at", "committed_at"), timestamp_literal(captured_at)
    )
    edits = changes.withColumns(
        {"edit_id": F.col("position") + (first_edit_id - 1), **timestamp_cols}
    )

    def build_table_edits(table: str) -> DataFrame:
        table_edits = edits.filter(F.col("source") == table)
        deletes = table_edits.filter(F.col("op") == "delete")
        upserts = table_edits.filter(F.col("op") != "delete").drop("film_work_id")
        upserts = upserts.join(
            bloom_filter_rows(new_snapshot[table], upserts.select("id")), "id"
        )
        return to_log_columns(
            table, union_all([upserts, deletes]), "edit_id", "op", *timestamp_cols
        )

    def build_log_write(log_name: str) -> Replace:
        log_df = union_all(map(build_table_edits, tables_in_log(log_name)))
        return Replace(log_name, log_df.to(StructType.fromDDL(LOG_SCHEMAS[log_name])))

    store.commit(*map(build_log_write, EDIT_LOGS))
    return changes.select("source", "id", "op", "fields")


def changed_rows(old_snapshot: Catalog, new_snapshot: Catalog, table: str) -> DataFrame:
    """Return the `id` and `op` of each row of a table that differs between two snapshots.

    For updates, `fields` lists the changed columns in ascending order. Comparison is exact and
    null-safe, treats NaN as equal to NaN, and ignores the `created` and `modified` timestamps. Link
    rows also include their previous `film_work_id`. Long strings are hashed before the shuffle.
    """
    fields = edited_columns(table)[1:]

    def to_comparison_struct(df: DataFrame, struct_name: str) -> DataFrame:
        values = (_comparison_value(df, field).alias(field) for field in fields)
        return df.select("id", F.struct(*values).alias(struct_name))

    old, new = F.col("old"), F.col("new")
    joined = to_comparison_struct(old_snapshot[table], "old").join(
        to_comparison_struct(new_snapshot[table], "new"), "id", "full"
    )
    op = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    changed_fields = matching_condition_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in fields}
    )
    is_link = any(table == link.name for link in LINK_TABLES)
    return joined.filter(~old.eqNullSafe(new)).select(
        F.lit(table).alias("source"),
        "id",
        op.alias("op"),
        coalesce_to_empty_array(F.when(op == "update", changed_fields)).alias("fields"),
        *(["old.film_work_id"] if is_link else []),
    )


def _comparison_value(df: DataFrame, field: str) -> Column:
    value = F.col(field)
    if not isinstance(df.schema[field].dataType, StringType) or field.endswith("_id"):
        return value
    return F.when(F.octet_length(value) >= _DIGEST_BYTES, F.sha2(value, 256)).otherwise(
        value
    )
