"""Jobs that apply forms and edit logs. Each publishes a new version without modifying its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.job import job
from cinefold.model import LINK_TABLES
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.merge import compact_changes
from cinefold.operators.rules import is_valid, quarantine
from cinefold.plans.quality.checks import control_totals
from cinefold.plans.upkeep.cascade import mark_deleted, filter_existing_keys
from cinefold.plans.upkeep.changes import (
    CatalogChanges,
    links_to_deleted,
    bump_film_modified,
)
from cinefold.plans.upkeep.forms import (
    REJECTED_FORMS_TABLE,
    validate_forms,
    import_forms,
    imported_films,
)
from cinefold.plans.upkeep.history import audit_trail, build_history
from cinefold.plans.upkeep.screening import validate_edits
from cinefold.sources.tables import read_catalog, read_edit_logs, read_table
from cinefold.storage.store import SideOutput, Replace, open_store


def _changes(spark: SparkSession, data_dir: str, *log_names: str) -> CatalogChanges:
    return CatalogChanges.from_logs(
        {name: read_table(spark, data_dir, name) for name in log_names}
    )


def _publish(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> Catalog:
    """Publish catalogue tables in a single commit and return the published catalogue."""
    store = open_store(spark, output_dir)
    store.commit(*(Replace(name, df, ["id"]) for name, df in tables.items()))
    return Catalog(store.read)


@job
def film_form_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the submitted film forms, report all errors, and quarantine the rejected forms."""
    validated = validate_forms(
        read_table(spark, data_dir, "film_forms"), read_catalog(spark, data_dir)
    )
    store = open_store(spark, output_dir)
    store.commit(
        Replace(
            "accepted_forms", validated, ["form_id"], quarantine(REJECTED_FORMS_TABLE)
        )
    )
    forms = union_all(map(store.read, ("accepted_forms", REJECTED_FORMS_TABLE)))
    forms = forms.withColumn("errors", coalesce_to_empty_array("errors"))
    return forms.select("form_id", is_valid().alias("accepted"), "errors")


@job
def film_form_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert accepted forms as new films and links, populating ids, timestamps and defaults."""
    store = open_store(spark, output_dir)
    import_forms(
        read_table(spark, data_dir, "film_forms"), read_catalog(spark, data_dir), store
    )
    return imported_films(store)


@job
def deciding_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the edit logs to the final edit for each row, labelled with its title or name."""
    net_changes = compact_changes(
        CatalogChanges.from_logs(read_edit_logs(spark, data_dir)).rows, ["table", "id"]
    )
    label = F.coalesce("title", "full_name", "name").alias("label")
    return net_changes.select(
        F.col("table").alias("source"), "id", label, "edit_id", "edited_at", "deleted"
    )


@job
def apply_film_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log of film inserts, updates and deletes into the film table."""
    merged = _changes(spark, data_dir, "film_edits").applied_to(
        read_catalog(spark, data_dir)
    )
    return _publish(spark, output_dir, film_work=merged.film_work).film_work


@job
def apply_name_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log of added, renamed and deleted people and genres into their tables."""
    merged = _changes(spark, data_dir, "name_edits").applied_to(
        read_catalog(spark, data_dir)
    )
    published = _publish(spark, output_dir, person=merged.person, genre=merged.genre)
    entities = union_all(
        published[entity]
        .withColumnRenamed("full_name", "name")
        .withColumn("entity", F.lit(entity))
        for entity in ("person", "genre")
    )
    return entities.select("entity", "id", "name", "description", "created", "modified")


@job
def apply_link_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log of credit and genre link edits, and mark the affected films as modified."""
    catalog = read_catalog(spark, data_dir)
    changes = _changes(spark, data_dir, "link_edits")
    merged = changes.applied_to(catalog)
    published = _publish(
        spark,
        output_dir,
        film_work=bump_film_modified(catalog.film_work, changes),
        person_film_work=merged.person_film_work,
        genre_film_work=merged.genre_film_work,
    )
    links = union_all(map(published.links, LINK_TABLES))
    return lookup_join(
        links,
        published.films(F.col("modified").alias("film_modified")),
        "film_id",
        "left",
    )


@job
def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the films, people and genres whose last edit is a delete, cascading to their links."""
    changes = _changes(spark, data_dir, "film_edits", "name_edits").netted()
    catalog = read_catalog(spark, data_dir)
    marked = mark_deleted(
        catalog, filter_existing_keys(catalog, changes.rows.filter("deleted"))
    )
    store = open_store(spark, output_dir)
    is_deleted = F.col("cause").isNotNull()
    store.commit(
        *(
            Replace(
                table,
                df,
                ["id"],
                SideOutput(f"{table}_removed", is_deleted, notes=["cause"]),
            )
            for table, df in marked.items()
        )
    )
    return union_all(
        store.read(f"{table}_removed").select(
            F.lit(table).alias("source"), "id", "cause"
        )
        for table in marked
    )


@job
def apply_all_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the next version of the whole catalogue in one commit, and report its control totals.

    All three logs are merged, and deleting a film, person or genre cascades to its links.
    Films with edited or deleted links are marked as modified so that the next sync rebuilds them.
    """
    changes = CatalogChanges.from_logs(read_edit_logs(spark, data_dir))
    net_changes = changes.netted()
    merged = net_changes.applied_to(read_catalog(spark, data_dir))
    marked = mark_deleted(merged, net_changes.rows.filter("deleted"))
    remaining_links = {
        link.name: marked[link.name].filter(F.col("cause").isNull()).drop("cause")
        for link in LINK_TABLES
    }
    cascaded_deletes = (
        links_to_deleted(merged, net_changes, link) for link in LINK_TABLES
    )
    films = bump_film_modified(merged.film_work, changes, *cascaded_deletes)
    tables = merged.with_tables(film_work=films, **remaining_links).tables()
    return control_totals(_publish(spark, output_dir, **tables))


@job
def film_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full version history of every film to support point-in-time queries."""
    changes = _changes(spark, data_dir, "film_edits").of("film_work")
    history = build_history(read_table(spark, data_dir, "film_work"), changes)
    store = open_store(spark, output_dir)
    store.commit(Replace("film_history", history, ["id", "version"]))
    return store.read("film_history")


@job
def edit_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit trail of row edits with their author, time and changed fields."""
    trail = audit_trail(read_catalog(spark, data_dir), read_edit_logs(spark, data_dir))
    store = open_store(spark, output_dir)
    store.commit(Replace("audit_trail", trail, ["source", "edit_id"]))
    return store.read("audit_trail")


@job
def screen_edit_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the valid edits; quarantine upserts that violate a rule or reference missing rows."""
    validated_logs = validate_edits(
        read_catalog(spark, data_dir), read_edit_logs(spark, data_dir)
    )
    store = open_store(spark, output_dir)
    store.commit(
        *(
            Replace(log_name, edits, ["edit_id"], quarantine(f"refused_{log_name}"))
            for log_name, edits in validated_logs.items()
        )
    )
    edits = union_all(
        store.read(table).withColumn("source", F.lit(log_name))
        for log_name in validated_logs
        for table in (log_name, f"refused_{log_name}")
    )
    edits = edits.withColumn("errors", coalesce_to_empty_array("errors"))
    return edits.select("source", "edit_id", is_valid().alias("accepted"), "errors")
