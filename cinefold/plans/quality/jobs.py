"""Jobs that validate and repair the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.catalog import to_link_table
from cinefold.functions.ratings import rating_in_range
from cinefold.job import job
from cinefold.model import LINK_TABLES, LinkTable
from cinefold.operators.joins import union_all
from cinefold.plans.quality import checks, duplicates
from cinefold.plans.quality.repair import classify_links
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.store import SideOutput, Replace, open_store


@job
def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all five tables and report their control totals."""
    return checks.control_totals(read_catalog(spark, data_dir))


@job
def check_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a required, length, range or choice rule."""
    return checks.field_violations(read_catalog(spark, data_dir))


@job
def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings outside the range 0 to 100."""
    films = read_table(spark, data_dir, "film_work")
    return films.filter(~rating_in_range(F.col("rating"))).select(
        "id", "title", "rating"
    )


@job
def check_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film types and credit roles that are not among the allowed values."""
    return check_field_rules(spark, data_dir).filter(F.col("rule") == "choice")


@job
def check_required_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values and strings that exceed their maximum length."""
    return check_field_rules(spark, data_dir).filter(
        F.col("rule").isin("required", "length")
    )


@job
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates of every primary key and link table unique key."""
    return checks.find_duplicate_keys(read_catalog(spark, data_dir))


@job
def check_unique_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credits and genre links that violate a unique constraint."""
    duplicate_links = checks.find_duplicate_links(read_catalog(spark, data_dir))
    return duplicate_links.withColumnRenamed("film_id", "film_work_id")


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that reference a missing film, person or genre."""
    return checks.find_orphan_links(read_catalog(spark, data_dir))


@job
def link_table_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both link tables without orphans, duplicates or invalid roles; report each link."""
    catalog = read_catalog(spark, data_dir)
    store = open_store(spark, output_dir)
    audit_columns = ["outcome", "kept_id"]

    def build_write(link: LinkTable) -> Replace:
        quarantine = SideOutput(
            f"{link.name}_quarantine", F.col("outcome") != "kept", audit_columns
        )
        return Replace(
            link.name,
            to_link_table(classify_links(catalog, link), link, *audit_columns),
            ["id"],
            quarantine,
        )

    def build_report(link: LinkTable) -> DataFrame:
        valid_links = store.read(link.name).withColumns(
            {"outcome": F.lit("kept"), "kept_id": F.col("id")}
        )
        all_links = valid_links.unionByName(store.read(f"{link.name}_quarantine"))
        return all_links.withColumn("link_table", F.lit(link.name))

    store.commit(*map(build_write, LINK_TABLES))
    return union_all(map(build_report, LINK_TABLES)).select(
        "link_table", "id", "role", *audit_columns
    )


@job
def duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate films and choose the record to keep."""
    return duplicates.find_duplicate_films(read_catalog(spark, data_dir))


@job
def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of person names that are one edit apart."""
    return duplicates.find_similar_names(read_table(spark, data_dir, "person"))


@job
def merge_duplicate_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate people, reassign their credits, and map each id to its surviving record."""
    catalog = read_catalog(spark, data_dir)
    merge_map = duplicates.build_person_merge_map(catalog)
    tables = duplicates.apply_person_merges(catalog, merge_map)
    open_store(spark, output_dir).commit(
        *(Replace(name, df, ["id"]) for name, df in tables.items())
    )
    unmerged_people = catalog.person.join(merge_map, "id", "left_anti").select(
        "id",
        F.col("id").alias("survivor_id"),
        F.col("full_name").alias("survivor_name"),
        F.lit(1).alias("group_size"),
    )
    return merge_map.unionByName(unmerged_people)
