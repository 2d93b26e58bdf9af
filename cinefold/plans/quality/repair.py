"""Link table repair to satisfy foreign key, choice and unique constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.credits import normalize_role
from cinefold.model import ROLES, LinkTable
from cinefold.operators.joins import flag_matches, lookup_join
from cinefold.storage.parallel import run_in_parallel
from cinefold.storage.scratch import materialize


def oldest_first_order() -> Column:
    """Return a sort key that orders rows by `created` (nulls last), then by `id`."""
    return F.struct(F.col("created").isNull(), "created", "id")


def classify_links(catalog: Catalog, link: LinkTable) -> DataFrame:
    """Return `Catalog.links` with normalized roles, an `outcome` and the surviving `kept_id`.

    The outcome is 'orphan', 'bad_role', 'repeat' or 'kept'. Among duplicates, the oldest link is
    kept. Missing references and duplicate keys are found by aggregation, so heavily duplicated
    keys stay cheap, and only the violations are joined back to the links.
    """
    links = catalog.links(link)
    unique_key = ["film_id", "target_id", "role"]
    if link.has_role:
        links = links.withColumn("role", normalize_role(F.col("role")))

    def find_missing_keys(foreign_key: str, parent_df: DataFrame) -> DataFrame:
        return (
            links.select(foreign_key)
            .distinct()
            .join(parent_df, foreign_key, "left_anti")
        )

    key_counts = links.groupBy(*unique_key).agg(
        F.min(oldest_first_order())["id"].alias("first_id"), F.count("*").alias("n")
    )
    violations = (
        find_missing_keys("film_id", catalog.films()),
        find_missing_keys("target_id", catalog.targets(link)),
        key_counts.filter(F.col("n") > 1).drop("n"),
    )
    missing_films, missing_targets, duplicate_keys = run_in_parallel(
        links.sparkSession, materialize, violations
    )
    flagged_links = flag_matches(
        flag_matches(links, missing_films, "film_id", "no_film"),
        missing_targets,
        "target_id",
        "no_target",
    )
    first_id = F.coalesce("first_id", "id")
    outcome = (
        F.when(F.col("no_film") | F.col("no_target"), "orphan")
        .when(~F.col("role").isin(*ROLES), "bad_role")
        .when(F.col("id") != first_id, "repeat")
        .otherwise("kept")
    )
    kept_id = F.when(outcome.isin("repeat", "kept"), first_id)
    return lookup_join(flagged_links, duplicate_keys, unique_key, "left").select(
        *links.columns, outcome.alias("outcome"), kept_id.alias("kept_id")
    )
