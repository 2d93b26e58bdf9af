"""Tests that all values survive a round trip through a database and through dump files."""

import uuid

import pytest
from pyspark.sql import functions as F

from cinefold import Catalog, read_catalog
from cinefold.plans.sync.feeds import changed_since
from cinefold.sources.dumps import parse_dump_lines


@pytest.fixture(scope="module")
def original(shuffling, awkward_dir) -> Catalog:
    """The edge-case catalog, with ratings that Derby's DOUBLE cannot store set to null."""
    catalog = read_catalog(shuffling, awkward_dir)
    rating = F.when(F.col("rating") < float("inf"), F.col("rating"))
    long_text = F.repeat("description", 4000)
    return catalog.with_tables(
        film_work=catalog.film_work.withColumns(
            {"rating": rating, "description": long_text}
        )
    )


@pytest.fixture(scope="module")
def url(spark, original, tmp_path_factory) -> str:
    """The JDBC URL of an in-memory Derby database running in the Spark session's JVM."""
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, df in original.tables().items():
        column_types = ", ".join(
            f"{column} VARCHAR(36)"
            for column in df.columns
            if column.endswith(("id", "role"))
        )
        # Spark would send a null role as a CLOB, which Derby rejects for a VARCHAR column.
        role_is_null = F.isnull("role") if "role" in df.columns else F.lit(False)
        writer = df.filter(~role_is_null).write.option(
            "createTableColumnTypes", column_types
        )
        writer.jdbc(jdbc_url, f"content.{name}")
        df.filter(role_is_null).drop("role").write.jdbc(
            jdbc_url, f"content.{name}", mode="append"
        )
    return jdbc_url


def test_malformed_lines_are_kept_with_raw_text(spark):
    # Synthetic lines, deliberately malformed.
    malformed_lines = [
        '{"id":"1","full_na',
        "",
        "null",
        '{"full_name":"No id"}',
        '{"id":"2","created":"soon"}',
        '{"id":"3"}{"id":"4"}',
        '{"id":"5"},{"id":"6"}',
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in [*malformed_lines, '{"id":"7","full_name":""}']],
        "value string",
    )
    rows = parse_dump_lines(lines_df, "person").collect()
    assert [row.raw_line for row in rows] == [*malformed_lines, None]
    assert [(row.id, row.full_name) for row in rows if row.id] == [("7", "")]
