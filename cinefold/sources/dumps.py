"""Catalogue dumps: a folder per table, with one JSON object per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.json_values import to_json_line
from cinefold.model import CATALOG_SCHEMAS
from cinefold.storage.location import Location
from cinefold.storage.parallel import run_in_parallel

_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}


def with_dump_line(df: DataFrame) -> DataFrame:
    """Add a `line` column containing the whole row serialized as JSON."""
    return df.withColumn("line", to_json_line(F.struct(*df.columns)))


def write_dump_lines(tables: Mapping[str, DataFrame], folder: Location) -> None:
    """Write each table's `line` column to a new subfolder with the table's name."""
    run_in_parallel(
        folder.spark,
        lambda name: tables[name].select("line").write.text((folder / name).uri),
        tables,
    )


def write_dump(catalog: Catalog, folder: Location) -> None:
    """Dump all five tables."""
    write_dump_lines(
        {name: with_dump_line(df) for name, df in catalog.tables().items()}, folder
    )


def parse_dump_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse each `value` into typed columns, keeping the text of malformed lines in `raw_line`.

    A valid line is exactly one object with an id and values that match the schema. Lines are parsed
    as arrays so that concatenated objects are detected instead of truncated to the first one.
    """
    schema = f"objects array<struct<{CATALOG_SCHEMAS[table]}>>, unreadable string"
    wrapped = F.concat(F.lit('{"objects":['), F.col("value"), F.lit("]}"))
    parsed = lines.select(
        "value", F.inline(F.array(F.from_json(wrapped, schema, _PARSE_OPTIONS)))
    )
    row = F.get("objects", 0)
    is_valid = (
        F.col("unreadable").isNull() & (F.size("objects") == 1) & row["id"].isNotNull()
    )
    classified = parsed.select(
        F.when(is_valid, row).alias("row"),
        F.when(is_valid, None).otherwise(F.col("value")).alias("raw_line"),
    )
    return classified.select("row.*", "raw_line")


def read_dump(folder: Location, table: str) -> DataFrame:
    """Read one table from a dump and parse it with `parse_dump_lines`."""
    return parse_dump_lines(folder.spark.read.text((folder / table).uri), table)
