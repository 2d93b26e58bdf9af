"""Row-level validation against named rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import matching_condition_names
from cinefold.storage.store import SideOutput


def with_errors(df: DataFrame, error_conditions: Mapping[str, Column]) -> DataFrame:
    """Add `errors`, the sorted names of the rules whose error condition is true for the row."""
    return df.withColumn("errors", matching_condition_names(error_conditions))


def is_valid() -> Column:
    """Return a condition that is true for validated rows with no errors."""
    return F.size("errors") == 0


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows with no errors and drop the `errors` column."""
    return validated_df.filter(is_valid()).drop("errors")


def with_valid_flag(validated_df: DataFrame) -> DataFrame:
    """Replace the `errors` column with a boolean `valid` column."""
    return validated_df.withColumn("valid", is_valid()).drop("errors")


def quarantine(table: str = "quarantine", *diagnostic_cols: str) -> SideOutput:
    """Route invalid rows to `table`, the only output that keeps `errors` and `diagnostic_cols`."""
    return SideOutput(table, ~is_valid(), ("errors", *diagnostic_cols))
