"""Admin list filters: predicates, filter choices and facet counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import date_filter_ranges
from cinefold.model import LABEL_COLUMNS
from cinefold.operators.joins import union_all
from cinefold.operators.ordering import RangePartitionedGroupOps


def _unset_or_equal(filter_value: Column, column: str) -> Column:
    return filter_value.isNull() | (filter_value == F.col(column))


def with_period(views: DataFrame) -> DataFrame:
    """Add `period`, the start and end dates of each view's date filter, or null if unrecognized."""
    periods = date_filter_ranges(F.col("asked_on")).items()
    cases = (
        F.when(F.col("date_filter") == name, F.array(*bounds))
        for name, bounds in periods
    )
    return views.withColumn("period", F.coalesce(*cases))


def passes_name_filter(view: Column) -> Column:
    """Check that `name` equals the view's `name_filter`, if set."""
    return _unset_or_equal(view["name_filter"], "name")


def passes_film_filters(view: Column) -> Column:
    """Check that a film matches the view's type and date filters, where set."""
    period = view["period"]
    in_period = period.isNull() | F.col("creation_date").between(period[0], period[1])
    return _unset_or_equal(view["type_filter"], "type") & in_period


def count_films_by_filter(films: DataFrame, today: date) -> DataFrame:
    """Count films by `type` and `date_filter`, including the 'any' filter."""
    conditions = {"any": F.lit(True)} | {
        name: F.col("creation_date").between(*bounds)
        for name, bounds in date_filter_ranges(F.lit(today)).items()
    }
    counts = films.groupBy("type").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot("type", list(conditions), "date_filter", "films")


def name_choices(catalog: Catalog) -> DataFrame:
    """Return distinct person and genre names with their sort `position` and `entries` count."""
    names = union_all(
        catalog[entity].select(
            F.lit(entity).alias("entity"), F.col(LABEL_COLUMNS[entity]).alias("name")
        )
        for entity in ("person", "genre")
    )
    name_counts = names.groupBy("entity", "name").agg(F.count("*").alias("entries"))
    numbered = RangePartitionedGroupOps(["entity"]).number(
        name_counts, [F.asc_nulls_last("name")], "position"
    )
    return numbered.select("entity", "position", "name", "entries")
