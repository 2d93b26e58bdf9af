"""Column expressions for credits and for arrays of credit structs with `role` and `name` fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.text import trim_to_null
from cinefold.model import DEFAULT_ROLE


def normalize_role(role: Column) -> Column:
    """Normalize a role to the data model's canonical spelling, where one exists."""
    normalized = F.coalesce(F.lower(trim_to_null(role)), F.lit(DEFAULT_ROLE))
    return F.when(normalized == "writer", "scenarist").otherwise(normalized)


def credit_struct() -> Column:
    """Build the `{id, name, role}` struct from a credit row joined to its person."""
    return F.struct(
        F.col("person_id").alias("id"), F.col("full_name").alias("name"), "role"
    )


def filter_by_roles(credits: Column, roles: Sequence[str]) -> Column:
    """Keep the credits whose role exactly matches one of `roles`, preserving their order."""
    return F.filter(credits, lambda credit: credit["role"].isin(*roles))


def distinct_people_in_roles(credits: Column, roles: Sequence[str]) -> Column:
    """Return the distinct `{id, name}` of people in `roles`. Credits must be deduplicated."""
    people = F.transform(
        filter_by_roles(credits, roles), lambda credit: credit.dropFields("role")
    )
    return F.array_distinct(people) if len(roles) > 1 else people


def sorted_names(credits: Column, roles: Sequence[str]) -> Column:
    """Return one name per credit in `roles`, sorted by code point with nulls last."""
    return F.array_sort(filter_by_roles(credits, roles)["name"])


def last_director_name(credits: Column) -> Column:
    """Return the last director's name, which may be null, or '' if there is no director."""
    director = F.try_element_at(filter_by_roles(credits, ["director"]), F.lit(-1))
    return F.when(director.isNull(), "").otherwise(director["name"])
