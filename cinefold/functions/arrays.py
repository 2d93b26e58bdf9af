"""Column expressions for building and transforming arrays."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of the conditions that are true. Null counts as false."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def array_literal(values: list, data_type: str) -> Column:
    """Encode a small Python list as a single literal rather than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Catalyst may inline a column's expression into a lambda that references it, where it would be
    re-evaluated for every array element.
    """
    return F.get(F.transform(F.array(value), func), 0)


def grouped_by(entries: Column, field: str) -> Column:
    """Sort an array of structs and split it into one array per value of the first field, `field`.

    The field must not be null. For grouping within a row, this is much cheaper than an aggregate.
    """

    def split_groups(ordered: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(ordered, index)[field].eqNullSafe(
                F.get(ordered, index - 1)[field]
            )

        def slice_groups(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends,
                lambda end, i: F.slice(ordered, boundaries[i] + 1, end - boundaries[i]),
            )

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(ordered)), is_boundary), slice_groups
        )

    return bind_once(F.sort_array(entries), split_groups)
