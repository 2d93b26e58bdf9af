"""Batched substring search over a table.

A row matches a search if every search term occurs in at least one of the row's fields, ignoring
case. A search with no terms matches every row.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinefold.functions.arrays import bind_once
from cinefold.functions.text import parse_search_terms
from cinefold.operators.joins import union_all
from cinefold.storage.scratch import materialize

# Size of the serialized searches sent with the tasks of one scan: about 10,000 typical searches.
CHUNK_BYTES = 2**20

# Terms are uppercased, so a lowercase separator prevents matches across field boundaries.
_FIELD_SEPARATOR = "x"


def match_searches(
    df: DataFrame,
    searches: DataFrame,
    fields: Sequence[str],
    output_cols: Sequence[str],
    reused: bool = False,
    prefilter: Callable[[Column], Column] | None = None,
    passthrough_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per matching (search, row) pair, without a shuffle.

    `searches` has `search_id` and the query text `q`. The result has `search_id`, the search's
    `passthrough_cols` and the row's `output_cols`. `prefilter` takes a search as a struct and
    returns whether the row is a candidate; it is evaluated before any text matching. Set `reused`
    if the result is read more than once, so that it is materialized and the search runs only once.
    """
    parsed = searches.withColumn("terms", parse_search_terms(F.col("q"))).drop("q")
    searchable_text = F.concat_ws(_FIELD_SEPARATOR, *map(F.upper, fields))

    def project_search(search: Column) -> Column:
        return F.struct(
            *(search[name].alias(name) for name in ["search_id", *passthrough_cols])
        )

    def match_chunk(chunk: list[Row]) -> DataFrame:
        chunk_json = "[" + ",".join(search.json for search in chunk) + "]"
        search_array = F.from_json(F.lit(chunk_json), ArrayType(parsed.schema))
        text = (
            searchable_text if any(search.has_terms for search in chunk) else F.lit("")
        )
        matched = bind_once(
            F.filter(search_array, prefilter) if prefilter else search_array,
            lambda s: _matching_searches(s, text),
        )
        return df.select(F.inline(F.transform(matched, project_search)), *output_cols)

    matches = union_all(map(match_chunk, _chunk_searches(parsed, chunk_bytes)))
    return materialize(matches) if reused else matches


def _chunk_searches(searches: DataFrame, chunk_bytes: int) -> Iterator[list[Row]]:
    """Yield the searches as JSON in one or more chunks, each ending on reaching `chunk_bytes`."""
    serialized = searches.select(
        F.to_json(F.struct("*")).alias("json"), (F.size("terms") > 0).alias("has_terms")
    )
    chunk, size = [], 0
    for search in serialized.toLocalIterator():
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
        chunk.append(search)
        size += len(search.json.encode())
    yield chunk


def _matching_searches(searches: Column, text: Column) -> Column:
    """Return the searches that match `text`, which is evaluated once and only if needed."""

    def filter_by_text(text: Column) -> Column:
        return F.filter(
            searches, lambda s: F.forall(s["terms"], lambda term: text.contains(term))
        )

    return bind_once(
        F.when(F.exists(searches, lambda s: F.size(s["terms"]) > 0), text),
        filter_by_text,
    )
