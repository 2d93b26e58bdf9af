"""Fingerprints for computing paragraph-level diffs between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Subtracting two tables cancels their shared paragraphs, and peeling the
remainder recovers the digests that differ. Tables are stored sparsely as sorted lists of
non-empty cells, so the cost is O(n log n) in the number of paragraphs regardless of table width.

All operations are row-level column expressions, with no Python UDFs or shuffles. Paragraphs are
split on newlines, trimmed and deduplicated, and blank ones are skipped. Null or empty text has no
paragraphs, and two texts with no paragraphs have a similarity of 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import grouped_by, bind_once

# Each digest is added to one cell in each of `NUM_SUBTABLES` subtables of `SUBTABLE_WIDTH` cells.
NUM_SUBTABLES = 3
SUBTABLE_WIDTH = 16

_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 14
_PEELING_PASSES = 24
_CELLS_TYPE = "array<struct<cell: bigint, count: int, digests: bigint, checks: int>>"


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add the `fingerprint` of `text`, and compare it with each of the named text columns.

    Each version adds `<name>_fingerprint`, `<name>_changes` (see `sketch_difference`), and the
    Jaccard similarity `near_<name>` (0 to 1). Rows are processed independently. Existing columns
    with these names are replaced, and all others are preserved.
    """

    def compare_sketches(sketches: Column) -> Column:
        version_sketches = F.slice(sketches, 2, len(version_cols))
        changes = F.transform(
            version_sketches, lambda other: sketch_difference(sketches[0], other)
        )
        return F.array(F.struct(sketches.alias("sketches"), changes.alias("changes")))

    # Use a generator so the sketches are computed once, however many columns reference them.
    comparison = F.inline(
        bind_once(F.transform(F.array("text", *version_cols), sketch), compare_sketches)
    )
    sketches = F.col("sketches")
    changes = F.col("changes")
    new_cols = {"fingerprint": _serialize_sketch(sketches[0]["cells"], SUBTABLE_WIDTH)}
    for index, name in enumerate(version_cols):
        new_cols[f"{name}_fingerprint"] = _serialize_sketch(
            sketches[index + 1]["cells"], SUBTABLE_WIDTH
        )
        new_cols[f"{name}_changes"] = changes[index]
        new_cols[f"near_{name}"] = _jaccard_similarity(
            F.size(sketches[0]["digests"]), changes[index]
        )
    compared = docs.drop(*new_cols).select(F.struct("*").alias("row"), comparison)
    return compared.select(
        "row.*", *(value.alias(name) for name, value in new_cols.items())
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(paragraphs, ""), lambda p: F.xxhash64(p))
    )


def sketch(text: Column) -> Column:
    """Return a text's IBLT `cells`, along with the `digests` needed to rebuild it at a larger width."""

    def build_sketch(digests: Column) -> Column:
        cells = _aggregate_cells(_cell_updates(digests, 1, F.lit(SUBTABLE_WIDTH)))
        return F.struct(cells.alias("cells"), digests.alias("digests"))

    return bind_once(paragraph_digests(text), build_sketch)


def fingerprint(text: Column, width: int = SUBTABLE_WIDTH) -> Column:
    """Serialize a text's IBLT to a string whose length is bounded by `width`, a power of two.

    Equal texts have equal fingerprints. Comparing two recovers up to about 2 * `width` changed paragraphs.
    """
    if width.bit_count() != 1:
        raise ValueError("the width must be a power of two")
    return _serialize_sketch(
        _aggregate_cells(_cell_updates(paragraph_digests(text), 1, F.lit(width))), width
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints without their texts, as in `sketch_difference`, adding `likeness`.

    The wider table is folded to the `width` of the narrower one. If the diff is too large to decode,
    `needs_wider` is true and the diff and `likeness` are null: store wider fingerprints and retry.
    Returns null if either string is null or not a fingerprint.
    """
    widths = [
        F.regexp_substr(s, F.lit(rf"(?<=^{NUM_SUBTABLES}x)\d+")).cast("long")
        for s in (old, new)
    ]
    width = F.least(*widths)

    def compare_tables(tables: Column) -> Column:
        num_paragraphs = (
            F.aggregate(tables[0], F.lit(0), lambda acc, cell: acc + cell["count"])
            / NUM_SUBTABLES
        )
        return bind_once(
            _peel_sketch(_aggregate_cells(F.flatten(tables)), width),
            lambda changes: F.struct(
                changes["removed"].alias("removed"),
                changes["added"].alias("added"),
                width.alias("width"),
                _jaccard_similarity(num_paragraphs, changes).alias("likeness"),
                changes.isNull().alias("needs_wider"),
            ),
        )

    tables = F.array(_read(old, 1, widths[0], width), _read(new, -1, widths[1], width))
    return F.when(
        widths[0].isNotNull() & widths[1].isNotNull(), bind_once(tables, compare_tables)
    )


def sketch_difference(old: Column, new: Column) -> Column:
    """Return the digests `removed` and `added` between two sketches, and the `width` that decoded them.

    If peeling fails because the diff is too large, retry with both tables rebuilt at a larger width.
    """

    def negate_cell(cell: Column) -> Column:
        return _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        )

    def try_decode(width: Column) -> Column:
        stored_cells = F.concat(old["cells"], F.transform(new["cells"], negate_cell))
        rebuilt_cells = F.concat(
            _cell_updates(old["digests"], 1, width),
            _cell_updates(new["digests"], -1, width),
        )
        return _peel_sketch(
            _aggregate_cells(
                F.when(width == SUBTABLE_WIDTH, stored_cells).otherwise(rebuilt_cells)
            ),
            width,
        )

    widths = F.array(
        *(
            F.lit(SUBTABLE_WIDTH * _GROWTH_FACTOR**attempt).cast("long")
            for attempt in range(_MAX_ATTEMPTS)
        )
    )
    null_result = F.lit(None).cast(
        "struct<removed: array<long>, added: array<long>, width: long>"
    )
    return F.aggregate(
        widths, null_result, lambda acc, width: F.coalesce(acc, try_decode(width))
    )


def _jaccard_similarity(num_old_paragraphs: Column, changes: Column) -> Column:
    """Return the Jaccard similarity of two versions' paragraph sets, or null if `changes` is null."""
    intersection_size = num_old_paragraphs - F.array_size(changes["removed"])
    union_size = num_old_paragraphs + F.array_size(changes["added"])
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def _serialize_sketch(cells: Column, width: int) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            *(F.hex(cell[field]) for field in ("cell", "count", "digests", "checks")),
        )

    return F.concat_ws(
        ",", F.lit(f"{NUM_SUBTABLES}x{width}"), F.transform(cells, serialize_cell)
    )


def _read(serialized: Column, sign: int, stored_width: Column, width: Column) -> Column:
    """Parse a serialized table into cell updates that add (1) or subtract (-1) it at `width`."""

    def parse_fields(cell: Column) -> Column:
        return F.transform(
            F.split(cell, ":"), lambda digits: F.conv(digits, 16, -10).cast("long")
        )

    def to_update(fields: Column) -> Column:
        folded_index = (
            F.call_function("div", fields[0], stored_width) * width + fields[0] % width
        )
        return _cell_struct(
            folded_index, sign * fields[1].cast("int"), fields[2], fields[3].cast("int")
        )

    cells = F.filter(F.split(serialized, ","), lambda _, index: index > 0)
    return F.transform(F.transform(cells, parse_fields), to_update)


def _cell_struct(
    cell_index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        cell_index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (1) or delete (-1) each digest."""

    def build_digest_updates(digest: Column) -> Column:
        def build_subtable_update(subtable: Column) -> Column:
            cell_index = subtable * width + F.pmod(F.xxhash64(digest, subtable), width)
            return _cell_struct(cell_index, F.lit(sign), digest, F.hash(digest))

        return F.transform(
            F.sequence(F.lit(0), F.lit(NUM_SUBTABLES - 1)), build_subtable_update
        )

    return F.flatten(F.transform(digests, build_digest_updates))


def _aggregate_cells(updates: Column) -> Column:
    """Merge cell updates into a table by summing counts and XORing digests and checksums."""

    def merge_update(acc: Column, update: Column) -> Column:
        return _cell_struct(
            update["cell"],
            acc["count"] + update["count"],
            acc["digests"].bitwiseXOR(update["digests"]),
            acc["checks"].bitwiseXOR(update["checks"]),
        )

    def reduce_group(group: Column) -> Column:
        merged = F.aggregate(F.slice(group, 2, F.size(group)), group[0], merge_update)
        return F.when(F.size(group) == 1, group[0]).otherwise(merged)

    cells = F.transform(grouped_by(updates, "cell"), reduce_group)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _peel_sketch(cells: Column, width: Column) -> Column:
    """Decode an IBLT by repeatedly peeling pure (single-digest) cells; return null if cells remain."""

    def build_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "moving": made_progress,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (cell["checks"] == F.hash(cell["digests"]))

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            inverse_updates = F.concat(
                _cell_updates(removed, -1, width), _cell_updates(added, 1, width)
            )
            return build_state(
                _aggregate_cells(F.concat(state["cells"], inverse_updates)),
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                F.size(removed) + F.size(added) > 0,
            )

        next_state = bind_once(
            F.array(
                find_pure_digests(state["cells"], 1),
                find_pure_digests(state["cells"], -1),
            ),
            remove_digests,
        )
        return F.when(
            state["moving"] & (F.size(state["cells"]) > 0), next_state
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        changes = (state["removed"].alias("removed"), state["added"].alias("added"))
        return F.when(
            F.size(state["cells"]) == 0, F.struct(*changes, width.alias("width"))
        )

    empty_array = F.array().cast("array<long>")
    initial_state = build_state(
        cells.cast(_CELLS_TYPE), empty_array, empty_array, F.lit(True)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)), initial_state, peel, finalize
    )
