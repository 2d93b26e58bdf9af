"""Bin packing of document pieces into as few fixed-length training sequences as possible.

A packing of the whole corpus would not fit in one task, so pieces are distributed round-robin into
bounded-size shards (the `district` column) with the same length distribution. Each shard is
optimised by an island-model genetic algorithm, with one row per island so that Spark can distribute
them across tasks. Between epochs, a shuffle migrates each island's best packing to the next island
in its shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, map_batches
from cinefold.llm.corpus import materialize_with_shuffle_cleanup
from cinefold.llm.genetic import Island
from cinefold.operators.ordering import add_global_row_number

_ISLANDS_SCHEMA = (
    "district long, island int, sizes array<int>, packings array<array<int>>"
)
_ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The work per piece is independent of corpus size."""

    district_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 100
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: EvolutionConfig = EvolutionConfig(),
    ties: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity` tokens. The
    result is never worse than best-fit decreasing within each shard. Every row is packed, including
    duplicates. Only lengths are used in the search, and other columns are passed through. Pieces of
    equal length are ordered by whichever `ties` columns are present, so the result does not depend
    on the input partitioning.
    """
    items = materialize_with_shuffle_cleanup(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("item"),
        )
    )
    tie_breakers = (
        F.col("row")[name].alias(f"tie_{name}")
        for name in ties
        if name in pieces.columns
    )
    sort_keys = items.select("length", *tie_breakers, "item")
    ranked, _ = add_global_row_number(sort_keys, sort_keys.columns, "rank")
    short_items = ranked.filter(F.col("length") < capacity)
    num_shards = max(-(-short_items.count() // config.district_pieces), 1)
    # A full-length piece gets its own sequence, with an id above any that the shards can assign.
    full_placements = ranked.filter(F.col("length") >= capacity).select(
        "item", F.col("rank") + num_shards, F.lit(0)
    )
    placements = _pack_items(short_items, num_shards, capacity, config).union(
        full_placements
    )
    return items.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _pack_items(
    items: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each `item` with its `sequence_id` and `offset` in the best packing of its shard."""
    shards = materialize_with_shuffle_cleanup(
        items.groupBy((F.col("rank") % num_shards).alias("district")).agg(
            F.sort_array(F.collect_list(F.struct("length", "rank", "item"))).alias(
                "members"
            )
        )
    )
    islands = shards.select(
        "district",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("members.length").cast("array<int>").alias("sizes"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    total_islands = num_shards * config.islands
    num_partitions = max(
        total_islands // _ISLANDS_PER_TASK, min(total_islands, parallelism)
    )
    for epoch in range(config.epochs):
        islands = _evolve(
            _migrate(islands, config.islands, num_partitions), epoch, capacity, config
        )

    elite = F.col("packings")[0]
    best_packings = islands.groupBy("district").agg(
        F.min(F.struct(F.array_max(elite), elite.alias("bin")))["bin"].alias("bin")
    )
    assignments = shards.join(best_packings, "district").select(
        "district", F.inline(F.arrays_zip("members", "bin"))
    )
    sequence_window = Window.partitionBy("district", "bin").orderBy("members.rank")
    return assignments.select(
        "members.item",
        (F.col("bin").cast("long") * num_shards + F.col("district")).alias(
            "sequence_id"
        ),
        (F.sum("members.length").over(sequence_window) - F.col("members.length")).alias(
            "offset"
        ),
    )


def _migrate(islands: DataFrame, ring_size: int, num_partitions: int) -> DataFrame:
    """Copy each island's best packing to the next island in its shard's ring topology."""
    residents = F.struct("island", "packings")
    migrants = F.struct(
        ((F.col("island") + 1) % ring_size).alias("island"),
        F.slice("packings", 1, 1).alias("packings"),
    )
    return (
        islands.select("district", "sizes", F.inline(F.array(residents, migrants)))
        .repartition(num_partitions, "district", "island")
        .groupBy("district", "island")
        .agg(
            F.first("sizes").alias("sizes"),
            F.sort_array(F.flatten(F.collect_list("packings"))).alias("packings"),
        )
    )


def _evolve(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run one epoch on every island. Seeds are fixed, so task retries give the same result."""

    def evolve_island(
        shard_id: pa.Scalar, island_id: pa.Scalar, sizes: pa.Scalar, packings: pa.Scalar
    ):
        seed = [config.seed, shard_id.as_py(), island_id.as_py(), epoch]
        island = Island(sizes.values.to_numpy(), capacity, seed)
        parents = [packing.values.to_numpy() for packing in packings]
        parents = parents or island.founders(config.population)
        return island.evolve(parents, config.population, config.generations)

    def evolve_batch(batch: pa.RecordBatch) -> ColumnBatch:
        columns = {
            name: batch[name] for name in ("district", "island", "sizes", "packings")
        }
        return columns | {"packings": list(map(evolve_island, *columns.values()))}

    return map_batches(islands, evolve_batch, _ISLANDS_SCHEMA)
