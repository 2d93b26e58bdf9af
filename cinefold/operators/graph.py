"""Graph algorithms implemented with joins and aggregations.

Most take a bipartite membership table of distinct (`member`, `group`) pairs. Messages are passed
from members to their groups and back, so a group of n members costs n rows rather than n².
Every loop checkpoints to shared storage, so losing an executor costs at most a few iterations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.skew import hot_key_condition
from cinefold.storage.scratch import LoopState, materialize

_CHECKPOINT_INTERVAL = 5
_SALT_BUCKETS = 1024
_MIN_PARTITION_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its connected `component`.

    Every node picks as its parent the node with the highest log-scaled degree among itself and its
    neighbours, breaking ties with a per-iteration hash, and is contracted into its grandparent,
    until no edges remain. The graph shrinks by a constant factor per iteration even for a path
    (Bögeholz et al., "In-database connected component analysis", 2020), and a hub's neighbourhood
    is contracted in one iteration. Nodes that have only self-loops are omitted.
    """
    edge_state = LoopState()

    def symmetrize(pairs: DataFrame) -> DataFrame:
        forward, backward = (
            F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba")
        )
        non_loop_edges = pairs.filter(F.col("a") != F.col("b"))
        return edge_state.advance(
            non_loop_edges.select(F.inline(F.array(forward, backward))).distinct()
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup_join(
            earlier, later.toDF("component", "final"), "component", "left"
        )
        return joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )

    mappings: list[DataFrame] = []
    edges = symmetrize(edges)
    while not mappings or not edges.isEmpty():
        priority = F.struct(
            F.floor(F.log2(F.count("*"))), F.xxhash64("a", F.lit(len(mappings))), "a"
        )
        nodes = edges.groupBy("a").agg(priority.alias("standing"))
        candidates = (
            lookup_join(edges, nodes, "a")
            .select(F.col("b").alias("a"), "standing")
            .union(nodes)
        )
        parents = (
            candidates.groupBy("a")
            .agg(F.max("standing")["a"])
            .toDF("node", "component")
        )
        mapping = materialize(compose_mappings(parents, parents))
        mappings.append(mapping)
        contracted = lookup_join(
            lookup_join(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        edges = symmetrize(
            contracted.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )
    return (
        mappings[0]
        if len(mappings) == 1
        else materialize(reduce(compose_mappings, reversed(mappings)))
    )


class _MessageRouter:
    """Sends values along edges that are partitioned and sorted once and never reshuffled.

    The edges of a hot source key are salted, and its value is replicated to every salt bucket.
    """

    def __init__(
        self, edges: DataFrame, src_col: str, dst_col: str, partitions: int | None
    ):
        self._hot = hot_key_condition(edges, [src_col])
        self._keys = [src_col] if self._hot is None else [src_col, "_lane"]
        self._partitions = partitions
        if self._hot is not None:
            salt = F.pmod(F.hash(dst_col), F.lit(_SALT_BUCKETS))
            edges = edges.withColumn("_lane", F.when(self._hot, salt).otherwise(0))
        repartition_args = [partitions, *self._keys] if partitions else self._keys
        self.edges = edges.repartition(*repartition_args).sortWithinPartitions(
            *self._keys
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Join each edge to the value of its source node."""
        if self._hot is not None:
            max_salt = F.when(self._hot, _SALT_BUCKETS - 1).otherwise(0)
            values = values.withColumn(
                "_lane", F.explode(F.sequence(F.lit(0), max_salt))
            )
        if self._partitions:
            values = values.repartition(self._partitions, *self._keys)
        return self.edges.join(values.hint("merge"), self._keys)


def _reduced_partition_count(edges: DataFrame) -> int | None:
    """Return a lower partition count for a small graph, or None to use the session default.

    This is needed because Spark does not coalesce cached partitions.
    """
    spark = edges.sparkSession
    target_count = max(
        spark.sparkContext.defaultParallelism, edges.count() // _MIN_PARTITION_EDGES
    )
    return (
        target_count
        if target_count < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


@contextmanager
def _cached_routers(memberships: DataFrame) -> Iterator[list[_MessageRouter]]:
    """Yield member-to-group and group-to-member routers, persisted until the context exits."""
    partitions = _reduced_partition_count(memberships)
    sides = ("member", "group")
    routers = [
        _MessageRouter(memberships, *endpoints, partitions)
        for endpoints in (sides, sides[::-1])
    ]
    for router in routers:
        router.edges.persist()
    try:
        yield routers
    finally:
        for router in routers:
            router.edges.unpersist()


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    checkpoint = LoopState()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = checkpoint.advance(state)
    return state


def shortest_distances(
    memberships: DataFrame, sources: DataFrame, prune_above: int = 1_000_000
) -> DataFrame:
    """Return each reachable `member` with its `distance` in group hops to the `nearest` source.

    Runs a multi-source breadth-first search, with ties going to the smallest source id. Each step
    expands only the frontier, whose neighbours are either unvisited or in the last two levels. A
    few steps reach nearly all members, so a graph of more than `prune_above` edges is then pruned
    of visited members, and the long tail of steps runs on the small remaining subgraph.
    """
    nearest = F.min("nearest").alias("nearest")
    levels = [
        materialize(
            sources.select("member", F.col("member").alias("nearest")).distinct()
        )
    ]
    membership_state = LoopState()
    while True:
        steps = (
            range(_CHECKPOINT_INTERVAL)
            if memberships.count() > prune_above
            else count()
        )
        with _cached_routers(memberships) as (from_members, from_groups):
            for _ in steps:
                if levels[-1].isEmpty():
                    return union_all(
                        level.withColumn("distance", F.lit(i))
                        for i, level in enumerate(levels)
                    )
                groups = from_members.send(levels[-1]).groupBy("group").agg(nearest)
                neighbours = from_groups.send(groups).groupBy("member").agg(nearest)
                frontier = neighbours.join(
                    union_all(levels[-2:]), "member", "left_anti"
                )
                levels.append(materialize(frontier))
        memberships = membership_state.advance(
            lookup_join(memberships, union_all(levels[:-1]), "member", "left_anti")
        )


def member_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `member` with its number of `groups` and its PageRank `score`. Scores sum to 1.

    Members split their score equally among their groups, and groups among their members. The loop
    uses 64-bit surrogate keys instead of the original ids, and shuffles only partial sums.
    """

    def index_nodes(side: str) -> DataFrame:
        degrees = memberships.groupBy(F.col(side).alias(f"{side}_id")).agg(
            F.count("*").alias(f"{side}_degree")
        )
        return materialize(degrees.withColumn(side, F.monotonically_increasing_id()))

    members = index_nodes("member")
    groups = index_nodes("group")
    edges = lookup_join(
        memberships.select("member", "group").toDF("member_id", "group_id"),
        members,
        "member_id",
    )
    edges = materialize(
        lookup_join(edges, groups, "group_id").drop("member_id", "group_id")
    )
    uniform_score = 1 / max(members.count(), 1)
    incoming_score = F.sum(F.col("score") / F.col("group_degree"))
    group_score = F.sum(F.col("score") / F.col("member_degree")).alias("score")
    member_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )

    with _cached_routers(edges) as (from_members, from_groups):

        def update_scores(scores: DataFrame) -> DataFrame:
            group_scores = from_members.send(scores).groupBy("group").agg(group_score)
            return from_groups.send(group_scores).groupBy("member").agg(member_score)

        scores = _iterate(
            members.select("member", F.lit(uniform_score).alias("score")),
            update_scores,
            iterations,
        )
    return members.join(scores, "member").select(
        F.col("member_id").alias("member"),
        F.col("member_degree").alias("groups"),
        "score",
    )


def propagate_labels(memberships: DataFrame, iterations: int) -> DataFrame:
    """Return each `member` with its `label` after label propagation between members and groups.

    Members start with their own id. The most frequent label is chosen, with ties going to the
    smallest.
    """

    def select_most_frequent_label(messages: DataFrame, node_col: str) -> DataFrame:
        label_counts = messages.groupBy(node_col, "label").count()
        return label_counts.groupBy(node_col).agg(
            F.min(F.struct(-F.col("count"), "label"))["label"].alias("label")
        )

    with _cached_routers(memberships) as (from_members, from_groups):

        def update_labels(labels: DataFrame) -> DataFrame:
            return select_most_frequent_label(
                from_groups.send(
                    select_most_frequent_label(from_members.send(labels), "group")
                ),
                "member",
            )

        initial_labels = (
            memberships.select("member").distinct().withColumn("label", F.col("member"))
        )
        return _iterate(initial_labels, update_labels, iterations)
