"""Graph algorithms over an edge table with `source` and `target` columns.

Each runs until it converges, with no depth limit. State is written to the shared checkpoint
directory between iterations, so losing an executor costs at most one iteration. Adjacency lists are
never collected: messages are combined before the shuffle, and a high-degree node's edges are either
sharded or joined between materialized tables, where adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.scratch import Scratch, cached, materialize

DAMPING = 0.85
EDGES_PER_SHARD = 1_000_000

# Below this many edges, job startup overhead dominates, so each iteration runs several steps.
SMALL_GRAPH_EDGES = 1_000_000
_CORE_STEPS_PER_ITERATION = 4
# A multiple of 2 and 3, so that short cycles are in the same phase at the end of every iteration.
_RANK_STEPS_PER_ITERATION = 6
_RANK_EXTRAPOLATION_ITERATIONS = (3, 5, 7)

MessageSender = Callable[[DataFrame], DataFrame]


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each distinct edge once in each direction."""
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source")
    return edges.select(both_directions.alias("source", "target")).distinct()


def disable_broadcast(nodes: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a table with one row per node, so neither side is broadcast.

    Ids compress so well that Spark mistakes a stored graph of millions of rows for a small table.
    A loop would then collect and rebroadcast it in every iteration.
    """
    return nodes.hint("shuffle_hash")


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank (`node`, `rank`) within a relative `tolerance` of the fixed point.

    Dangling nodes distribute their rank uniformly, just as the random restart does. The ranks are
    then proportional to the solution of `x = 1 + damping * inflow(x)`, whose steps need no global
    sum. Let `floor` be the result of one iteration from zero: once an iteration changes no value by
    more than `e * floor`, every node is within a relative error `e` of its solution.

    A large graph's edges are partitioned and sorted once. A step shuffles only the values, one copy
    for each shard of a node's edges, and the partial sums of their contributions.
    """
    x, delta = F.col("x"), F.col("move")
    with Scratch() as scratch, ExitStack() as stack:
        shares = scratch.materialize(
            _normalize_and_shard_edges(edges, edges_per_shard, scratch)
        )
        send = stack.enter_context(_message_sender(shares, edges_per_shard))

        def run_iteration(values: DataFrame) -> DataFrame:
            next_x = (1 + damping * F.sum(x * F.col("share"))).alias("x")
            for _ in range(_RANK_STEPS_PER_ITERATION):
                # Grouping by node alone leaves the values partitioned for the next join.
                values = (
                    send(values)
                    .groupBy("node")
                    .agg(F.max("shards").alias("shards"), next_x)
                )
            return values

        zeros = shares.select("node", "shards", F.lit(0.0).alias("x")).distinct()
        state = scratch.materialize(
            run_iteration(zeros).withColumns({"floor": x, "move": x, "next": x})
        )
        for iteration in count(2):
            previous = state.select("node", "floor", delta.alias("last_move"), "next")
            updated = (
                run_iteration(state.withColumn("x", F.col("next")))
                .join(disable_broadcast(previous), "node")
                .withColumn("move", x - F.col("next"))
            )
            # Aitken extrapolation: deltas shrink geometrically, so add their remaining sum now.
            ratio = F.greatest(F.try_divide(delta, "last_move"), F.lit(0.0))
            ratio = F.least(ratio, F.lit(damping**_RANK_STEPS_PER_ITERATION))
            correction = (
                delta * ratio / (1 - ratio)
                if iteration in _RANK_EXTRAPOLATION_ITERATIONS
                else 0
            )
            state = scratch.supersede(
                state, updated.withColumn("next", x + correction).drop("last_move")
            )
            # Normalizing by the sum can double the error.
            if state.filter(
                F.abs(delta) > F.col("floor") * tolerance / (2 + tolerance)
            ).isEmpty():
                rank = x / state.agg(F.sum(x)).scalar()
                return materialize(state.select("node", rank.alias("rank")))


def find_roots(
    forest: DataFrame, scratch: Scratch, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Find each `node`'s `root` and `depth` from its `parent`, which is null for a root.

    The `sum_columns` are summed over the node and its ancestors, excluding the root. Each iteration
    replaces a node's ancestor with that ancestor's own (pointer jumping), so a chain of n nodes
    takes about log2(n) iterations.
    """
    has_parent = F.isnotnull("parent")
    total_columns = ["depth", *sum_columns]
    state = scratch.materialize(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~has_parent).alias("settled"),
            has_parent.cast("int").alias("depth"),
            *(
                F.when(has_parent, F.col(name)).otherwise(0).alias(name)
                for name in sum_columns
            ),
        )
    )
    while not state.filter("NOT settled").isEmpty():
        ancestors = state.select(
            F.col("node").alias("root"), F.struct("*").alias("above")
        )
        path_sums = (F.col(name) + F.col("above")[name] for name in total_columns)
        joined = state.filter("NOT settled").join(ancestors, "root")
        updated = joined.select("node", "above.root", "above.settled", *path_sums)
        state = scratch.supersede(state, state.filter("settled").union(updated))
    return state.drop("settled")


def connected_components(
    edges: DataFrame,
    add_shortcuts: Callable[[DataFrame], DataFrame] = lambda graph: graph,
) -> DataFrame:
    """Label each `node` with the smallest node in its connected `component`.

    Nodes hook onto their smallest neighbour, and each resulting tree contracts to its root. The
    graph at least halves every two levels, whatever its diameter. `add_shortcuts` may speed this up
    by giving each node of a level an edge to a smaller or equal node in the same component.
    """
    with Scratch() as scratch:
        graph = scratch.materialize(to_undirected(edges))
        levels = []
        while not levels or not graph.isEmpty():
            smaller_neighbour = F.when(
                F.col("target") < F.col("source"), F.col("target")
            )
            by_node = add_shortcuts(graph).groupBy(F.col("source").alias("node"))
            parents = by_node.agg(F.min(smaller_neighbour).alias("parent"))
            roots = find_roots(parents, scratch).select("node", "root")
            levels.append(roots)
            cross_edges = relabel_edges(graph, roots).filter(
                F.col("source") != F.col("target")
            )
            graph = scratch.supersede(graph, cross_edges.distinct())

        def propagate_labels(labels: DataFrame, level: DataFrame) -> DataFrame:
            joined = labels.join(level.toDF("root", "higher"), "root", "left")
            return joined.select("node", F.coalesce("higher", "root").alias("root"))

        return materialize(reduce(propagate_labels, levels).toDF("node", "component"))


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge using a two-column (old, new) lookup table."""
    for endpoint in ("source", "target"):
        joined = edges.join(labels.toDF(endpoint, "label"), endpoint)
        edges = joined.withColumn(endpoint, F.col("label")).select(edges.columns)
    return edges


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each `node`'s nearest `seed` and its distance in `hops`; null if none is reachable.

    Uses breadth-first search, expanding only the current frontier. Ties go to the smallest seed.
    """
    with Scratch() as scratch:
        graph = scratch.materialize(to_undirected(edges))
        nodes = graph.select(F.col("source").alias("node")).distinct()
        seed_nodes = (
            seeds.toDF("node").distinct().select("node", F.col("node").alias("seed"))
        )
        frontiers = [scratch.materialize(seed_nodes)]
        while not frontiers[-1].isEmpty():
            # The graph is undirected, so any visited neighbour is in the last two frontiers.
            visited = reduce(DataFrame.union, frontiers[-2:])
            reached = (
                graph.join(frontiers[-1].toDF("source", "seed"), "source")
                .groupBy(F.col("target").alias("node"))
                .agg(F.min("seed").alias("seed"))
            )
            frontiers.append(
                scratch.materialize(reached.join(visited, "node", "left_anti"))
            )
        with_hops = (
            df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(frontiers)
        )
        distances = nodes.join(reduce(DataFrame.union, with_hops), "node", "left")
        return materialize(distances.select("node", "hops", "seed"))


def compute_core_numbers(
    edges: DataFrame,
    small_graph_edges: int = SMALL_GRAPH_EDGES,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each `node`'s `degree` and `core` number (k-core decomposition).

    Starting from the degrees, replacing every value with the h-index of the neighbours' values
    converges to the core numbers (Lü et al., 2016). On a large graph, an iteration updates only
    nodes with a neighbour whose value just dropped below theirs, and shuffles only their edges.
    """
    core = F.col("core")
    with Scratch() as scratch, ExitStack() as stack:
        graph = scratch.materialize(to_undirected(edges))
        size = graph.count()
        is_small = size <= small_graph_edges
        degrees = scratch.materialize(
            graph.groupBy("source").agg(
                F.count("*").alias("degree"), _shard_count(edges_per_shard)
            )
        )
        if not is_small:
            sharded = graph.join(disable_broadcast(degrees), "source").select(
                "source", _shard_id(), "target"
            )
            send = stack.enter_context(_partitioned_message_sender(sharded, size))
        nodes = degrees.withColumnRenamed("source", "node")
        state = nodes.withColumns({"core": F.col("degree"), "fell": F.lit(True)})
        while not state.filter("fell").isEmpty():
            values = state.select("node", "core")
            if is_small:
                for _ in range(_CORE_STEPS_PER_ITERATION):
                    values = _compute_h_index(graph, values)
            else:
                values = _compute_h_index(
                    send(_find_nodes_to_update(send, state)), values
                )
            updates = disable_broadcast(values.toDF("node", "revised"))
            next_state = state.join(updates, "node", "left").withColumns(
                {"core": F.least("revised", core), "fell": F.col("revised") < core}
            )
            state = scratch.supersede(state, next_state.drop("revised"))
        return materialize(state.select("node", "degree", core.cast("int")))


def _normalize_and_shard_edges(
    edges: DataFrame, shard_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges as `source`, `shard`, normalized weight `share`, target `node`, its `shards`."""
    sources = scratch.materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("total"), _shard_count(shard_size)
        )
    )
    normalized = edges.join(disable_broadcast(sources), "source").select(
        "source",
        _shard_id(),
        (F.col("weight") / F.col("total")).alias("share"),
        F.col("target").alias("node"),
    )
    shard_counts = sources.select(F.col("source").alias("node"), "shards")
    # A zero-weight self-loop on every source keeps nodes without in-edges in each step's result.
    self_loops = shard_counts.withColumns(
        {"source": F.col("node"), "shard": F.lit(0), "share": F.lit(0.0)}
    )
    return (
        normalized.join(disable_broadcast(shard_counts), "node", "left")
        .fillna({"shards": 1})
        .unionByName(self_loops)
    )


@contextmanager
def _message_sender(shares: DataFrame, shard_size: int) -> Iterator[MessageSender]:
    """Yield a function that joins every edge with the value `x` of its source."""
    source = F.col("node").alias("source")
    size = shares.count()
    if size <= shard_size:
        yield lambda values: shares.join(
            disable_broadcast(values.select(source, "x")), "source"
        )
        return
    with _partitioned_message_sender(shares, size) as send:
        yield lambda values: send(values.select("node", "shards", "x"))


def _shard_count(shard_size: int) -> Column:
    """Return the number of `shards` needed for a group of edges."""
    return F.ceil(F.count("*") / shard_size).cast("int").alias("shards")


def _shard_id() -> Column:
    """Assign an edge to one of its source's `shards` by hashing the target."""
    return F.pmod(F.hash("target"), F.col("shards")).alias("shard")


@contextmanager
def _partitioned_message_sender(edges: DataFrame, size: int) -> Iterator[MessageSender]:
    """Yield a function that joins (`node`, `shards`) rows with each node's outgoing edges.

    The edges, of which there are `size`, are partitioned, sorted and cached once. Adaptive
    execution cannot coalesce cached partitions, and each costs a task in every step, so there is
    one per core unless the edge count requires more.
    """
    join_keys = ["source", "shard"]
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, 1 + size // EDGES_PER_SHARD
    )
    with cached(
        edges.repartition(num_partitions, *join_keys).sortWithinPartitions(join_keys)
    ) as partitioned:

        def send(values: DataFrame) -> DataFrame:
            replicated = values.withColumnRenamed("node", "source").withColumn(
                "shard", shard_ids
            )
            return partitioned.join(replicated.drop("shards").hint("merge"), join_keys)

        yield send


def _find_nodes_to_update(send: MessageSender, state: DataFrame) -> DataFrame:
    """Return (`node`, `shards`) for nodes where a neighbour's value just dropped below theirs."""
    decreased = state.filter("fell").select(
        "node", "shards", F.col("core").alias("low")
    )
    return (
        send(decreased)
        .groupBy(F.col("target").alias("node"))
        .agg(F.min("low").alias("low"))
        .join(disable_broadcast(state), "node")
        .filter(F.col("low") < F.col("core"))
        .select("node", "shards")
    )


def _compute_h_index(graph: DataFrame, values: DataFrame) -> DataFrame:
    """For each node, compute the largest h such that h neighbours have a value of at least h.

    The window runs over a node's distinct neighbour values. No value exceeds its node's degree, so
    the window size is bounded by roughly the square root of the edge count.
    """
    neighbours = graph.join(disable_broadcast(values.toDF("target", "core")), "target")
    histogram = neighbours.groupBy("source", "core").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("source").orderBy(F.desc("core"))
    )
    return (
        histogram.withColumn("supported", F.least(cumulative_count, "core"))
        .groupBy(F.col("source").alias("node"))
        .agg(F.max("supported").alias("core"))
    )
