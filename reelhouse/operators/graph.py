"""Iterative graph algorithms on DataFrames of undirected edges.

Graphs are an edge table ``(src, dst)`` of integer node ids, each
undirected edge listed once, plus a node table ``(node)`` that also holds
nodes without edges. Every algorithm is a loop of joins and aggregates
whose state (one row per node) is checkpointed each round, so lineage stays
short and a lost executor only repeats the current round. The driver sees
one number per round (the convergence test).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def _arcs(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, dealt and sorted by ``src`` once, so that rounds do not shuffle them again."""
    fwd = edges.select("src", "dst")
    both = fwd.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(parts, "src").sortWithinPartitions("src").checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): the smallest node id in each connected component.

    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of
    that label. Labels only shrink and always name a node of the same
    component, so at the fixpoint every node holds its component's minimum.
    Nodes without edges take no part in the rounds.
    """
    shared_dir(nodes.sparkSession)
    arcs = _arcs(edges)
    linked = arcs.select(F.col("src").alias("node")).distinct()
    labels = nodes.join(linked, "node", "left_semi").select("node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        seen = (arcs.join(labels, arcs["src"] == labels["node"])
                .groupBy(arcs["dst"].alias("node")).agg(F.min("label").alias("__nb")))
        hop = (labels.join(seen, "node", "left")
               .select("node", F.least("label", F.coalesce("__nb", "label")).alias("label")))
        parent = hop.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        jumped = (hop.join(parent, hop["label"] == parent["__p"], "left")
                  .select("node", F.least("label", F.coalesce("__pl", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "__old"), "node")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = jumped
        if not changed:
            return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def hop_distances(nodes: DataFrame, edges: DataFrame, source: DataFrame,
                  max_rounds: int = 10_000) -> DataFrame:
    """(node, hops): fewest edges from any node in ``source`` (one column ``node``).

    Breadth-first search: each round expands the frontier one hop and keeps
    nodes not reached before. As edges have no direction, only the last two
    rounds can have reached them. Unreachable nodes are absent.
    """
    shared_dir(nodes.sparkSession)
    arcs = _arcs(edges)
    reached = (source.join(nodes, "node", "left_semi")
               .select("node", F.lit(0).alias("hops")).distinct().checkpoint(eager=True))
    before, frontier, steps = reached.limit(0), reached, []
    for depth in range(1, max_rounds + 1):
        step = (frontier.join(arcs, frontier["node"] == arcs["src"])
                .select(arcs["dst"].alias("node")).distinct()
                .join(before.unionByName(frontier).select("node"), "node", "left_anti")
                .select("node", F.lit(depth).alias("hops")).checkpoint(eager=True))
        found = step.limit(1).count()
        if found:
            steps.append(step)
        if not found or len(steps) == 20:
            reached = reduce(DataFrame.unionByName, steps, reached).checkpoint(eager=True)
            steps = []
        if not found:
            return reached
        before, frontier = frontier, step
    raise RuntimeError(f"search did not finish in {max_rounds} rounds")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """(node, rank) with ranks summing to 1.

    Power iteration of ``rank(s) = (1-d)/N + d*(D/N + sum rank(t)/deg(t))``
    over the neighbours ``t`` of ``s``, where ``D`` is the total rank of
    nodes without neighbours. These have one rank, ``base``, which follows from
    ``D`` being their number times it, and every other node has it plus what
    its neighbours pass on. A round shrinks the largest error per neighbour,
    ``|error(s)|/deg(s)``, by ``d`` at least, so its largest change bounds the
    errors left. Stops when no rank can be off by more than ``tolerance`` of
    itself; fails if ``max_rounds`` do not get there.
    """
    shared_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    arcs = _arcs(edges)
    degree = arcs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = nodes.join(degree, "node", "left").select("node", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint(eager=True)
    alone, ends = ranked.agg(F.count_if(F.col("deg") == 0), F.sum("deg")).first()
    base = (1.0 - damping) / (n - damping * alone)
    # The rest of the total of 1 starts out in proportion to the neighbours.
    state = ranked.select("node", "deg", (F.lit(base) + F.col("deg") * F.lit((1.0 - n * base) / max(ends, 1))).alias("rank"))
    if not ends:
        return state.select("node", "rank")
    for _ in range(max_rounds):
        share = state.where(F.col("deg") > 0).select(
            F.col("node").alias("__t"), (F.col("rank") / F.col("deg")).alias("__share"))
        incoming = (arcs.join(share, arcs["src"] == share["__t"])
                    .groupBy(arcs["dst"].alias("node")).agg(F.sum("__share").alias("__in")))
        updated = (state.join(incoming, "node", "left")
                   .select("node", "deg", "rank",
                           (F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0)))
                           .alias("__new"))
                   .checkpoint(eager=True))
        change, least = updated.where(F.col("deg") > 0).agg(
            F.max(F.abs(F.col("__new") - F.col("rank")) / F.col("deg")), F.min(F.col("__new") / F.col("deg"))).first()
        state = updated.select("node", "deg", F.col("__new").alias("rank"))
        if change * damping / (1.0 - damping) <= tolerance * least:
            return state.select("node", "rank")
    raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
