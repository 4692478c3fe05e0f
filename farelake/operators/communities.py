"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

The best move for every node is computed in parallel. Moves that improve modularity individually can reduce
it when combined, so a batch of moves is accepted only if modularity increases; otherwise a smaller batch is
tried, down to the single best move. Modularity therefore never falls below that of the initial communities.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class _Graph:
    """A weighted graph with each edge stored in both directions as ``node``, ``other``, ``weight``."""

    arcs: DataFrame
    total_weight: float
    max_nodes: int

    def attach(self, df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        """Inner join a lookup table that has one row per node or per community."""
        return join_lookup(
            df, lookup, [join_key], "inner", max_lookup_rows=self.max_nodes
        )


@dataclass(frozen=True)
class _ModularityState:
    """The modularity of an assignment, with each ``node``'s ``community``, best ``target`` and ``gain``."""

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_node: int

    @property
    def membership(self) -> DataFrame:
        return self.nodes.select("node", "community")


def find_communities(
    edges: DataFrame, seeds: DataFrame | None = None, min_gain: float = 1e-6
) -> DataFrame:
    """Return each ``node`` with its total ``weight`` and its ``community``, labelled by its minimum node id.

    ``edges`` has ``src``, ``dst`` and a positive integer ``weight``; direction is ignored. ``seeds``
    (``node``, ``label``) defines the initial communities, with all unlabelled nodes grouped together. Without
    seeds, each node starts in its own community. In the result, neither moving a node nor merging two
    communities increases modularity by more than ``min_gain``.
    """
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    arcs = materialize(
        symmetric_edges.groupBy("src", "dst")
        .sum("weight")
        .toDF("node", "other", "weight")
    )
    nodes, metrics = materialize_with_metrics(
        arcs.groupBy("node").agg(F.sum("weight").alias("weight")),
        nodes=F.count("*"),
        weight=F.sum("weight"),
    )
    if not metrics["nodes"]:
        return nodes.withColumn("community", F.col("node"))
    graph = _Graph(arcs, float(metrics["weight"]), metrics["nodes"])

    labelled = (
        nodes.withColumn("label", F.col("node"))
        if seeds is None
        else nodes.join(seeds, "node", "left")
    )
    membership = materialize(
        _label_by_min_node(graph, labelled).select("node", "community")
    )
    while True:
        membership, _ = _move_nodes(graph, membership, min_gain)
        singletons = membership.select(
            F.col("community").alias("node"), "community"
        ).distinct()
        merged, any_merged = _move_nodes(
            _build_community_graph(graph, membership), singletons, min_gain
        )
        if not any_merged:
            labelled = nodes.join(membership.toDF("node", "label"), "node")
            return _label_by_min_node(graph, labelled).select(
                "node", "weight", "community"
            )
        relabelled = graph.attach(
            membership, merged.toDF("community", "merged"), "community"
        )
        membership = materialize(
            relabelled.select("node", F.col("merged").alias("community"))
        )


def _label_by_min_node(graph: _Graph, labelled: DataFrame) -> DataFrame:
    """Add ``community``, the minimum node id per ``label``. Labels are wrapped in a struct for a null-safe join."""
    wrapped = labelled.withColumn("label", F.struct("label"))
    return graph.attach(
        wrapped, wrapped.groupBy("label").agg(F.min("node").alias("community")), "label"
    )


def _labelled_arcs(graph: _Graph, membership: DataFrame) -> DataFrame:
    """Label each arc with its source (``community``) and destination (``target``) communities."""
    source_labelled = graph.attach(graph.arcs, membership, "node")
    return graph.attach(source_labelled, membership.toDF("other", "target"), "other")


def _build_community_graph(graph: _Graph, membership: DataFrame) -> _Graph:
    """Aggregate each community into a single node. Moving a node in this graph merges two communities."""
    arcs = (
        _labelled_arcs(graph, membership).groupBy("community", "target").sum("weight")
    )
    return _Graph(
        materialize(arcs.toDF("node", "other", "weight")),
        graph.total_weight,
        graph.max_nodes,
    )


def _move_nodes(
    graph: _Graph, membership: DataFrame, min_gain: float
) -> tuple[DataFrame, bool]:
    """Move nodes until no gain exceeds ``min_gain``. Return the membership and whether any node moved."""
    initial = current = _evaluate_modularity(graph, membership)
    attempt, sample_modulus = 0, 1
    while current.best_gain > min_gain:
        attempt += 1
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(sample_modulus)) == 0
        )
        should_move = (F.col("gain") > min_gain) & (
            is_sampled | (F.col("node") == current.best_node)
        )
        community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
        candidate = _evaluate_modularity(
            graph, current.nodes.select("node", community.alias("community"))
        )
        if candidate.modularity >= current.modularity + current.best_gain / 2:
            current = candidate
        else:
            sample_modulus *= 2
    return current.membership, current is not initial


def _evaluate_modularity(graph: _Graph, membership: DataFrame) -> _ModularityState:
    total = f"{graph.total_weight!r}D"
    node_community_weights = (
        _labelled_arcs(graph, membership)
        .groupBy("node", "community", "target")
        .agg(F.sum("weight").alias("tie"))
    )
    degrees = node_community_weights.groupBy("node").agg(
        F.expr("sum(tie) AS degree"),
        F.expr("sum(if(target = community, tie, 0)) AS own_tie"),
    )
    volumes = node_community_weights.groupBy("community").agg(
        F.sum("tie").alias("own_volume")
    )
    candidate_moves = graph.attach(node_community_weights, degrees, "node")
    candidate_moves = graph.attach(candidate_moves, volumes, "community")
    candidate_moves = graph.attach(
        candidate_moves, volumes.toDF("target", "volume"), "target"
    )

    gain_sql = f"2 * (tie - own_tie - degree / {total} * (volume - own_volume + degree)) / {total}"
    nodes, metrics = materialize_with_metrics(
        candidate_moves.withColumn(
            "gain", F.expr(f"if(target = community, 0D, {gain_sql})")
        )
        .groupBy("node", "community")
        .agg(
            F.max(F.struct("gain", "target")).alias("best"),
            F.expr(
                f"max((own_tie - degree / {total} * own_volume) / {total}) AS modularity"
            ),
        )
        .select("node", "community", "modularity", "best.*"),
        modularity=F.sum("modularity"),
        best_gain=F.max("gain"),
        best_node=F.max_by("node", F.struct("gain", "node")),
    )
    return _ModularityState(nodes, **metrics)
