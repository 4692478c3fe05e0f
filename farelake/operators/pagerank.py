"""Weighted PageRank by power iteration, implemented with joins and aggregations.

Teleportation is routed through a virtual hub node, so an iteration needs no global sum: each node sends
the hub the probability mass it does not pass along its edges, and the hub redistributes it uniformly.
Dropping the hub from the stationary distribution and renormalizing gives PageRank.

Every few iterations, reduced rank extrapolation combines the iterates to minimize the residual, which
cuts the number of iterations by about 75%.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import (
    cached,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from farelake.runtime.session import estimate_num_partitions

_HUB = -(2**63)
_STEPS_PER_ROUND = 8
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS_PER_ROUND), 2))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from directed edges ``src``, ``dst`` with a positive ``weight``.

    A dangling node (no outgoing edges) distributes its score uniformly over all nodes. The scores sum to 1,
    and their L1 error is at most ``tolerance``.
    """
    edges = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"), "weight")
    edges, edge_count = materialize_with_count(edges)
    endpoints = edges.select("src", "weight").union(edges.select("dst", F.lit(0)))
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("src").agg(F.sum("weight").alias("out"))
    )
    if not node_count:
        return nodes.selectExpr("src AS node", "0D AS score")
    transitions = _build_transitions(edges, nodes, node_count, damping)
    # Cache the transitions partitioned by destination to avoid shuffling them in each iteration.
    with cached(
        transitions.repartition(
            estimate_num_partitions(edges.sparkSession, edge_count), "dst"
        )
    ) as partitioned:
        return _iterate_until_converged(partitioned, node_count, damping, tolerance)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the random walk's transitions as ``src``, ``dst`` and ``chance`` (the transition probability)."""
    hub = F.lit(_HUB)
    edge_transitions = join_lookup(
        edges, nodes, ["src"], "inner", max_lookup_rows=node_count
    ).select("src", "dst", (damping * F.col("weight") / F.col("out")).alias("chance"))
    to_hub = nodes.select(
        "src", hub, F.when(F.col("out") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(hub, "src", F.lit(damping / node_count))
    hub_self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        hub, hub, F.lit(1 - damping)
    )
    # Zero-probability self-loops preserve each node's previous iterates without an extra join.
    self_loops = nodes.select("src", "src", F.lit(0.0))
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .union(self_loops)
    )


def _iterate_until_converged(
    transitions: DataFrame, node_count: int, damping: float, tolerance: float
) -> DataFrame:
    last_col = f"mass_{_STEPS_PER_ROUND}"
    deltas = [f"(mass_{step + 1} - mass_{step})" for step in range(_STEPS_PER_ROUND)]
    mass = transitions.filter(F.col("src") == _HUB).selectExpr(
        "dst AS src", "chance AS mass_0"
    )
    min_error, to_release = float("inf"), []
    while True:
        iterates, metrics = materialize_with_metrics(
            _run_power_iterations(transitions, mass, node_count),
            change=F.expr(f"sum(abs({deltas[-1]}))"),
            outside_hub=F.sum(F.when(F.col("src") != _HUB, F.col(last_col))),
            **{
                f"overlap_{i}_{j}": F.expr(f"sum({deltas[i]} * {deltas[j]})")
                for i, j in _STEP_PAIRS
            },
        )
        release(*to_release)
        to_release = [iterates]
        # Each iteration shrinks the error by at least the damping factor; renormalizing can double it.
        error = (
            2
            * metrics["change"]
            * damping
            / (1 - damping)
            / abs(metrics["outside_hub"])
        )
        if error <= tolerance:
            scores = (F.col(last_col) / metrics["outside_hub"]).alias("score")
            return iterates.filter(F.col("src") != _HUB).select(
                F.col("src").alias("node"), scores
            )
        # Power iteration always converges, so fall back to it while extrapolation has not reduced the error enough.
        mass_expr = (
            _build_extrapolation_expr(metrics)
            if error < min_error * damping
            else last_col
        )
        min_error = min(min_error, error)
        mass = iterates.selectExpr("src", f"{mass_expr} AS mass_0")


def _run_power_iterations(
    transitions: DataFrame, mass: DataFrame, node_count: int
) -> DataFrame:
    """Run one round of power iterations from ``mass_0``, adding a probability mass column per iteration."""
    for step in range(_STEPS_PER_ROUND):
        previous_iterates = [
            F.expr(f"max(if(src = dst, mass_{n}, NULL)) AS mass_{n}")
            for n in range(step + 1)
        ]
        mass = (
            join_lookup(
                transitions, mass, ["src"], "inner", max_lookup_rows=node_count + 1
            )
            .groupBy("dst")
            .agg(
                *previous_iterates,
                F.expr(f"sum(mass_{step} * chance) AS mass_{step + 1}"),
            )
            .withColumnRenamed("dst", "src")
        )
    return mass


def _build_extrapolation_expr(metrics: dict[str, float]) -> str:
    """Build the SQL expression for the weighted mean of the iterates that minimizes the residual."""
    gram = np.zeros((_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    for i, j in _STEP_PAIRS:
        gram[i, j] = gram[j, i] = metrics[f"overlap_{i}_{j}"]
    scale = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-13 * np.eye(_STEPS_PER_ROUND), 1 / scale
        )
        / scale
    )
    weights /= weights.sum()
    return " + ".join(
        f"{weight!r}D * mass_{step}"
        for step, weight in enumerate(weights.tolist(), start=1)
    )
