"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never grows,
and a path of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component`` (minimum node id) for undirected ``src``, ``dst`` edges."""
    current_edges, metrics = materialize_with_metrics(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .distinct(),
        links=F.count("*"),
        moved=F.count("*"),
    )
    while metrics["moved"]:
        previous_edges = current_edges
        current_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(current_edges, metrics["links"]), metrics["links"]),
            links=F.count("*"),
            moved=F.count_if("moved"),
        )
        release(previous_edges)
    members = current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return members.union(current_edges.select("low").distinct().select("low", "low"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup(
        edges.select("high", "low"), min_neighbours, ["low"], max_lookup_rows=edge_count
    ).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_unchanged = F.col("low") == F.col("lowest")
    return (
        join_lookup(
            edges, min_neighbours, ["high"], "inner", max_lookup_rows=edge_count
        )
        .select(
            F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_unchanged).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
