"""All-pairs shortest paths, computed by doubling the maximum hop count in each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import materialize, materialize_with_metrics, release
from farelake.runtime.session import estimate_num_partitions


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return one row per reachable pair, given directed edges ``src``, ``dst`` with a positive integer ``cost``.

    ``cost`` is the minimum total cost, and ``legs`` is the minimum hop count among the paths with that cost.
    """
    edges = materialize(edges)
    source_count, max_cost = edges.agg(
        F.count_distinct("src"), F.zeroifnull(F.max("cost"))
    ).first()
    # Encode cost and hops as one length, cost * radix + hops. Its sums and minima order paths by cost
    # and then by hops, and min over a numeric column uses hash aggregation rather than sort aggregation.
    radix = 2 * source_count + 2
    length_type = (
        "bigint" if (max_cost + 1) * radix * radix < 2**63 else "decimal(38, 0)"
    )
    hops_expr = f"int(length % {radix})"

    candidates = edges.selectExpr(
        "src", "dst", f"CAST(cost AS {length_type}) * {radix} + 1 AS length"
    )
    max_hops, to_release = 1, edges
    while True:
        best_paths, metrics = materialize_with_metrics(
            candidates.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length")),
            paths=F.count("*"),
            longest=F.expr(f"count_if({hops_expr} = {max_hops})"),
        )
        release(to_release)
        if not metrics["longest"]:
            return best_paths.selectExpr(
                "src", "dst", f"length div {radix} AS cost", f"{hops_expr} AS legs"
            )
        # A shortest path with more hops starts with a shortest path of exactly ``max_hops``. The join fans out
        # those prefixes, so size the partitions by the estimated output rows rather than the input rows.
        num_partitions = estimate_num_partitions(
            edges.sparkSession, metrics["longest"] * metrics["paths"] // source_count
        )
        prefixes = best_paths.filter(f"{hops_expr} = {max_hops}").repartition(
            num_partitions, "src"
        )
        joined = join_lookup(
            prefixes.toDF("src", "via", "head"),
            best_paths.toDF("via", "dst", "tail"),
            ["via"],
            "inner",
            max_lookup_rows=metrics["paths"],
        )
        extended_paths = joined.groupBy("src", "dst").agg(F.expr("min(head + tail)"))
        candidates = best_paths.union(extended_paths)
        to_release = best_paths
        max_hops *= 2
