"""K-means clustering that runs to convergence and produces no empty clusters."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import NotConvergedError
from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import materialize
from farelake.runtime.session import create_local_dataframe

_MAX_STEPS = 1000
_MAX_SEEDS = 50


def cluster_points(
    points: DataFrame, id_column: str, n_clusters: int, restarts: int = 3
) -> DataFrame:
    """Cluster rows by their ``point`` column, an array of doubles.

    Adds ``cluster_id`` (the minimum id in the cluster) and ``centre_distance``. Returns fewer than ``n_clusters``
    clusters only if there are fewer distinct points. Uses the lowest-cost model across restarts.
    """
    points = materialize(points)
    n_clusters = points.select("point").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        assignments = points.withColumns(
            {"prediction": F.lit(0), "centre_distance": F.lit(0.0)}
        )
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        model = _fit_best_model(vectors, n_clusters, restarts)
        assignments = _with_centre_distance(
            model.transform(vectors).drop("features"), model
        )
    cluster_ids = assignments.groupBy("prediction").agg(
        F.min(id_column).alias("cluster_id")
    )
    return join_lookup(
        assignments, cluster_ids, ["prediction"], max_lookup_rows=n_clusters
    ).drop("prediction")


def _with_centre_distance(assignments: DataFrame, model: KMeansModel) -> DataFrame:
    centre_rows = (
        {"prediction": i, "centre": centre}
        for i, centre in enumerate(model.clusterCenters())
    )
    centres = create_local_dataframe(
        assignments.sparkSession, centre_rows, "prediction int, centre array<double>"
    )
    squared_diffs = F.zip_with("point", "centre", lambda a, b: (a - b) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        join_lookup(assignments, centres, ["prediction"])
        .withColumn("centre_distance", distance)
        .drop("centre")
    )


def _fit_best_model(vectors: DataFrame, n_clusters: int, restarts: int) -> KMeansModel:
    models = []
    for seed in range(_MAX_SEEDS):
        model = KMeans(k=n_clusters, seed=seed, tol=0.0, maxIter=_MAX_STEPS).fit(
            vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            models.append(model)
        if len(models) == restarts:
            break
    if not models:
        raise NotConvergedError(
            f"no start out of {_MAX_SEEDS} gave {n_clusters} clusters"
        )
    return min(models, key=lambda model: model.summary.trainingCost)
