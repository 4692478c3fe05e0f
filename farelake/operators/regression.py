"""Ordinary least squares for many groups at once, in one aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
_COLLINEARITY_THRESHOLD = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit each group and return ``rows``, ``intercept``, a coefficient named after each feature, and ``rmse``.

    All but ``rows`` are null if the fit has no unique finite solution. Groups are reduced to their
    covariances before the shuffle, and the normal equations are solved by column expressions.
    """
    return fit_from_moments(
        df.groupBy(*keys).agg(*build_moment_aggregates([*features, target])),
        keys,
        features,
        target,
    )


def build_moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregates that :func:`fit_from_moments` needs to regress any column on those listed before it."""
    pairs = combinations_with_replacement(columns, 2)
    return [
        F.count("*").alias("rows"),
        *[(F.min(name) < F.max(name)).alias(f"varies_{name}") for name in columns[:-1]],
        *[F.avg(name).alias(f"mean_{name}") for name in columns],
        *[
            F.covar_pop(first, second).alias(f"cov_{first}_{second}")
            for first, second in pairs
        ],
    ]


def fit_from_moments(
    moments: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit like :func:`fit_least_squares`, from groups already aggregated with :func:`build_moment_aggregates`."""
    columns = [*features, target]
    n_features = len(features)
    upper_triangle = list(combinations_with_replacement(range(n_features + 1), 2))
    fit = moments.selectExpr(
        *keys,
        "rows",
        " AND ".join(["true", *(f"varies_{name}" for name in features)])
        + " AS solvable",
        *[f"mean_{name} AS mean_{i}" for i, name in enumerate(columns)],
        *[f"cov_{columns[i]}_{columns[j]} AS c_{i}_{j}" for i, j in upper_triangle],
    )
    fit = fit.withColumns(
        {f"variance_{i}": F.col(f"c_{i}_{i}") for i in range(n_features)}
    )

    # Gaussian elimination on the upper triangle. The target's diagonal entry becomes the residual variance.
    for pivot in range(n_features):
        reduced = {
            f"c_{i}_{j}": F.expr(
                f"c_{i}_{j} - try_divide(c_{pivot}_{i} * c_{pivot}_{j}, c_{pivot}_{pivot})"
            )
            for i, j in upper_triangle
            if i > pivot
        }
        solvable = F.expr(
            f"solvable AND c_{pivot}_{pivot} > {_COLLINEARITY_THRESHOLD!r}D * variance_{pivot}"
        )
        fit = fit.withColumns({**reduced, "solvable": solvable})
    for i in reversed(range(n_features)):
        known_terms = "".join(
            f" - c_{i}_{j} * slope_{j}" for j in range(i + 1, n_features)
        )
        fit = fit.withColumn(
            f"slope_{i}",
            F.expr(f"try_divide(c_{i}_{n_features}{known_terms}, c_{i}_{i})"),
        )

    results = {
        "intercept": f"mean_{n_features}"
        + "".join(f" - slope_{i} * mean_{i}" for i in range(n_features)),
        **{name: f"slope_{i}" for i, name in enumerate(features)},
        "rmse": f"sqrt(greatest(0D, c_{n_features}_{n_features}))",
    }
    has_solution = f"solvable AND abs({results['intercept']}) < double('inf')"
    return fit.select(
        *keys,
        "rows",
        *[
            F.expr(f"if({has_solution}, {expr}, NULL)").alias(name)
            for name, expr in results.items()
        ],
    )
