"""Score trips for multivariate anomalies.

No single value has to be an outlier: twenty miles and a fare of eight are each normal, but not together.
Four small regression models, fitted on plausible trips, each predict one measure from other trip attributes.
A trip's ``*_surprise`` columns hold its standardized residuals: each prediction error divided by the model's RMSE.
"""

from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import clamp
from farelake.functions.trips import duration_seconds
from farelake.operators.joins import join_lookup
from farelake.operators.regression import build_moment_aggregates, fit_from_moments
from farelake.plans.quality.quarantine import is_implausible
from farelake.runtime.scratch import materialize_with_count
from farelake.schemas import PICKUP, ROUTE


class _RegressionSpec(NamedTuple):
    """A regression of ``measure`` on ``features``, fitted separately for each value of ``groups``."""

    measure: str
    features: list[str]
    groups: list[str]


_REGRESSION_SPECS = (
    _RegressionSpec("distance", [], ROUTE),
    _RegressionSpec("duration", ["distance"], ["pickup_hour"]),
    _RegressionSpec("fare", ["distance", "duration"], ["ratecodeid"]),
    _RegressionSpec("tip", ["fare"], ["payment_type"]),
)

# Smaller groups fall back to the global fit.
_MIN_GROUP_TRIPS = 20
# RMSE floor on the log scale: residual spreads below about ten percent are not considered reliable.
_MIN_RESIDUAL_SCALE = 0.1
# Infinite values are clamped to this magnitude so their scores are high but finite.
_MAX_ABS_VALUE = 1e15


def score_trips(trips: DataFrame) -> DataFrame:
    """Return the signed standardized residuals, combined ``anomaly_score`` and ``main_reason`` per ``row_id``.

    A typical trip scores below 2; scores above 6 warrant review.
    """
    trip_features = trips.withColumns(
        {
            "pickup_hour": F.hour(PICKUP),
            "distance": _signed_log(F.col("trip_distance")),
            "duration": _signed_log(duration_seconds() / 60),
            "fare": _signed_log(F.col("total_amount") - F.col("tip_amount")),
            "tip": _signed_log(F.col("tip_amount") / 10),
        }
    )
    # Aggregate the moments for all per-group and global fits in a single pass.
    grouping_sets = [spec.groups for spec in _REGRESSION_SPECS]
    moments, group_count = materialize_with_count(
        trip_features.filter(~is_implausible())
        .groupingSets([*grouping_sets, []], *chain.from_iterable(grouping_sets))
        .agg(
            *build_moment_aggregates([spec.measure for spec in _REGRESSION_SPECS]),
            F.coalesce(
                *[
                    F.when(F.grouping(spec.groups[0]) == 0, spec.measure)
                    for spec in _REGRESSION_SPECS
                ]
            ).alias("fit"),
        )
    )
    for regression_spec in _REGRESSION_SPECS:
        trip_features = _add_standardized_residual(
            trip_features, moments, group_count, regression_spec
        )

    residuals = {
        spec.measure: F.col(f"{spec.measure}_surprise") for spec in _REGRESSION_SPECS
    }
    reasons = [
        F.struct(F.abs(value).alias("size"), F.lit(name).alias("name"))
        for name, value in residuals.items()
    ]
    return trip_features.select(
        "row_id",
        F.sqrt(sum(value * value for value in residuals.values())).alias(
            "anomaly_score"
        ),
        F.greatest(*reasons)["name"].alias("main_reason"),
        *residuals.values(),
    )


def _add_standardized_residual(
    trips: DataFrame, moments: DataFrame, group_count: int, spec: _RegressionSpec
) -> DataFrame:
    measure, features, group_keys = spec
    terms = ["intercept", *features, "rmse"]
    global_fit = fit_from_moments(
        moments.filter("fit IS NULL"), [], features, measure
    ).first() or dict.fromkeys(terms)
    eligible_groups = moments.filter(
        (F.col("fit") == measure) & (F.col("rows") >= _MIN_GROUP_TRIPS)
    )
    group_fits = fit_from_moments(
        eligible_groups, group_keys, features, measure
    ).select(*group_keys, *[F.col(term).alias(f"_{term}") for term in terms])
    fit = {
        term: F.coalesce(f"_{term}", F.lit(global_fit[term] or 0.0)) for term in terms
    }
    prediction = sum((fit[name] * F.col(name) for name in features), fit["intercept"])
    residual = (F.col(measure) - prediction) / F.greatest(
        fit["rmse"], F.lit(_MIN_RESIDUAL_SCALE)
    )
    joined = join_lookup(trips, group_fits, group_keys, max_lookup_rows=group_count)
    return joined.select(*trips.columns, residual.alias(f"{measure}_surprise"))


def _signed_log(value: Column) -> Column:
    """Apply a clamped asinh transform, which is log-like for large values but defined for zero and negatives."""
    return F.asinh(clamp(value, -_MAX_ABS_VALUE, _MAX_ABS_VALUE))
