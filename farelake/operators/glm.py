"""A generalized linear model fitted in two scans, regardless of the number of rows or iterations.

The first scan aggregates the rows into weighted cells, one per combination of categories, which MLlib trains
on. The second computes a correction for each value of a high-cardinality key, such as a route.
Predictions are native column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import clamp
from farelake.operators.joins import join_lookup
from farelake.runtime.scratch import (
    cached,
    materialize_with_count,
    materialize_with_metrics,
)

# Prior strength, in rows, for shrinking effects toward zero. This regularizes the effects of rare values.
_CATEGORY_PRIOR_ROWS = 5.0
_CORRECTION_PRIOR_ROWS = 50.0
_LARGEST_CORRECTION = 2.0
_TOLERANCE = 0.02


class Family(Enum):
    """The type of prediction target, mapped to its MLlib distribution family."""

    CHANCE = "binomial"
    AMOUNT = "poisson"


class CategoricalFeature(NamedTuple):
    """An integer feature bucketed modulo ``levels``, with one coefficient per bucket so unseen values are handled."""

    code: Column
    levels: int

    @property
    def level(self) -> Column:
        return F.pmod(self.code, F.lit(self.levels)).cast("int")


@dataclass(frozen=True)
class Model:
    """A GLM specification. ``numbers`` are linear features averaged per cell, so ``bands`` must bin them coarsely."""

    family: Family
    label: Column
    numbers: Sequence[Column]
    bands: Sequence[Column]
    categories: Sequence[CategoricalFeature]
    corrected_by: Sequence[str]

    def learn_and_predict(
        self, train_df: DataFrame, inference_df: DataFrame
    ) -> DataFrame:
        """Fit on ``train_df`` and add ``prediction`` to ``inference_df``. If the label is constant, predict it."""
        cells, metrics = materialize_with_metrics(
            self._cells(train_df),
            rows=F.sum("rows"),
            least=F.min("label"),
            greatest=F.max("label"),
        )
        if metrics["least"] == metrics["greatest"]:
            return inference_df.withColumn("prediction", F.lit(metrics["least"] or 0.0))
        score = self._fit(cells, metrics["rows"])
        corrections, key_count = materialize_with_count(
            self._corrections(train_df, score)
        )
        joined_df = join_lookup(
            inference_df, corrections, self.corrected_by, max_lookup_rows=key_count
        )
        return joined_df.withColumn(
            "prediction", self._mean(score + F.zeroifnull("correction"))
        ).drop("correction")

    def _cells(self, df: DataFrame) -> DataFrame:
        levels = [
            category.level.alias(f"level_{i}")
            for i, category in enumerate(self.categories)
        ]
        one_hot_cols = [
            F.expr(
                f"transform(sequence(0, {category.levels - 1}), level -> double(level = level_{i}))"
            )
            for i, category in enumerate(self.categories)
        ]
        return (
            df.groupBy(*levels, *self.bands)
            .agg(
                F.count("*").alias("rows"),
                F.avg(self.label).alias("label"),
                F.array(*map(F.avg, self.numbers)).alias("numbers"),
            )
            .select(
                "rows", "label", F.concat("numbers", *one_hot_cols).alias("features")
            )
        )

    def _fit(self, cells: DataFrame, row_count: int) -> Column:
        """Fit the model and return its linear predictor as a column expression."""
        estimator = GeneralizedLinearRegression(
            family=self.family.value,
            weightCol="rows",
            regParam=_CATEGORY_PRIOR_ROWS / row_count,
            tol=_TOLERANCE,
        )
        with cached(
            cells.withColumn("features", array_to_vector("features"))
        ) as vectors:
            model = estimator.fit(vectors)
        coefficients = iter(model.coefficients.toArray().tolist())
        score = F.lit(model.intercept)
        for feature in self.numbers:
            score += next(coefficients) * feature
        for category in self.categories:
            effects = ", ".join(
                f"{next(coefficients)!r}D" for _ in range(category.levels)
            )
            score += F.expr(f"array({effects})")[category.level]
        return score

    def _corrections(self, df: DataFrame, score: Column) -> DataFrame:
        """Compute a per-key score correction with one regularized Newton step on that key's labels."""
        expected = F.col("expected")
        variance = (
            expected * (1 - expected) if self.family is Family.CHANCE else expected
        )
        information = F.avg(variance) * (F.count("*") + _CORRECTION_PRIOR_ROWS)
        step = F.zeroifnull(F.try_divide(F.sum(self.label - expected), information))
        correction = clamp(step, -_LARGEST_CORRECTION, _LARGEST_CORRECTION).alias(
            "correction"
        )
        return (
            df.withColumn("expected", self._mean(score))
            .groupBy(*self.corrected_by)
            .agg(correction)
        )

    def _mean(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score)) if self.family is Family.CHANCE else F.exp(score)
