"""Additive models that scale to any number of airports, carriers and routes.

Low-cardinality features, such as the hour, are fitted jointly by ridge regression. Each
high-cardinality code column is then fitted to the residuals in turn. Its regularized effects are
stored in a table with one row per code, so codes never share a coefficient and unseen codes have
no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.skew import skew_join
from legwork.sources.storage import checkpoint_table

# Newton's method converges once every coefficient update is below TOLERANCE, typically in about
# five iterations. A fit that has not converged after MAX_STEPS raises an error.
TOLERANCE = 1e-9
MAX_STEPS = 100


@dataclass(frozen=True)
class ModelTerms:
    """A model's feature columns. `numbers` and the string `bands` must have low joint cardinality.

    The L2 penalty on each coefficient is equivalent to `prior_rows` rows, so it mainly shrinks
    rare categories.
    """

    numbers: Sequence[str]
    bands: Sequence[str]
    codes: Sequence[str]
    prior_rows: float
    logistic: bool = False


@dataclass
class AdditiveModel:
    """A base score from the low-cardinality features, plus an effects table per code column."""

    base: Column
    logistic: bool = False
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the expected label as `prediction`."""
        scored = df.withColumn("score", self.base)
        for code, effects in self.effects.items():
            scored = _with_effect(scored, effects, code)
        return scored.withColumn("prediction", _inverse_link(self.logistic)).drop(
            "score"
        )


def fit_additive(training_df: DataFrame, terms: ModelTerms) -> AdditiveModel | None:
    """Fit a model to rows with a mean `label` and a `weight`. Return None for empty input."""
    training_df = checkpoint_table(training_df)
    weight, label = F.col("weight"), F.col("label")
    agg_exprs = F.sum(weight).alias("weight"), (
        F.sum(weight * label) / F.sum(weight)
    ).alias("label")
    cells = training_df.groupBy(*terms.numbers, *terms.bands).agg(*agg_exprs).collect()
    if not cells:
        return None
    if terms.logistic and {cell.label for cell in cells} in ({0}, {1}):
        return AdditiveModel(F.lit(cells[0].label))

    model = AdditiveModel(_fit_feature_weights(cells, terms), terms.logistic)
    prediction = _inverse_link(terms.logistic)
    hessian_weight = (
        weight * prediction * (1 - prediction) if terms.logistic else weight
    )
    effect = F.sum(weight * (label - prediction)) / (
        F.sum(hessian_weight) + terms.prior_rows
    )
    scored = training_df.withColumn("score", model.base)
    for code in terms.codes:
        effects = scored.groupBy(code).agg(
            effect.alias("effect"), F.sum(weight).alias("code_rows")
        )
        model.effects[code] = checkpoint_table(effects)
        scored = _with_effect(scored, model.effects[code], code)
    return model


def _fit_feature_weights(cells: Sequence, terms: ModelTerms) -> Column:
    levels = list({(band, cell[band]): None for band in terms.bands for cell in cells})
    design = np.array(
        [
            [
                1,
                *(cell[name] for name in terms.numbers),
                *(cell[band] == v for band, v in levels),
            ]
            for cell in cells
        ],
        float,
    )
    weights, labels = np.array([(cell.weight, cell.label) for cell in cells]).T
    intercept, *coefficients = _fit_ridge(design, labels, weights, terms).tolist()

    score = F.lit(intercept)
    for name, coefficient in zip(terms.numbers, coefficients):
        score += F.col(name) * coefficient
    offsets = dict(zip(levels, coefficients[len(terms.numbers) :]))
    for band in terms.bands:
        band_offsets = {
            str(value): offset
            for (name, value), offset in offsets.items()
            if name == band
        }
        lookup = F.map_from_arrays(
            F.lit(list(band_offsets)), F.lit(list(band_offsets.values()))
        )
        score += F.coalesce(lookup[F.coalesce(band, F.lit(str(None)))], F.lit(0.0))
    return score


def _fit_ridge(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, terms: ModelTerms
) -> np.ndarray:
    penalty = np.diag([0.0] + [terms.prior_rows] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        predictions = design @ coefficients
        hessian_weights = weights
        if terms.logistic:
            predictions = 1 / (1 + np.exp(-predictions))
            hessian_weights = weights * predictions * (1 - predictions)
        gradient = (
            design.T @ (weights * (labels - predictions)) - penalty @ coefficients
        )
        step = np.linalg.solve(design.T * hessian_weights @ design + penalty, gradient)
        coefficients += step
        if np.abs(step).max() < TOLERANCE:
            return coefficients
    raise ArithmeticError(f"The fit did not converge within {MAX_STEPS} steps")


def _inverse_link(logistic: bool) -> Column:
    return 1 / (1 + F.exp(-F.col("score"))) if logistic else F.col("score")


def _with_effect(scored: DataFrame, effects: DataFrame, code: str) -> DataFrame:
    joined = skew_join(scored, effects, [code], "code_rows", "left")
    score = F.col("score") + F.coalesce("effect", F.lit(0.0))
    return joined.withColumn("score", score).drop("effect", "code_rows")
