"""Linear models fitted by MLlib and applied as plain column expressions.

Features and labels are named, non-null columns. Features are not standardised: a feature with
near-zero variance in training would be scaled up and could get a spuriously large weight, causing
large prediction errors on data where it does vary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, floor, greatest, lit

from macroloom.functions.measures import round_half_up
from macroloom.storage.workspace import checkpoint_frame

# Enough regularisation to keep small or collinear fits well defined, with negligible bias otherwise.
_L2_PENALTY = 1e-4
# Round weights to this precision so they do not depend on task completion order.
_WEIGHT_DECIMALS = 7
FEATURE_DECIMALS = 2
SCORE_STEPS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, model: Model, feature_cols: Sequence[str]) -> Self:
        """Create a model from the intercept and coefficients of a fitted MLlib model."""
        terms = np.round(
            [model.intercept, *model.coefficients], _WEIGHT_DECIMALS
        ).tolist()
        return cls(terms[0], dict(zip(feature_cols, terms[1:])))

    def value(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, the sigmoid of the linear predictor."""
        return 1 / (1 + exp(-self.value()))

    def terms(self) -> dict[str, float]:
        """Return the intercept and weights by name, for reporting."""
        return {"intercept": self.intercept} | self.weights


def fit_median_regression(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    noise_floor: float,
    passes: int = 3,
) -> LinearModel:
    """Fit an approximate least absolute deviations model. Empty input gives an all-zero model.

    Squared loss would let outliers such as hyperinflation or typos dominate the fit. This uses
    iteratively reweighted least squares: each pass weights a row by the inverse of its previous
    absolute residual, or of ``noise_floor`` if that is greater. The input is scanned several
    times, so callers should checkpoint it first.
    """
    model = LinearModel()
    if df.isEmpty():
        return model
    estimator = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=_L2_PENALTY * noise_floor,
        standardization=False,
    )
    for _ in range(passes):
        weight = noise_floor / greatest(
            F.abs(col(label_col) - model.value()), lit(noise_floor)
        )
        model = LinearModel.of(
            estimator.fit(_build_training_data(df, feature_cols, label_col, weight)),
            feature_cols,
        )
    return model


def fit_logistic_regression(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    decimals: int = FEATURE_DECIMALS,
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is absent.

    Every feature must be positively associated with the label. Weights are constrained to be
    non-negative, since a small number of positive examples could flip their sign by chance.

    Rows are first aggregated into counts by label and features, rounded to ``decimals``. For
    bounded features, this makes the cost of the solver's many iterations independent of row count.
    """
    rounded_features = [
        round_half_up(col(name), decimals).alias(name) for name in feature_cols
    ]
    bin_counts = checkpoint_frame(df.groupBy(*rounded_features, label_col).count())
    class_counts = dict(bin_counts.groupBy(label_col).sum("count").collect())
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(feature_cols), [0.0] * len(feature_cols)
        ),
    )
    return LinearModel.of(
        estimator.fit(
            _build_training_data(bin_counts, feature_cols, label_col, col("count"))
        ),
        feature_cols,
    )


def compute_auc_metrics(
    predictions: DataFrame, score_col: str, label_col: str, num_bins: int = SCORE_STEPS
) -> dict:
    """Return the row count, positive count and area under the ROC curve (``auc``).

    Scores must be between 0 and 1. They are grouped into bins of width ``1 / num_bins``, and
    scores in the same bin count as ties.
    """
    histogram = predictions.groupBy(floor(col(score_col) * num_bins)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"test_rows": positives + negatives, label_col: positives, "auc": auc}


def _build_training_data(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, weight: Column
) -> DataFrame:
    return df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
        weight.alias("weight"),
    )
