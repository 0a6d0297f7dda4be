"""Logistic regression whose probability is an ordinary column expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.regression import with_features


@dataclass(frozen=True)
class YesNoModel:
    """Weights of a logistic regression, and how many rows of each outcome it was fitted on."""

    features: list[str]
    weights: list[float]
    intercept: float
    n_rows: int
    n_true: int

    @property
    def share(self) -> float:
        """The part of the rows with a true outcome, by Laplace's rule: never 0 or 1, and a half without rows."""
        return (self.n_true + 1) / (self.n_rows + 2)

    def probability(self) -> Column:
        """How likely a row with the model's features has a true outcome.

        It stays as far from 0 and 1 as Laplace's rule would for an outcome that
        no row, or every row, of the training data has.
        """
        least = 1 / (self.n_rows + 2)
        total = sum((F.lit(w) * F.col(f) for f, w in zip(self.features, self.weights)), F.lit(self.intercept))
        return F.greatest(F.lit(least), F.least(F.lit(1 - least), 1 / (1 + F.exp(-total))))


def fit_yes_no(points: DataFrame, features: list[str], outcome: str, penalty: float = 0.001) -> YesNoModel:
    """Fits on all rows of ``points``; neither the features nor the boolean ``outcome`` may be null.

    With one kind of outcome only, or none, there is nothing to tell apart: every
    row gets the share of true outcomes.
    """
    n_rows, n_true = points.agg(F.count(F.lit(1)), F.count_if(outcome)).first()
    if 0 < n_true < n_rows:
        labelled = with_features(points.withColumn("label", F.col(outcome).cast("double")), features)
        fitted = LogisticRegression(regParam=penalty, maxIter=200, tol=1e-9).fit(labelled)
        return YesNoModel(features, fitted.coefficients.toArray().tolist(), fitted.intercept, n_rows, n_true)
    odds = (n_true + 1) / (n_rows - n_true + 1)
    return YesNoModel(features, [0.0] * len(features), math.log(odds), n_rows, n_true)
