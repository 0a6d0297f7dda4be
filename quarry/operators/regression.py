"""Linear models on labelled points.

Gradient descent needs only the means of x·x and x·label, which Spark
computes in one aggregate; the rounds then run as a higher-order function
over those two numbers, inside the same query. Elastic net uses Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gradient_descent_weight(points: DataFrame, x: str = "x", label: str = "label", iterations: int = 100,
                            step: float = 1.0, l2: float = 0.01, tol: float = 0.001) -> DataFrame:
    """(weight, rounds): L2-penalized least squares, one feature, no intercept.

    Round t uses eta = step / sqrt(t): w <- w(1 - eta*l2) - eta*(mean(x²)w - mean(xy)).
    From round 2 it stops after the first round whose change is below
    tol * max(|w_new|, 1).
    """
    moments = points.agg(
        F.avg(F.col(x) * F.col(x)).alias("_sxx"), F.avg(F.col(x) * F.col(label)).alias("_sxy")
    )
    sxx, sxy = F.col("_sxx"), F.col("_sxy")

    def round_(acc: Column, t: Column) -> Column:
        eta = F.lit(step) / F.sqrt(t.cast("double"))
        w = acc["w"]
        new = w * (1 - eta * l2) - eta * (sxx * w - sxy)
        done = (t >= 2) & (F.abs(new - w) < F.lit(tol) * F.greatest(F.abs(new), F.lit(1.0)))
        return F.when(acc["done"], acc).otherwise(
            F.struct(new.alias("w"), t.cast("int").alias("rounds"), done.alias("done"))
        )

    start = F.struct(F.lit(0.0).alias("w"), F.lit(0).alias("rounds"), F.lit(False).alias("done"))
    fit = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, round_)
    return moments.select(fit.alias("_fit")).select(
        F.col("_fit.w").alias("weight"), F.col("_fit.rounds").alias("rounds")
    )


@dataclass(frozen=True)
class ScaledLinearModel:
    """A linear model over features and a label that were each scaled to mean 0 and deviation 1."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    rounds: int
    label_mean: float
    label_deviation: float

    def predict(self) -> Column:
        """The prediction for a row with the model's features, in units of the label."""
        scaled = [F.lit(w / d) * (F.col(f) - F.lit(m)) if d else F.lit(0.0)
                  for f, m, d, w in zip(self.features, self.means, self.deviations, self.weights)]
        return F.lit(self.label_mean) + F.lit(self.label_deviation) * sum(scaled, F.lit(0.0))


def fit_scaled_gradient_descent(points: DataFrame, features: list[str], label: str, iterations: int = 100,
                                step: float = 1.0, l2: float = 0.01, tol: float = 0.001) -> ScaledLinearModel | None:
    """L2-penalized least squares over several features by the rounds of :func:`gradient_descent_weight`.

    Features and label are scaled first; one without deviation counts as 0. The
    rounds need only means of products. Spark computes those in one aggregate,
    whose size depends on the number of features alone. Rows must have no nulls;
    without rows there is no model (None).
    """
    columns = [*features, label]
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(columns))]
    found = points.agg(
        F.count(F.lit(1)), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns),
        *(F.covar_pop(columns[i], columns[j]) for i, j in pairs),
    ).first()
    if not found[0]:
        return None
    means, deviations = np.array(found[1:1 + len(columns)]), np.array(found[1 + len(columns):1 + 2 * len(columns)])
    products = np.zeros((len(features), len(columns)))
    for (i, j), covariance in zip(pairs, found[1 + 2 * len(columns):]):
        if deviations[i] and deviations[j]:
            products[i, j] = covariance / (deviations[i] * deviations[j])
            if j < len(features):
                products[j, i] = products[i, j]
    weights, rounds = np.zeros(len(features)), 0
    for rounds in range(1, iterations + 1):
        eta = step / np.sqrt(rounds)
        new = weights * (1 - eta * l2) - eta * (products[:, :-1] @ weights - products[:, -1])
        change, weights = np.linalg.norm(new - weights), new
        if rounds >= 2 and change < tol * max(np.linalg.norm(new), 1.0):
            break
    return ScaledLinearModel(features, means[:-1].tolist(), deviations[:-1].tolist(), weights.tolist(), rounds,
                             float(means[-1]), float(deviations[-1]))


def with_features(points: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(points)


def fit_elastic_net(points: DataFrame, features: list[str], label: str = "label", reg: float = 0.3,
                    mix: float = 0.8, max_iter: int = 100, tol: float = 1e-6) -> LinearRegressionModel:
    """Elastic-net regression with intercept and standardization (Spark ML)."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        regParam=reg,
        elasticNetParam=mix,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )
    return lr.fit(with_features(points, features))


def elastic_net_closed_form(points: DataFrame, x: str = "x", label: str = "label", reg: float = 0.3,
                            mix: float = 0.8) -> DataFrame:
    """(slope, intercept) of the one-feature elastic net, in closed form from one aggregate.

    With population deviations sx, sy, correlation r and lambda = reg / sy:
    slope = sign(r) * max(|r| - lambda*mix, 0) / (1 + lambda*(1 - mix)) * sy / sx.
    """
    m = points.agg(
        F.avg(x).alias("mx"), F.avg(label).alias("my"), F.stddev_pop(x).alias("sx"),
        F.stddev_pop(label).alias("sy"), F.corr(x, label).alias("r"),
    )
    lam = F.lit(reg) / F.col("sy")
    slope = (
        F.signum(F.col("r")) * F.greatest(F.abs(F.col("r")) - lam * mix, F.lit(0.0))
        / (1 + lam * (1 - mix)) * F.col("sy") / F.col("sx")
    )
    return m.select(slope.alias("slope"), "mx", "my").select(
        "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")
    )
