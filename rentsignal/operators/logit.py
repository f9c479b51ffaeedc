"""Multinomial logit on Spark ML, with the summaries the project reports.

Fitting uses ``pyspark.ml.classification.LogisticRegression`` without a
penalty. Standard errors come from the observed information matrix, whose
entries are plain column sums (one aggregation over the rows); only that
small matrix is inverted on the driver. Cross-validation fits the same model on all
folds at once (see ``newton_logit``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import label_code
from . import newton_logit as NL


def dummies(col: str, levels, drop_first: bool = True) -> list[F.Column]:
    """0/1 indicator columns ``<col>_<level>``; the first level is the reference when dropped."""
    keep = list(levels)[1:] if drop_first else list(levels)
    return [F.when(F.col(col) == lv, 1.0).otherwise(0.0).alias(f"{col}_{lv}") for lv in keep]


def with_label(df: DataFrame, label: str, classes) -> DataFrame:
    return df.withColumn("label", (label_code(F.col(label), classes) - 1).cast("double"))


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    filled = df.fillna(0.0, subset=features)
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(filled)


def fit_logit(train: DataFrame, intercept: bool = True, max_iter: int = 300,
              tol: float = 1e-10) -> LogisticRegressionModel:
    lr = LogisticRegression(family="multinomial", regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=intercept, maxIter=max_iter, tol=tol,
                            featuresCol="features", labelCol="label")
    return lr.fit(train)


def probabilities(model, df: DataFrame, classes, keep: list[str]) -> DataFrame:
    """One probability column per class, named after it, on the input rows."""
    scored = model.transform(df).withColumn("_p", vector_to_array(F.col("probability")))
    return scored.select(*keep, *[F.col("_p")[i].alias(c) for i, c in enumerate(classes)])


def relative_coefficients(model: LogisticRegressionModel, reference: int = 0) -> np.ndarray:
    """(K, p + 1) matrix of [intercept, coefficients] minus the reference class's row."""
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray().reshape(-1, 1)
    full = np.hstack([icpt, coef])
    return full - full[reference]


def information_matrix(scored: DataFrame, features: list[str], classes, reference: int = 0) -> np.ndarray:
    """Observed information of the multinomial logit at the fitted probabilities.

    Entry ((a, j), (b, k)) = sum over rows of x_j x_k (p_a [a = b] - p_a p_b),
    with x_0 = 1, for non-reference classes a, b.
    """
    others = [c for i, c in enumerate(classes) if i != reference]
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    q = len(xs)
    aggs, keys = [], []
    for ai, a in enumerate(others):
        for bi, b in enumerate(others):
            w = (F.col(a) if a == b else F.lit(0.0)) - F.col(a) * F.col(b)
            for j in range(q):
                for k in range(q):
                    if (ai, j) <= (bi, k):
                        aggs.append(F.sum(xs[j] * xs[k] * w).alias(f"i_{ai}_{j}_{bi}_{k}"))
                        keys.append((ai, j, bi, k))
    row = scored.agg(*aggs).first()
    size = len(others) * q
    info = np.zeros((size, size))
    for (ai, j, bi, k) in keys:
        v = row[f"i_{ai}_{j}_{bi}_{k}"]
        info[ai * q + j, bi * q + k] = v
        info[bi * q + k, ai * q + j] = v
    return info


def log_likelihood(scored: DataFrame, actual: str, classes) -> float:
    chain = None
    for c in classes:
        chain = (F.when(F.col(actual) == c, F.col(c)) if chain is None
                 else chain.when(F.col(actual) == c, F.col(c)))
    return float(scored.agg(F.sum(F.log(chain))).first()[0])


@dataclass
class Folded:
    """Rows in blocks of a matrix with their classes and folds, and the features in its columns, which follow an intercept."""
    blocks: DataFrame
    features: list[str]


def pack_folds(frame: DataFrame, features: list[str]) -> Folded:
    """The rows of ``frame`` (``label``, ``fold`` and the features), to be judged on any of these features; missing values count as 0."""
    values = F.array(*[F.coalesce(F.nanvl(F.col(f"`{f}`").cast("double"), F.lit(0.0)), F.lit(0.0)) for f in features])
    return Folded(NL.pack_matrix(frame.select(values.alias("x"), "label", "fold"), "x", "label", "fold"), features)


def folded_accuracy(rows: Folded, features: list[str], classes, intercept: bool = True, folds: int = 10) -> list[tuple[int, int, float]]:
    """(fold, rows, accuracy) per fold: fit on the other folds, predict the most probable class."""
    places = {f: i for i, f in enumerate(rows.features, 1)}
    columns = np.array([*([0] if intercept else []), *[places[f] for f in features]])
    return [(f, n, right / n if n else None) for f, n, right in NL.judge_folds(rows.blocks, columns, len(classes), folds)]


def cross_validated_accuracy(frame: DataFrame, features: list[str], classes, intercept: bool = True,
                             folds: int = 10) -> list[tuple[int, int, float]]:
    """``folded_accuracy`` of a table with ``label``, ``fold`` and the feature columns."""
    return folded_accuracy(pack_folds(frame, features), features, classes, intercept, folds)
