"""Reproducible, exact-size stratified splits and folds.

Randomness is a hash of the seed and the row key, so a split depends only on
the data, never on partitioning or row order. Ranks within a stratum come
from ``rank_by_uniform``, which spreads each stratum over many sort tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import DEFAULT_SEED, seeded_uniform
from .ranking import exact_quantiles, null_safe_join, rank_by_uniform


def _ranked(df: DataFrame, id_col: str, strata: str, seed: int, salt: str = "") -> DataFrame:
    with_u = df.withColumn("_u", seeded_uniform(seed, F.col(id_col), salt))
    return rank_by_uniform(with_u, [strata], "_u", id_col, rank_col="_rank").drop("_u")


def _train_quota(df: DataFrame, strata: str, p: float) -> DataFrame:
    counts = df.groupBy(strata).agg(F.count(F.lit(1)).alias("_n")).collect()
    rows = [(r[strata], int(math.ceil(p * r["_n"] - 1e-9))) for r in counts]
    schema = df.select(strata).schema.add("_quota", "long")
    return df.sparkSession.createDataFrame(rows, schema)


def stratified_split(df: DataFrame, id_col: str = "listing_id", label: str = "interest_level",
                     p: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``is_train``: exactly ceil(p * n) rows of each stratum of ``label`` train."""
    quota = _train_quota(df, label, p)
    ranked = _ranked(df, id_col, label, seed)
    out = null_safe_join(ranked, F.broadcast(quota), [label], "left")
    return out.withColumn("is_train", F.col("_rank") < F.col("_quota")).drop("_rank", "_quota")


def quantile_strata(df: DataFrame, col: str, probs=(0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Adds ``stratum`` (from 1): right-closed bins between distinct interpolated quantiles."""
    q = exact_quantiles(df.select(F.lit(1).alias("_g"), col), ["_g"], col, list(probs)).collect()
    breaks = sorted({float(r.value) for r in q if r.value is not None})
    x = F.col(col)
    expr = F.lit(None).cast("int")
    if len(breaks) == 1:
        expr = F.when(x.isNotNull(), F.lit(1))
    else:
        expr = F.when(x <= breaks[1], F.lit(1))
        for i in range(2, len(breaks)):
            expr = expr.when(x <= breaks[i], F.lit(i))
        expr = expr.otherwise(F.lit(None))
    return df.withColumn("stratum", expr.cast("int"))


def quantile_split(df: DataFrame, id_col: str, col: str, p: float = 0.8,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    return stratified_split(quantile_strata(df, col), id_col, "stratum", p, seed)


def stratified_folds(df: DataFrame, id_col: str = "listing_id", label: str = "interest_level",
                     k: int = 10, seed: int = DEFAULT_SEED, salt: str = "") -> DataFrame:
    """Adds ``fold`` in 1..k; within each class, fold sizes differ by at most one."""
    ranked = _ranked(df, id_col, label, seed, salt)
    return ranked.withColumn("fold", (F.col("_rank") % k + 1).cast("int")).drop("_rank")
