import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentsignal.functions.rows import seeded_uniform
from rentsignal.operators.ranking import dense_codes, exact_quantiles, rank_by_uniform, running_sums
from rentsignal.operators.text import unshared_term_totals


def test_rank_by_uniform_matches_sort(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") % 3).cast("string").alias("g"))
    df = df.withColumn("u", seeded_uniform(5, F.col("id")))
    got = rank_by_uniform(df.repartition(7), ["g"], "u", "id", slices=16).toPandas()
    expect = got.sort_values(["g", "u", "id"]).groupby("g").cumcount()
    assert (got.sort_values(["g", "u", "id"])["rank"].to_numpy() == expect.to_numpy()).all()


def test_dense_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("c", "b"), ("c", "a"), ("c", "c"), ("c", "a"), ("d", "Z"), ("d", "a"),
                                ("c", None)], "k string, v string")
    got = {(r.k, r.v): r.code for r in dense_codes(df, "k", "v", partitions=3).collect()}
    assert got == {("c", "a"): 1, ("c", "b"): 2, ("c", "c"): 3, ("d", "Z"): 1, ("d", "a"): 2}


def test_exact_quantiles_interpolate(spark):
    rows = [("x", float(v)) for v in (1, 2, 4, 10)] + [(None, float(v)) for v in range(50)] + [("y", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got[("x", 0.25)] == 1.75 and got[("x", 0.5)] == 3.0 and got[("x", 0.75)] == 5.5
    assert abs(got[(None, 0.5)] - np.percentile(np.arange(50), 50)) < 1e-12


def test_exact_quantiles_large_group_matches_numpy(spark):
    df = spark.range(20000).select((F.rand(3) * 1000).alias("v"), F.lit("g").alias("g"))
    vals = np.array([r.v for r in df.collect()])
    got = {r.p: r.value for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
    for p, v in got.items():
        assert abs(v - np.percentile(vals, p * 100)) < 1e-9


def test_running_sums_match_pandas(spark):
    pdf = pd.DataFrame({"g": ["a"] * 50 + ["b"] * 30, "o": list(range(50)) + list(range(30)),
                        "x": [float(i % 7) for i in range(80)]})
    got = running_sums(spark.createDataFrame(pdf).repartition(4), ["g"], "o", ["x"], descending=True).toPandas()
    got = got.sort_values(["g", "o"], ascending=[True, False])
    expect = pdf.sort_values(["g", "o"], ascending=[True, False]).groupby("g")["x"].cumsum()
    assert np.allclose(got["cum_x"].to_numpy(), expect.to_numpy())


def test_quantiles_of_mostly_tied_values(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(None, v) for v in values] + [("x", None), ("y", 1.0)], "g string, v double")
    got = {(r.g, r.p): (r.n, r.value) for r in exact_quantiles(df, ["g"], "v", [0.0, 0.01, 0.5, 0.97, 1.0]).collect()}
    for p in (0.0, 0.01, 0.5, 0.97, 1.0):
        assert got[None, p] == (1000, pytest.approx(np.quantile(values, p)))
        assert got["y", p] == (1, 1.0)


def test_term_ranks_of_a_class_come_from_many_tasks(spark):
    totals = spark.range(2000).selectExpr("if(id % 4 = 0, 'low', 'high') as interest_level", "concat('t', id) as term", "id % 50 as total")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = unshared_term_totals(totals).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    for level, n in (("low", 500), ("high", 1500)):
        mine = sorted((r for r in rows if r["interest_level"] == level), key=lambda r: (-r["total"], r["term"]))
        assert [r["rank"] for r in mine] == list(range(1, n + 1))
    assert len({r["task"] for r in rows if r["interest_level"] == "high"}) > 1
