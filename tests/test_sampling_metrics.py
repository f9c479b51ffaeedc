import math

from pyspark.sql import functions as F

from rentsignal.operators import metrics as M
from rentsignal.operators.sampling import quantile_split, stratified_folds, stratified_split


def _labelled(spark, n=997):
    return spark.range(n).select(F.col("id").alias("listing_id"),
                                 F.when(F.col("id") % 10 < 7, "low").when(F.col("id") % 10 < 9, "medium")
                                 .otherwise("high").alias("interest_level"))


def test_stratified_split_exact_sizes_and_partition_invariance(spark):
    df = _labelled(spark)
    a = stratified_split(df)
    counts = {(r.interest_level, r.is_train): r.n for r in
              a.groupBy("interest_level", "is_train").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.interest_level: r.n for r in df.groupBy("interest_level").count().withColumnRenamed("count", "n").collect()}
    for c, n in totals.items():
        assert counts[(c, True)] == math.ceil(0.8 * n)
    b = stratified_split(df.repartition(9).orderBy(F.rand(1)))
    assert set(map(tuple, a.select("listing_id", "is_train").collect())) == \
        set(map(tuple, b.select("listing_id", "is_train").collect()))


def test_folds_balanced(spark):
    f = stratified_folds(_labelled(spark))
    sizes = f.groupBy("interest_level", "fold").count().collect()
    by = {}
    for r in sizes:
        by.setdefault(r.interest_level, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 10 for v in by.values())


def test_quantile_split_merges_low_codes(spark):
    df = _labelled(spark).withColumn(
        "num", F.when(F.col("interest_level") == "low", 1).when(F.col("interest_level") == "medium", 2).otherwise(3))
    out = quantile_split(df, "listing_id", "num")
    strata = {r.num: r.stratum for r in out.select("num", "stratum").distinct().collect()}
    assert strata[1] == strata[2] != strata[3]


GOLDEN = [
    ([[4194, 1476, 502], [1465, 502, 185], [549, 199, 64]], (0.521, 0.5107, 0.5313, 0.6795, -0.0031, 0.4482)),
    ([[6355, 1959, 629], [1935, 633, 251], [641, 277, 123]], (0.5554, 0.5468, 0.564, 0.6976, 0.0272, 0.6727)),
    ([[6527, 1736, 433], [304, 447, 216], [25, 62, 118]], (0.7187, 0.7097, 0.7275, 0.6948, 0.2268, None)),
]


def test_confusion_statistics_reproduce_published_reports():
    for m, (acc, lo, hi, nir, kappa, mcn) in GOLDEN:
        stats = {(a, b): v for a, b, v in M.confusion_statistics(m, ["low", "medium", "high"])}
        assert round(stats[("accuracy", None)], 4) == acc
        assert round(stats[("ci_low", None)], 4) == lo and round(stats[("ci_high", None)], 4) == hi
        assert round(stats[("nir", None)], 4) == nir
        assert round(stats[("kappa", None)], 4) == kappa
        if mcn is not None:
            assert round(stats[("mcnemar_p", None)], 4) == mcn
    stats = {(a, b): v for a, b, v in M.confusion_statistics(GOLDEN[2][0], ["low", "medium", "high"])}
    assert abs(stats[("nir_p", None)] - 1.074e-07) < 1e-9


def test_log_loss_clips(spark):
    df = spark.createDataFrame([("low", 0.0, 0.5, 0.5)], "y string, low double, medium double, high double")
    assert abs(M.log_loss(df, "y", ["low", "medium", "high"]) - 34.538776394910684) < 1e-6


def test_roc_auc_matches_pair_count(spark):
    rows = [(float(s), bool(p)) for s, p in [(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 0), (0.4, 1), (0.1, 0)]]
    df = spark.createDataFrame(rows, "score double, pos boolean")
    curve = M.roc_curve(df, "score", F.col("pos"))
    auc = curve.first().auc
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(auc - brute) < 1e-12
