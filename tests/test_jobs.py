import time
import numpy as np
from pyspark.sql import functions as F
from rentsignal.operators.profile import column_profile, drift, feature_roles, kernel_density
from rentsignal.plans import jobs, trees
from rentsignal.plans.context import Context
from rentsignal.session import fresh_dir


def test_split_tables_hold_every_row_once(spark, sf0001):
    out = fresh_dir(spark, "feature-tables")
    jobs.write_feature_tables(spark, sf0001, out)
    parts = {p: spark.read.parquet(f"{out}/baseline/{p}").drop("amenities") for p in ("all", "train", "holdout")}
    assert parts["train"].unionByName(parts["holdout"]).exceptAll(parts["all"]).count() == 0
    assert parts["train"].count() + parts["holdout"].count() == parts["all"].count()
    assert 0.7 < parts["train"].count() / parts["all"].count() < 0.9
    assert spark.read.parquet(f"{out}/amenity_words").count() == 10
    assert spark.read.parquet(f"{out}/unlabelled").count() > 0


def test_saved_logit_scores_without_fitting(spark, sf0001, monkeypatch):
    out = fresh_dir(spark, "logit")
    jobs.save_logit(spark, sf0001, out)
    test = Context(spark, sf0001).test_listings
    monkeypatch.setattr("rentsignal.operators.logit.fit_logit", None)
    scored = jobs.load_logit(spark, sf0001, out).score(test)
    wrong = scored.where(F.abs(F.col("high") + F.col("low") + F.col("medium") - 1) > 1e-9)
    assert scored.count() == test.count() and wrong.count() == 0


def test_density_equals_the_direct_sum(spark):
    rng = np.random.default_rng(2)
    groups = {"same": [5.0] * 4, "quartiles equal": [3.0] * 30 + [1.0, 9.0], "spread": (rng.lognormal(1, 0.6, 3000) * 100).round().tolist(), "one": [1.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("spread", None)]
    got = kernel_density(spark.createDataFrame(rows, "g string, v double"), "v", "g", 0.0, 1000.0, 101).toPandas()
    assert set(got["g"]) == {"same", "quartiles equal", "spread"}
    for name, found in got.groupby("g"):
        x, n = np.array(groups[name]), len(groups[name])
        low, high = np.quantile(x, [0.25, 0.75])
        sd = x.std(ddof=1)
        h = 0.9 * (min(sd, (high - low) / 1.34) or sd or x[0]) * n ** -0.2
        found = found.sort_values("point")
        direct = np.exp(-0.5 * ((found["x"].to_numpy()[:, None] - x) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
        assert np.allclose(found["bandwidth"], h) and np.allclose(found["density"], direct, rtol=1e-9, atol=1e-13)


def test_profile_counts_values_exactly(spark):
    rows = [(1, 1.0, [1, 2], True), (1, float("nan"), [2, 1], False), (None, None, [1, 2], None), (3, 1.0, None, True)]
    found = {r["column_name"]: r for r in column_profile(spark.createDataFrame(rows, "a int, b double, `c.d` array<int>, e boolean")).collect()}
    assert {c: (r["row_count"], r["null_count"], r["any_missing"]) for c, r in found.items()} == {
        "a": (4, 1, True), "b": (4, 2, True), "c.d": (4, 1, True), "e": (4, 1, True)}
    assert (found["a"]["distinct_count"], found["c.d"]["distinct_count"], found["e"]["distinct_count"]) == (2, 2, 2)


def test_roles_follow_the_number_of_values(spark):
    rows = [(i % 2, i % 2 == 0, i % 3, i % 2 + 1, str(i % 2), i % 10, "x") for i in range(40)] + [(None,) * 7]
    table = spark.createDataFrame(rows, "bit int, flag boolean, three int, pair int, text string, ten int, one string")
    assert {r["column_name"]: (r["distinct_count"], r["role"]) for r in feature_roles(table).collect()} == {
        "bit": (2, "bin"), "flag": (2, "bin"), "three": (3, "factor"), "pair": (2, "num"), "text": (2, "num"), "ten": (10, "num"), "one": (1, "num")}


def test_cart_rules_partition_the_training_rows(spark, sf0001):
    run = trees.CartRun(spark, sf0001)
    rules = trees.cart_leaf_rules(spark, sf0001).collect()
    train = Context(spark, sf0001).extended.join(run.data.where("is_train").select("listing_id"), "listing_id")
    for word in run.ctx.amenity_words:
        train = train.withColumn(word, F.col("amenities")[word])
    met = train.agg(*[F.count_if(F.expr(r["rule"])).alias(str(r["leaf"])) for r in rules]).first()
    assert [met[str(r["leaf"])] for r in rules] == [r["rows"] for r in rules]
    assert sum(r["rows"] for r in rules) == train.count()
    assert all(r["high"] + r["medium"] + r["low"] == r["rows"] > 0 == r[r["predicted"]] - max(r["high"], r["medium"], r["low"]) for r in rules)


def test_drift_measures(spark):
    old = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (None, "b"), (4.0, "b")], "x double, t string")
    new = spark.createDataFrame([(1.0, "c"), (9.0, "a")], "x double, t string")
    got = {r["column_name"]: tuple(r)[1:] for r in drift(old, new, ["x", "t"]).collect()}
    assert got == {"x": (0.25, 0.0, 0.5, 0.5), "t": (0.0, 0.0, 0.5, 0.5)}
    same = {r["column_name"]: tuple(r)[1:] for r in drift(old, old, ["x", "t"]).collect()}
    assert same == {"x": (0.25, 0.25, 0.0, 0.0), "t": (0.0, 0.0, 0.0, 0.0)}
