import datetime as dt

from pyspark.sql import functions as F

from rentsignal.functions import rows as R


def test_time_of_day_is_right_closed(spark):
    df = spark.createDataFrame([(h,) for h in [0, 6, 7, 12, 13, 18, 19, 23]], "h int")
    got = [r.t for r in df.select(R.time_of_day(F.col("h")).alias("t")).collect()]
    assert got == ["00-06", "00-06", "06-12", "06-12", "12-18", "12-18", "18-23", "18-23"]


def test_weekend(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 6, d, 10),) for d in (24, 25, 26)], "ts timestamp")
    assert [r.w for r in df.select(R.weekend(F.col("ts")).alias("w")).collect()] == [False, True, True]


def test_list_length_and_per_unit(spark):
    df = spark.createDataFrame([([],), (None,), (["a", "a"],)], "a array<string>")
    assert [r.n for r in df.select(R.list_length(F.col("a")).alias("n")).collect()] == [0, 0, 2]
    one = spark.createDataFrame([(2000.0, 0.0)], "p double, u double")
    assert one.select(R.per_unit(F.col("p"), F.col("u")).alias("x")).first().x == 2000.0


def test_parse_time_is_strict(spark):
    df = spark.createDataFrame([("2016-06-01 10:11:12",), ("2016-02-30 10:00:00",), ("junk",), (None,)], "s string")
    got = [r.t for r in df.select(R.parse_time(F.col("s")).alias("t")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]


def test_seeded_uniform_depends_only_on_seed_and_key(spark):
    df = spark.range(200).select(F.col("id").alias("k"))
    a = {r.k: r.u for r in df.select("k", R.seeded_uniform(7, F.col("k")).alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(5).select("k", R.seeded_uniform(7, F.col("k")).alias("u")).collect()}
    assert a == b
    assert all(0 <= v < 1 for v in a.values())
