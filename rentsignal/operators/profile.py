"""Profiles of listing tables: counts, summaries, correlations and chart data.

Every profile is one or two aggregations over the table. Multi-column
profiles unpivot columns into long rows (a generator, not a join) so a single
grouped aggregation covers all columns at once.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rows import CLASSES
from ..session import cut_lineage
from .ranking import exact_quantiles, null_safe_join, running_sums


def _is_missing(df: DataFrame, name: str) -> F.Column:
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """Exact number of distinct non-null values of each column.

    Every column is read, and its values shuffled, by itself, all within one job: a file's other columns are not
    read for it, and no row is copied.
    """
    columns = df.columns if columns is None else columns
    if not columns:
        return {}
    single = [df.select(F.col(f"`{c}`").alias("v")).where("v is not null").distinct().agg(F.lit(c).alias("name"), F.count(F.lit(1)).alias("n"))
              for c in columns]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionAll, single).collect()}


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, row count, null count (NaN counts as null), any-missing, exact distinct."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(df, c)).alias(f"_null_{c}") for c in df.columns]).first()
    distinct = distinct_counts(df)
    out = [(c, df.schema[c].dataType.simpleString(), int(row["_rows"]), int(row[f"_null_{c}"]),
            int(row[f"_null_{c}"]) > 0, distinct[c]) for c in df.columns]
    return df.sparkSession.createDataFrame(
        out, "column_name string, data_type string, row_count bigint, null_count bigint, "
             "any_missing boolean, distinct_count bigint")


def approx_distinct_by_column(df: DataFrame, log_size: int = 14, exact_below: int = 100) -> DataFrame:
    """Estimate of each column's distinct non-null values from a sketch of 2 ** ``log_size`` counters.

    The standard error is about 0.8%. Arrays are compared whole. Columns whose estimate is small are counted exactly.
    """
    hashed = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))) for c in df.columns]
    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(h, log_size)).alias(f"c{i}") for i, h in enumerate(hashed)]).first()
    estimates = dict(zip(df.columns, row))
    exact = distinct_counts(df, [c for c, n in estimates.items() if (n or 0) <= exact_below])
    out = [(c, float(exact.get(c, n))) for c, n in estimates.items()]
    return df.sparkSession.createDataFrame(out, "column_name string, estimate double")


def _long(df: DataFrame, columns: list[str], keep: list[str], as_string: bool = False) -> DataFrame:
    cast = (lambda c: F.col(c).cast("string")) if as_string else (lambda c: F.col(c).cast("double"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), cast(c).alias("value"))
                                for c in columns]))
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.column_name", "_p.value")


def value_counts(df: DataFrame, columns: list[str], by: str = "interest_level") -> DataFrame:
    long = _long(df, columns, [by], as_string=True)
    return long.groupBy("column_name", "value", by).agg(F.count(F.lit(1)).alias("n")).select(
        "column_name", "value", by, "n")


def numeric_summary(df: DataFrame, columns: list[str], by: str = "interest_level",
                    overall: str = "all") -> DataFrame:
    """n, min, quartiles, max and mean per column, per class and overall."""
    long = _long(df, columns, [by])
    both = long.select("column_name", "value", F.explode(F.array(F.col(by), F.lit(overall))).alias("group"))
    base = both.groupBy("column_name", "group").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))
    q = exact_quantiles(both, ["column_name", "group"], "value", [0.0, 0.25, 0.5, 0.75, 1.0])
    wide = q.groupBy("column_name", "group").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in [(0.0, "min"), (0.25, "q1"), (0.5, "median"), (0.75, "q3"), (1.0, "max")]])
    out = base.join(wide, ["column_name", "group"], "left")
    return out.select("column_name", "group", F.col("n").cast("long"), "min", "q1", "median", "q3",
                      "max", "mean")


def crosstab(df: DataFrame, row: str, col: str, row_levels, col_levels) -> DataFrame:
    """Counts for every (row, col) level pair, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_levels for c in col_levels],
                                 T.StructType([df.schema[row], df.schema[col]]))
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def group_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean, median and count of ``value`` per value of each key column (nulls grouped)."""
    long = _long(df, keys, [value]).select(F.col("column_name").alias("key_name"),
                                           F.col("value").alias("key_value"), F.col(value).alias("_x"))
    base = long.groupBy("key_name", "key_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean_price"))
    med = exact_quantiles(long, ["key_name", "key_value"], "_x", [0.5]).select(
        "key_name", "key_value", F.col("value").alias("median_price"))
    out = null_safe_join(base, med, ["key_name", "key_value"], "left")
    return out.select("key_name", "key_value", F.col("n").cast("long"), "mean_price", "median_price")


def correlations(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Pearson correlation of each column with ``target`` over rows where both are present."""
    aggs = []
    y = F.col(target).cast("double")
    for c in columns:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [F.count(xs).alias(f"n_{c}"), F.covar_samp(xs, ys).alias(f"cov_{c}"),
                 F.stddev_samp(xs).alias(f"sx_{c}"), F.stddev_samp(ys).alias(f"sy_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in columns:
        n, cov, sx, sy = row[f"n_{c}"], row[f"cov_{c}"], row[f"sx_{c}"], row[f"sy_{c}"]
        r = None
        if n >= 2 and sx and sy and not math.isnan(sx) and not math.isnan(sy):
            r = float(cov / (sx * sy))
        out.append((c, int(n), r))
    return df.sparkSession.createDataFrame(out, "column_name string, n bigint, correlation double")


def histogram(df: DataFrame, col: str, by: str, levels, lower: float, upper: float,
              bins: int = 30) -> DataFrame:
    """Equal-width counts per class inside ``[lower, upper]``; the last bin is closed."""
    width = (upper - lower) / bins
    x = F.col(col)
    inside = df.where(x.isNotNull() & (x >= lower) & (x <= upper))
    b0 = F.least(F.floor((x - F.lit(lower)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    b1 = (F.when(x < F.lit(lower) + b0 * F.lit(width), b0 - 1)
          .when((b0 < bins - 1) & (x >= F.lit(lower) + (b0 + 1) * F.lit(width)), b0 + 1)
          .otherwise(b0))
    counts = inside.select(by, b1.alias("bin")).groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(lv, b, lower + b * width, lower + (b + 1) * width)
                                  for lv in levels for b in range(bins)],
                                 f"{by} string, bin int, bin_low double, bin_high double")
    return (grid.join(counts, [by, "bin"], "left")
            .select(by, "bin", "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


MOMENTS = 24


def kernel_density(df: DataFrame, col: str, by: str, lower: float, upper: float,
                   points: int = 512) -> DataFrame:
    """Gaussian kernel density per class on an even grid, Silverman's bandwidth.

    If a class's quartiles are equal the bandwidth follows from the standard deviation, and if all its values are, from
    the value. Values are summed up in cells half a bandwidth wide, as powers of their distance from the cell's middle; a
    Hermite series over these sums gives the density to about 12 digits, so the work on the grid does not grow with the values.
    """
    spark = df.sparkSession
    rows = df.select(by, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("sd"), F.max(F.abs("_x")).alias("top"))
    quart = exact_quantiles(rows, [by], "_x", [0.25, 0.75])
    iqr = quart.groupBy(by).agg((F.max("value") - F.min("value")).alias("iqr"))
    widths = []
    for r in null_safe_join(stats.where("n >= 2"), iqr, [by]).collect():
        spread = next((s for s in (min(r["sd"], r["iqr"] / 1.34), r["sd"], r["top"]) if s > 0), None)
        if spread:
            widths.append((r[by], r["n"], 0.9 * spread * r["n"] ** -0.2))
    kind = df.schema[by].dataType.simpleString()
    known = spark.createDataFrame(widths, f"_by {kind}, n long, h double")
    cell = F.floor(F.col("_x") / F.col("h") * 2)
    off = F.col("_x") / F.col("h") - (F.col("_cell") + 0.5) / 2
    sums = (rows.join(F.broadcast(known), F.col(by).eqNullSafe(F.col("_by"))).withColumn("_cell", cell).withColumn("_off", off)
            .groupBy("_by", "_cell").agg(F.array(*[F.sum(F.pow("_off", F.lit(float(k)))) for k in range(MOMENTS)]).alias("sums")))
    grid, cells, out = np.linspace(lower, upper, points), sums.collect(), []
    for group, n, h in widths:
        total = np.zeros(points)
        for r in cells:
            if r["_by"] == group:
                u = grid / h - (r["_cell"] + 0.5) / 2
                before, term, series = np.zeros(points), np.exp(-0.5 * u * u), np.zeros(points)
                for k, moment in enumerate(r["sums"]):  # term: the k-th Hermite polynomial over k!, times the kernel
                    series += term * moment
                    before, term = term, (u * term - before) / (k + 1)
                total += series
        density = np.maximum(total, 0) / (n * h * math.sqrt(2 * math.pi))
        out += [(group, i, float(x), h, float(d)) for i, (x, d) in enumerate(zip(grid, density))]
    return spark.createDataFrame(out, f"{by} {kind}, point int, x double, bandwidth double, density double")


def geo_grid_counts(df: DataFrame, by: str, cell: float = 0.01) -> DataFrame:
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & (F.col("latitude") != 0) & (F.col("longitude") != 0))
    cells = df.where(ok).select(F.floor(F.col("latitude") / cell).cast("long").alias("lat_cell"),
                                F.floor(F.col("longitude") / cell).cast("long").alias("lon_cell"), by)
    return cells.groupBy("lat_cell", "lon_cell", by).agg(F.count(F.lit(1)).alias("n"))


def approx_quantiles(df: DataFrame, col: str, by: str, probs, accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles per class; rank error at most ``1 / accuracy`` of the class size."""
    q = df.where(F.col(col).isNotNull()).groupBy(by).agg(
        F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    pv = F.array(*[F.lit(float(p)) for p in probs])
    ex = q.select(by, F.posexplode("_q").alias("_i", col))
    return ex.select(by, pv[F.col("_i")].alias("p"), F.col(col).cast("double").alias(col))


def pairwise_auc(df: DataFrame, features: list[str], label: str = "interest_level",
                 classes=CLASSES) -> DataFrame:
    """Hand and Till mean AUC of each feature, each class pair oriented the better way.

    Counts per (feature, value, class) are accumulated in value order with the
    range-sliced running sum, so no task sorts a whole feature.
    """
    long = _long(df, features, [label]).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        *[F.count_if(F.col(label) == c).cast("double").alias(f"n_{c}") for c in classes])
    cum = running_sums(counts, ["column_name"], "value", [f"n_{c}" for c in classes])
    pairs = [(a, b) for i, a in enumerate(classes) for b in classes[i + 1:]]
    aggs = [F.sum(f"n_{c}").alias(f"N_{c}") for c in classes]
    for a, b in pairs:
        below_b = F.col(f"cum_n_{b}") - F.col(f"n_{b}")
        aggs.append(F.sum(F.col(f"n_{a}") * (below_b + 0.5 * F.col(f"n_{b}"))).alias(f"W_{a}_{b}"))
    per = cum.groupBy("column_name").agg(*aggs)
    cols = []
    for a, b in pairs:
        raw = F.try_divide(F.col(f"W_{a}_{b}"), F.col(f"N_{a}") * F.col(f"N_{b}"))
        cols.append(F.greatest(raw, 1 - raw).alias(f"auc_{a}_{b}"))
    out = per.select(F.col("column_name").alias("feature"), *cols)
    mean = sum(F.col(f"auc_{a}_{b}") for a, b in pairs) / len(pairs)
    return out.withColumn("auc", mean)


def feature_roles(df: DataFrame, max_levels: int = 10) -> DataFrame:
    """Role of each column by its exact distinct non-null values.

    ``bin``: exactly two numeric values summing to 1 (booleans count as 0/1);
    ``factor``: at least 3 and fewer than ``max_levels`` values; otherwise ``num``.
    """
    numeric = {c: isinstance(df.schema[c].dataType, (T.NumericType, T.BooleanType)) for c in df.columns}
    df = cut_lineage(df.select(*[F.col(f"`{c}`").cast("double").alias(c) if numeric[c] else F.col(f"`{c}`") for c in df.columns]))
    distinct = distinct_counts(df)
    row = df.agg(F.count(F.lit(1)), *[f(F.col(f"`{c}`")).alias(f"{name}_{c}") for c in df.columns if numeric[c]
                                      for f, name in ((F.min, "lo"), (F.max, "hi"))]).first()
    out = []
    for c in df.columns:
        d = distinct[c]
        if d == 2 and numeric[c] and abs(row[f"lo_{c}"] + row[f"hi_{c}"] - 1.0) < 1e-12:
            role = "bin"
        elif 3 <= d < max_levels:
            role = "factor"
        else:
            role = "num"
        out.append((c, d, role))
    return df.sparkSession.createDataFrame(out, "column_name string, distinct_count bigint, role string")


def drift(labelled: DataFrame, unlabelled: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, how far the second table's values are from the first's.

    Null shares of both tables, the share of the second's values that the first never has, and the largest
    gap between their cumulative shares. Strings are ordered as text, all else as numbers of 6 decimals.
    Values are counted before they are ordered, so a common value is one row.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        kinds = dict(df.dtypes)
        cells = []
        for c in columns:
            text = kinds[c] == "string"
            number = F.round(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 6) if not text else F.lit(None).cast("double")
            cells.append(F.struct(F.lit(c).alias("column_name"), number.alias("number"),
                                  (F.col(c) if text else F.lit(None).cast("string")).alias("text")))
        return (df.select(F.inline(F.array(*cells))).groupBy("column_name", F.struct("number", "text").alias("value"))
                .agg(*[(F.count(F.lit(1)) if side == s else F.lit(0).cast("long")).alias(s) for s in ("old", "new")]))

    counts = (long(labelled, "old").unionByName(long(unlabelled, "new")).groupBy("column_name", "value")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    known = F.col("value.number").isNotNull() | F.col("value.text").isNotNull()
    totals = counts.groupBy(F.col("column_name").alias("_column")).agg(
        *[F.sum(s).alias(f"all_{s}") for s in ("old", "new")], *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in ("old", "new")])
    running = running_sums(counts.where(known), ["column_name"], "value", ["old", "new"])
    gaps = running.join(totals, F.col("column_name") == F.col("_column")).groupBy("column_name").agg(
        F.max(F.abs(F.try_divide("cum_old", "n_old") - F.try_divide("cum_new", "n_new"))).alias("max_gap"),
        F.max(F.when((F.col("n_old") > 0) & (F.col("n_new") > 0), F.lit(1.0))).alias("_both"),
        F.sum(F.when(F.col("old") == 0, F.try_divide("new", "n_new")).otherwise(0.0)).alias("unseen_share"))
    return totals.join(gaps, F.col("column_name") == F.col("_column"), "left").select(
        F.col("_column").alias("column_name"),
        F.try_divide(F.col("all_old") - F.col("n_old"), "all_old").alias("labelled_null_share"),
        F.try_divide(F.col("all_new") - F.col("n_new"), "all_new").alias("unlabelled_null_share"),
        (F.col("unseen_share") * F.col("_both")).alias("unseen_share"), "max_gap")
