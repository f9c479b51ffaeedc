"""Profiling queries over the labelled listings and their baseline features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import CLASSES
from ..operators import profile as prof
from .context import Context
from .features import CLEAN_LISTINGS_SQL

BAR_CHART_COLUMNS = ["bedrooms", "bathrooms", "created_month", "created_hour", "weekend",
                     "time_ofday", "numPh"]
SUMMARY_COLUMNS = ["price", "bedrooms", "bathrooms", "numPh", "numFeat", "clean_wordcount",
                   "distance_city"]
CORRELATION_COLUMNS = ["bedrooms", "bathrooms", "price", "created_month", "created_hour", "weekend",
                       "clean_wordcount", "numPh", "numFeat", "distance_city"]
AUC_FEATURES = ["price", "bedrooms", "bathrooms", "numPh", "numFeat", "clean_wordcount",
                "distance_city"]
PRICE_LIMITS = (0.0, 20000.0)
PRICE_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(Context(spark, data_dir).raw_listings)


def approx_distinct_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_distinct_by_column(Context(spark, data_dir).raw_listings)


def value_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(Context(spark, data_dir).baseline, BAR_CHART_COLUMNS)


def numeric_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(Context(spark, data_dir).baseline, SUMMARY_COLUMNS)


def weekend_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    base = Context(spark, data_dir).baseline
    return prof.crosstab(base, "interest_level", "weekend", CLASSES, [False, True])


def price_by_room_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.group_stats(Context(spark, data_dir).listings, ["bedrooms", "bathrooms"], "price")


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlations(Context(spark, data_dir).baseline, "interest_level_num", CORRELATION_COLUMNS)


def price_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(Context(spark, data_dir).listings, "price", "interest_level", CLASSES,
                          *PRICE_LIMITS, bins=30)


def price_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Context(spark, data_dir).listings.where(
        (F.col("price") > PRICE_LIMITS[0]) & (F.col("price") <= PRICE_LIMITS[1]))
    return prof.kernel_density(rows, "price", "interest_level", *PRICE_LIMITS, points=512)


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.geo_grid_counts(Context(spark, data_dir).listings, "interest_level")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_quantiles(Context(spark, data_dir).listings, "price", "interest_level",
                                 PRICE_PERCENTILES)


def pairwise_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.pairwise_auc(Context(spark, data_dir).baseline, AUC_FEATURES)


# DuckDB statements stating the results of the queries above, used as tests.

GEO_GRID_COUNTS_SQL = CLEAN_LISTINGS_SQL + """
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.01) AS BIGINT) AS lon_cell,
       interest_level, count(*) AS n
FROM clean
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
GROUP BY 1, 2, 3
"""

PRICE_HISTOGRAM_BY_CLASS_SQL = CLEAN_LISTINGS_SQL + """
, binned AS (
  SELECT interest_level, price,
         least(CAST(floor((price - 0.0) / (20000.0 / 30)) AS INTEGER), 29) AS b0
  FROM clean WHERE price >= 0 AND price <= 20000
), fixed AS (
  SELECT interest_level,
         CASE WHEN price < b0 * (20000.0 / 30) THEN b0 - 1
              WHEN b0 < 29 AND price >= (b0 + 1) * (20000.0 / 30) THEN b0 + 1
              ELSE b0 END AS bin
  FROM binned
), grid AS (
  SELECT c.interest_level, CAST(b.bin AS INTEGER) AS bin
  FROM (VALUES ('low'), ('medium'), ('high')) c(interest_level), range(30) b(bin)
)
SELECT g.interest_level, g.bin, g.bin * (20000.0 / 30) AS bin_low, (g.bin + 1) * (20000.0 / 30) AS bin_high,
       count(f.bin) AS n
FROM grid g LEFT JOIN fixed f ON f.interest_level = g.interest_level AND f.bin = g.bin
GROUP BY 1, 2, 3, 4
"""

PRICE_BY_ROOM_COUNT_SQL = CLEAN_LISTINGS_SQL + """
SELECT 'bedrooms' AS key_name, CAST(bedrooms AS DOUBLE) AS key_value, count(*) AS n,
       avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price
FROM clean GROUP BY 1, 2
UNION ALL
SELECT 'bathrooms', CAST(bathrooms AS DOUBLE), count(*), avg(price), quantile_cont(price, 0.5)
FROM clean GROUP BY 1, 2
"""

WEEKEND_CLASS_CROSSTAB_SQL = CLEAN_LISTINGS_SQL + """
, grid AS (
  SELECT c.interest_level, w.weekend
  FROM (VALUES ('low'), ('medium'), ('high')) c(interest_level), (VALUES (false), (true)) w(weekend)
), flagged AS (
  SELECT interest_level, dayofweek(created) IN (0, 6) AS weekend FROM clean
)
SELECT g.interest_level, g.weekend, count(f.weekend) AS n
FROM grid g LEFT JOIN flagged f ON f.interest_level = g.interest_level AND f.weekend = g.weekend
GROUP BY 1, 2
"""


def feature_roles(spark: SparkSession, data_dir: str, max_levels: int = 10) -> DataFrame:
    ext = Context(spark, data_dir).extended
    return prof.feature_roles(ext.drop("listing_id", "amenities"), max_levels)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the unlabelled listings' features differ from the labelled ones', column by column."""
    ctx = Context(spark, data_dir)
    labelled, unlabelled = ctx.extended, ctx.test_extended
    shared = [c for c in labelled.columns if c in unlabelled.columns and c not in ("listing_id", "amenities")]
    return prof.drift(labelled, unlabelled, shared)
