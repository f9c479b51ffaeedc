"""Intake of the labelled listing feed: validate, quarantine, collapse, type.

One aggregation keyed by ``listing_id`` does both the exact-duplicate collapse
and the relisting rule (latest ``created``, then highest price), so the feed is
shuffled once. A hot listing id cannot arise (ids repeat only a few times), and
the partial aggregate runs map-side.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import CLASSES, label_code, parse_time
from .tables import LISTING_COLUMNS

RULES = (
    ("interest_level", "interest_level is not low, medium or high"),
    ("created", "created is missing or not yyyy-MM-dd HH:mm:ss"),
    ("price", "price is missing, NaN or not above 0"),
)

OUTPUT_COLUMNS = LISTING_COLUMNS + ("interest_level", "interest_level_num")


def _failed_rule(df: DataFrame) -> F.Column:
    level_ok = F.coalesce(F.col("interest_level").isin(*CLASSES), F.lit(False))
    created_ok = parse_time(F.col("created")).isNotNull()
    price_ok = F.coalesce((F.col("price") > 0) & ~F.isnan(F.col("price")), F.lit(False))
    return (F.when(~level_ok, RULES[0][0])
            .when(~created_ok, RULES[1][0])
            .when(~price_ok, RULES[2][0]))


def flag_rows(raw: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first broken rule, or null for a valid row."""
    return raw.withColumn("failed_rule", _failed_rule(raw))


def quarantined(raw: DataFrame) -> DataFrame:
    """Invalid rows with the first rule they break."""
    return flag_rows(raw).filter(F.col("failed_rule").isNotNull())


def clean_listings(raw: DataFrame) -> DataFrame:
    """One valid, typed row per listing_id (see module docstring for the keep rule)."""
    valid = flag_rows(raw).filter(F.col("failed_rule").isNull()).drop("failed_rule")
    valid = valid.withColumn("created", parse_time(F.col("created")))
    others = [c for c in valid.columns if c not in ("listing_id", "created", "price")]
    best = (valid.groupBy("listing_id")
            .agg(F.max(F.struct("created", "price", *others)).alias("r")))
    out = best.select("listing_id", "r.*")
    out = out.withColumn("interest_level_num", label_code(F.col("interest_level")))
    return out.select(*OUTPUT_COLUMNS)


def intake_counts(raw: DataFrame) -> dict:
    """Rows read, quarantined, collapsed (valid rows not written) and written."""
    flagged = flag_rows(raw)
    row = flagged.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("failed_rule").isNotNull()).alias("quarantined"),
        F.count_distinct(F.when(F.col("failed_rule").isNull(), F.col("listing_id"))).alias("written"),
    ).first()
    return {"read": row.read, "quarantined": row.quarantined,
            "collapsed": row.read - row.quarantined - row.written, "written": row.written}


def run_intake(raw: DataFrame, out_dir: str) -> dict:
    """Write ``clean/``, ``quarantine/`` and ``counts.json`` under ``out_dir``.

    Each part is written with overwrite semantics from the same deterministic
    input, so a rerun after a stop produces the same tables.
    """
    clean_listings(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    quarantined(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    counts = intake_counts(raw)
    spark = raw.sparkSession
    spark.createDataFrame([(json.dumps(counts),)], "counts string") \
        .coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "counts"))
    return counts
