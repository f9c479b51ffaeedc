"""Readers for the listing tables and small helpers for reference tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = (
    "listing_id", "bathrooms", "bedrooms", "building_id", "created", "description",
    "display_address", "features", "latitude", "longitude", "manager_id", "photos",
    "price", "street_address",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stop_word_list(stop_words: DataFrame, list_name: str | None = "general") -> list[str]:
    """The words of a stop-word list, sorted; the list becomes part of the text expressions."""
    rows = stop_words if list_name is None else stop_words.where(F.col("list") == list_name)
    return sorted(r.word for r in rows.where(F.col("word").isNotNull()).select("word").distinct().collect())
