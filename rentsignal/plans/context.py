"""Shared inputs of the named queries: cleaned tables and fitted vocabularies.

A ``Context`` reads a data folder and memoises what is fitted from the
labelled listings (stop words, amenity words, factor codes), so a query that
needs several of them fits each only once. The cleaned listing tables, the
description table and the fitted word lists are also shared by every query of
a session on the same folder: the tables are persisted (memory, spilling to
disk) the first time they are used, so later queries skip intake, JSON parsing
and text cleaning; a lost executor recomputes its blocks from the plan.
Tables written anew are cleaned anew. ``release_shared`` unpersists them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import features as feat
from ..sources import json_shards, train_feed
from ..sources.tables import read_table, stop_word_list


_SHARED: dict = {}


def _written(spark: SparkSession, data_dir: str) -> tuple[int, ...]:
    """When the folder's listing tables were last changed; -1 for one that is missing."""
    conf, found = spark._jsparkSession.sessionState().newHadoopConf(), []
    for name in ("train_listings", "test_listing_files", "stop_words"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        files = path.getFileSystem(conf)
        found.append(files.getFileStatus(path).getModificationTime() if files.exists(path) else -1)
    return tuple(found)


def _shared(spark: SparkSession, data_dir: str, name: str, build: Callable):
    key = (spark.sparkContext.applicationId, data_dir, name, _written(spark, data_dir))
    if key not in _SHARED:
        value = build()
        if isinstance(value, DataFrame):
            value = value.persist(StorageLevel.MEMORY_AND_DISK)
        _SHARED[key] = value
    return _SHARED[key]


def release_shared(spark: SparkSession, data_dir: str | None = None) -> None:
    """Unpersist and forget the shared tables of this session (of one folder, if given)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _SHARED if k[0] == app and (data_dir is None or k[1] == data_dir)]:
        value = _SHARED.pop(key)
        if isinstance(value, DataFrame):
            value.unpersist()


class Context:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _shared(self, name: str, build: Callable):
        return _shared(self.spark, self.data_dir, name, build)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_listings(self) -> DataFrame:
        return self.table("train_listings")

    @cached_property
    def listings(self) -> DataFrame:
        """Clean labelled listings, one per listing_id."""
        return self._shared("listings", lambda: train_feed.clean_listings(self.raw_listings))

    @cached_property
    def test_listings(self) -> DataFrame:
        """Parsed unlabelled listings, one per listing_id."""
        return self._shared("test_listings",
                            lambda: json_shards.parse_listing_files(self.table("test_listing_files")))

    @cached_property
    def stop_words_table(self) -> DataFrame:
        return self.table("stop_words")

    @cached_property
    def general_stop_words(self) -> list[str]:
        return self._shared("general_stop_words", lambda: stop_word_list(self.stop_words_table, "general"))

    @cached_property
    def amenity_words(self) -> list[str]:
        return self._shared("amenity_words", lambda: feat.fit_amenity_words(self.listings, self.stop_words_table))

    @cached_property
    def codes(self) -> DataFrame:
        return feat.factor_codes(self.listings)

    @cached_property
    def baseline(self) -> DataFrame:
        return feat.baseline_feature_table(self.listings, self.general_stop_words, self.amenity_words)

    @cached_property
    def extended(self) -> DataFrame:
        return feat.extended_feature_table(self.listings, self.codes, self.general_stop_words,
                                           self.amenity_words)

    @cached_property
    def test_extended(self) -> DataFrame:
        return feat.extended_feature_table(self.test_listings, self.codes, self.general_stop_words,
                                           self.amenity_words, labelled=False, unseen=0)

    @cached_property
    def descriptions(self) -> DataFrame:
        return self._shared("descriptions", lambda: feat.description_table(self.listings, self.general_stop_words))
