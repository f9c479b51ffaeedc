"""From raw documents to training shards.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each result as
Parquet in the shared checkpoint folder and hands the reread table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.llm import decontaminate, mixing, queries, sharding, simhash_dedup
from rentsignal.session import cut_lineage, fresh_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped`` (id)."""
    gone = cut_lineage(dropped.select(F.col("id").alias("_dropped")))
    return docs.join(gone, F.col("doc_id") == F.col("_dropped"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, by a model of the folder's labels."""
    model = queries.toxicity_model(docs, queries.table(spark, folder, "labels"))
    return model.add_score(docs, "text", "_score").where("_score < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(docs, shingle=4, bits=4)
    return without(docs, groups.where("id <> component"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontaminate.benchmark_hits(docs, queries.table(spark, folder, "benchmark"))
    return without(docs, found.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives the documents an order, by mix_slot, in which every stretch holds the sources by their weights.

    The order is a column, as a table's rows come back in another order than they were written in.
    """
    size = queries.utf8_size("text") + 1
    shares = mixing.even_shares(docs, "source", size)
    mixed = mixing.mix_sources(docs, "source", "doc_id", size, shares, queries.MIX_BLOCK_BYTES)
    return (mixed.repartitionByRange("mix_slot", F.xxhash64("doc_id"))
            .sortWithinPartitions("mix_slot", F.xxhash64("doc_id")).select(*docs.columns, "mix_slot"))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard; within a shard, the documents are to be read by mix_slot."""
    return sharding.assign_shards(docs, "doc_id", queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
