"""Sharding by jump consistent hashing.

A row's key walks up the shard numbers in random jumps: from shard b the next stop is
(b + 1) / r for a random number r drawn from the key, and the last stop below the shard
count is the row's shard. More shards only lengthen the walk, so a row either stays or
moves to a new shard, and no table of shard positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import running_total

USUAL_JUMPS = 32


def jump_shard(key: str, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of column ``key``; a null key hashes like any other value.

    The expected number of jumps is about ln(shards) + 1. Rows that are still below the shard
    count after ``USUAL_JUMPS`` of them go on with as many jumps as there are shards, which
    always suffices, as each jump advances by one shard at least.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), step), 33) + 1) / F.lit(float(1 << 31))
        far = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("long")
        moved = F.struct(state["next"].alias("at"), far.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = min(USUAL_JUMPS, shards)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, jump)
    if shards > usual:
        rest = F.aggregate(F.sequence(F.lit(usual + 1), F.lit(usual + shards)), walk, jump)
        return F.when(walk["next"] >= shards, walk["at"]).otherwise(rest["at"]).cast("int")
    return walk["at"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, shard_col: str = "shard",
                  slot_col: str | None = None) -> DataFrame:
    """``df`` with each row's shard and, if ``slot_col`` is given, its place in the shard from 0.

    Rows keep all their columns, and equal keys share a shard. Slots follow a hash of the key
    (rows with equal keys take neighbouring slots in any order). An empty table stays empty.
    """
    placed = df.withColumn(shard_col, jump_shard(key, shards))
    return placed if slot_col is None else running_total(placed, shard_col, [key], F.lit(1).cast("long"), slot_col)
