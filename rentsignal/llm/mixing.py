"""Mixing sources to target weights by Pfair scheduling.

Every source gets an integer share of a period of slots. Its i-th block of a period may run
from the slot where its fair progress passes i (release) and must run before the slot where
it passes i + 1 (deadline). Taking the released block with the earliest deadline at every slot
keeps each source within one block of its weight at any point of the sequence. The order of
one period is worked out once; all later periods repeat it, so blocks find their slot by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import running_total


def period_order(shares: DataFrame) -> DataFrame:
    """(source, turn, slot) of one period, for ``shares`` (source, share), shares being integers.

    The period is as long as the sum of the shares, and a source has ``share`` turns in it.
    Sources without a positive share have none. The table holds one row per slot.
    """
    entries = (shares.where("share > 0")
               .agg(F.sort_array(F.collect_list(F.struct(F.col("share").cast("long").alias("share"), "source"))).alias("e"),
                    F.sum("share").cast("long").alias("period"))
               .where("period > 0"))
    # had: turns that each source has had; row: numbers of the sources in the order of slots.
    # A source's next block, the i-th from 0, is released at slot floor(i * period / share)
    # and due by slot ceil((i + 1) * period / share).
    order = F.expr("""
        aggregate(sequence(0L, period - 1),
          struct(transform(e, x -> 0L) as had, cast(array() as array<int>) as row),
          (s, t) -> transform(array(array_min(transform(e, (x, i) ->
              if(s.had[i] < x.share and s.had[i] * period < (t + 1) * x.share,
                 struct(((s.had[i] + 1) * period + x.share - 1) div x.share as due, i as i), null))).i),
            p -> struct(transform(s.had, (h, i) -> if(i = p, h + 1, h)) as had,
                        concat(s.row, array(p)) as row))[0],
          s -> s.row)""")
    slots = entries.select("e", F.posexplode(order).alias("slot", "i"))
    named = slots.select(F.expr("e[i].source").alias("source"), "slot")
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return named.select("source", turn.alias("turn"), "slot")


def even_shares(df: DataFrame, source: str, size, period: int = 1000, power: float = 0.5) -> DataFrame:
    """Target weights that flatten the sources' sizes: shares in proportion to size ** ``power``.

    Shares are integers that add up to about ``period``; every source gets one at least.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    parts = sizes.withColumn("part", F.pow(F.greatest("size", F.lit(1.0)), F.lit(power)))
    total = parts.agg(F.sum("part").alias("all_parts"))
    return parts.crossJoin(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(F.lit(period) * F.col("part") / F.col("all_parts"))).cast("long").alias("share"))


def mix_sources(df: DataFrame, source: str, key: str, size, shares: DataFrame,
                block_size: int, block_col: str = "mix_block", slot_col: str = "mix_slot") -> DataFrame:
    """``df`` with each row's block within its source and the block's slot in the mixture.

    Each source is dealt into blocks of ``block_size`` by running ``size`` in a hashed order of
    ``key``; a row belongs to the block in which it begins. Reading rows by ``slot_col`` keeps each
    source within one block of its share for as long as it has rows; a source that has run out
    leaves its slots out, and the others go on in their proportions. No row is dropped or repeated.
    A null source is a source like any other. Sources without a positive share get a null slot.
    """
    shares = cut_lineage(shares)
    order = period_order(shares).select(F.col("source").alias("_source"), F.col("turn").alias("_turn"),
                                        F.col("slot").alias("_place"))
    rounds = shares.where("share > 0").select(
        F.col("source").alias("_of"), F.col("share").alias("_share"),
        F.sum("share").over(Window.partitionBy()).alias("_period"))
    order = (order.join(rounds, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"))
    dealt = running_total(df, source, [key], size.cast("long"), "_before")
    dealt = dealt.withColumn(block_col, F.floor(F.col("_before") / block_size)).drop("_before")
    widths = rounds.select(F.col("_of"), F.col("_share").alias("_width"))
    placed = (dealt.join(widths, F.col(source).eqNullSafe(F.col("_of")), "left")
              .withColumn("_now", F.col(block_col) % F.col("_width"))
              .join(order, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_now") == F.col("_turn")), "left"))
    slot = F.floor(F.col(block_col) / F.col("_width")) * F.col("_period") + F.col("_place")
    return placed.withColumn(slot_col, slot).drop("_of", "_width", "_now", "_source", "_turn", "_place", "_share", "_period")
