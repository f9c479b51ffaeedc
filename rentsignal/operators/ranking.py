"""Ranks, running sums and exact quantiles that scale past one task per group.

A window partitioned by a label with three values runs in three tasks; at
scale each would sort a third of the data. The helpers here split every group
into many ordered slices, count the slices, turn the totals into offsets with a window
over the slices and finish with a window inside each slice, so the sort work
spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

def _offsets(totals: DataFrame, key_cols: list[str], slice_col: str, names: dict[str, str]) -> DataFrame:
    """For each key's slices, the sums of ``names`` over the slices before, under their new names."""
    before = Window.partitionBy(*key_cols).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*key_cols, slice_col, *[F.coalesce(F.sum(old).over(before), F.lit(0)).alias(new)
                                                 for old, new in names.items()])


def rank_by_uniform(df: DataFrame, group_cols: list[str], u_col: str, tie_col: str,
                    slices: int = 1024, rank_col: str = "rank") -> DataFrame:
    """0-based rank within ``group_cols`` ordered by ``(u_col, tie_col)``.

    ``u_col`` must be uniform on [0, 1) (a seeded hash), so equal-width slices
    of it hold about equally many rows.
    """
    sl = F.least(F.floor(F.col(u_col) * slices), F.lit(slices - 1)).cast("int")
    tagged = df.withColumn("_slice", sl)
    counts = tagged.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, group_cols, "_slice", {"_n": "_offset"})
    w = Window.partitionBy(*group_cols, "_slice").orderBy(u_col, tie_col)
    ranked = (null_safe_join(tagged, offsets, [*group_cols, "_slice"], "left")
              .withColumn(rank_col, F.row_number().over(w) - 1 + F.coalesce(F.col("_offset"), F.lit(0))))
    return ranked.drop("_slice", "_offset")


def _default_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_codes(values: DataFrame, key_col: str, value_col: str, partitions: int | None = None,
                code_col: str = "code", distinct_input: bool = False) -> DataFrame:
    """1-based code of each distinct ``value_col`` within ``key_col``, in sorted order.

    Distinct values are range-partitioned, checkpointed (so the partition layout
    survives a recomputation), counted per partition, and offset. With
    ``distinct_input`` the rows are already one per value and keep their columns.
    """
    spark = values.sparkSession
    partitions = partitions or _default_partitions(spark)
    if distinct_input:
        distinct = values.where(F.col(value_col).isNotNull())
    else:
        distinct = values.select(key_col, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranged = cut_lineage(distinct.repartitionByRange(partitions, key_col, value_col)
                         .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy(key_col, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, [key_col], "_pid", {"_n": "_offset"})
    w = Window.partitionBy(key_col, "_pid").orderBy(value_col)
    coded = (ranged.join(offsets, [key_col, "_pid"])
             .withColumn(code_col, (F.row_number().over(w) + F.col("_offset")).cast("int")))
    return coded.drop("_pid", "_offset")


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within groups, by ``order_col``.

    ``order_col`` should be unique within a group (aggregate ties first).
    """
    spark = df.sparkSession
    partitions = partitions or _default_partitions(spark)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = cut_lineage(df.repartitionByRange(partitions, *[F.col(c) for c in group_cols], order)
                         .withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy(*group_cols, "_pid").agg(*[F.sum(c).alias(c) for c in sum_cols])
    offsets = _offsets(totals, group_cols, "_pid", {c: f"_o_{c}" for c in sum_cols})
    w = (Window.partitionBy(*group_cols, "_pid").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = null_safe_join(ranged, offsets, [*group_cols, "_pid"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(w) + F.col(f"_o_{c}"))
    return out.drop("_pid", *[f"_o_{c}" for c in sum_cols])


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps one copy of each key."""
    if not cols:
        raise ValueError("null_safe_join needs at least one key column")
    r = right.select(*[F.col(c).alias(f"_rk_{c}") for c in cols],
                     *[right[f"`{c}`"] for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_rk_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_rk_{c}" for c in cols])


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on every column name that both tables have; null matches null."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the tables have no column in common")
    return null_safe_join(left, right, shared, how)


def row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Adds each row's number from 1, in the order of the partitions; rows stay where they are."""
    placed = cut_lineage(df.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    totals = placed.groupBy(F.lit(1).alias("_all"), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = _offsets(totals, ["_all"], "_part", {"_n": "_before"}).drop("_all")
    return (placed.join(F.broadcast(before), part == F.col("_part"))  # one short row a partition
            .withColumn(name, F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1).drop("_at", "_part", "_before"))


def exact_quantiles(long: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles at position ``p * (n - 1)``, exactly, per group.

    Equal values are counted first and running counts say which value each position
    falls on, so a common value is one row however many rows have it. Returns
    ``(*group_cols, p, n, value)``; null and NaN values do not count.
    """
    vals = long.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = running_sums(counts, group_cols, "_v", ["_c"])
    sizes = running.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    places = null_safe_join(running, sizes, group_cols).withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    at = F.col("p") * (F.col("n") - 1)
    last, first = F.col("cum__c") - 1, F.col("cum__c") - F.col("_c")
    hit = places.select(*group_cols, "p", "n", at.alias("_at"),
                        F.when(F.floor(at).between(first, last), F.col("_v")).alias("_low"),
                        F.when(F.ceil(at).between(first, last), F.col("_v")).alias("_high"))
    found = hit.groupBy(*group_cols, "p", "n", "_at").agg(F.max("_low").alias("_low"), F.max("_high").alias("_high"))
    return found.select(*group_cols, "p", "n",
                        (F.col("_low") + (F.col("_at") - F.floor("_at")) * (F.col("_high") - F.col("_low"))).alias("value"))
