"""Helpers shared by the operators: hash slices, running totals, components, byte chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

CHUNK_BYTES = 1 << 20


def slices_for(df: DataFrame) -> int:
    """How many slices to cut a group into so that all shuffle partitions share it."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(df: DataFrame, group: str, order: list[str], value: Column, name: str,
                  slices: int | None = None) -> DataFrame:
    """Adds the sum of ``value`` over the rows that come before each row in its group.

    Rows are ordered by a hash of ``order`` and then by ``order`` itself, so the order is
    stable and unrelated to the input's. A group is cut into hash slices; windows run
    inside a slice, and a table of slice totals shifts them. No task holds a whole group.
    """
    slices = slices or slices_for(df)
    sliced = df.withColumn("_value", value).withColumn("_hash", F.xxhash64(*order)) \
               .withColumn("_slice", F.pmod(F.shiftright("_hash", 20), F.lit(slices)).cast("int"))
    totals = (sliced.groupBy(F.col(group).alias("_of"), F.col("_slice").alias("_slice_of"))
              .agg(F.sum("_value").alias("_total")))
    before = (Window.partitionBy("_of").orderBy("_slice_of")
              .rowsBetween(Window.unboundedPreceding, -1))
    shifts = totals.select("_of", "_slice_of",
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    inside = (Window.partitionBy(group, "_slice").orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = sliced.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (summed.join(shifts, F.col(group).eqNullSafe(F.col("_of"))
                        & (F.col("_slice") == F.col("_slice_of")))
            .withColumn(name, F.col("_inside") + F.col("_shift"))
            .drop("_value", "_hash", "_slice", "_inside", "_of", "_slice_of", "_total", "_shift"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    ``component`` is the smallest node reachable. Each pass hangs every node's larger
    neighbours on its smallest one, then every node on its smallest neighbour, until no
    edge changes; long chains shrink geometrically. Edges stay in Spark throughout.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")

    def state(pairs: DataFrame):
        return pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    seen = state(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("u", F.least("u", "m").alias("m"))
        large = (both.where("b > a").join(low, F.col("a") == F.col("u"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.where("m < u").select(F.col("u").alias("a"), F.col("m").alias("b")))
                 .distinct())
        down = smallest(large)
        small = (large.join(down, F.col("a") == F.col("u"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .unionByName(down.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        pairs = cut_lineage(small.distinct())
        now = state(pairs)
        if now == seen:
            break
        seen = now
    leaves = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offset of each row in them (null: empty)."""
    if hasattr(column, "combine_chunks"):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = np.int64 if str(column.type).startswith("large") else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=wide)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES):
    """Cuts rows into runs (first, last) of about ``size`` bytes, so temporary arrays stay small."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def whole_groups(batches, keys: int):
    """Cuts batches that are sorted by their first ``keys`` columns into one Arrow table per key."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        if not rows.num_rows:
            continue
        parts = [np.asarray(rows.column(i)) for i in range(keys)]
        new = np.flatnonzero(np.logical_or.reduce([p[1:] != p[:-1] for p in parts])) + 1
        starts = np.r_[0, new]
        for a, b in zip(starts[:-1], starts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest
