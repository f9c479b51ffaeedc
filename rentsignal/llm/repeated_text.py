"""Removing long passages that occur more than once, with a logarithmic family of suffix arrays.

Every ``length``-byte string of a text holds anchors: suffixes whose first ``ANCHOR`` bytes have the
smallest hash around them. Equal strings have equal anchors at equal places, so only anchored suffixes
are indexed. A batch of documents gives one suffix array, a table of its anchored suffixes sorted by the
hash of their beginning. Arrays of equal size are merged into one of twice the size, so a new batch meets
few levels and every suffix is rewritten a logarithmic number of times.

A scan over all levels in key order finds suffixes that begin alike. The strings around an anchor that has
the same surroundings elsewhere are all repeated. Where surroundings differ, as at the ends of a shared
passage, one text of each kind is compared string by string.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import text_bytes
from .decontaminate import mixed, powers

ANCHOR = 160
BATCHES = 3
STRINGS_PER_TASK = 2_000_000
WIDTH_BITS = 20  # runs of strings are packed as start and width
_BASE, _OTHER = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
CELLS = "key long, whole long, id long, start long, width int"


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Within it, Spark deletes the shuffle files of each write when the write ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, also if it has no rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Hasher:
    """Hashes of all strings of one length in some bytes, from running sums."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 1 << 64), powers(base, 1), powers(base, 1)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(raw):
            self.up, self.down = powers(self.base, 2 * len(raw) + 1), powers(self.inverse, 2 * len(raw) + 1)
        out = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.up[:len(raw)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((sums[stop] - sums[start]) * self.down[start])


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    return np.minimum(after, np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + count])


def anchored(raw: np.ndarray, length: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Anchors of a text's ``length``-byte strings: key, hash of the surroundings, first string and their number.

    Strings that follow each other and share their anchor are one entry.
    """
    anchor = min(ANCHOR, length)
    sums = hasher.sums(raw)
    at = np.arange(len(raw) - anchor + 1)
    grams = hasher.spans(sums, at, at + anchor)
    low = np.uint64((1 << 32) - 1)
    place = (first_smallest(grams & ~low | at.astype(np.uint64), length - anchor + 1) & low).astype(np.int64)
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    stop = np.r_[start[1:], len(place)]
    whole = hasher.spans(sums, start, stop - 1 + length) ^ (place[start] - start).astype(np.uint64) * np.uint64(_OTHER)
    return grams[place[start]].view(np.int64), whole.view(np.int64), start, (stop - start).astype(np.int32)


def _cells(length: int):
    def cells(batches):
        hasher = Hasher(_BASE)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            found, rows = [], []
            for row in np.flatnonzero(np.diff(offsets) >= length):
                found.append(anchored(raw[offsets[row]:offsets[row + 1]], length, hasher))
                rows.append(np.full(len(found[-1][0]), row))
            if found:
                key, whole, start, width = (np.concatenate(x) for x in zip(*found))
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(whole), ids, pa.array(start), pa.array(width)],
                                                 names=["key", "whole", "id", "start", "width"])
    return cells


class SuffixIndex:
    """Levels of sorted suffix arrays, stored in a shared folder; a level of rank r holds 2**r batches."""

    def __init__(self, path: str, length: int):
        self.path, self.length = path, length
        self.levels: list[tuple[int, DataFrame]] = []
        self.batches: list[DataFrame] = []

    def _sorted(self, suffixes: DataFrame, rank: int) -> tuple[int, DataFrame]:
        return rank, stored(suffixes.groupBy("key", "whole").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
                            .sortWithinPartitions("key", "whole"), f"{self.path}/level-{len(self.batches)}-{rank}")

    def add(self, docs: DataFrame) -> None:
        """Indexes a batch (id, text) and merges levels of equal rank."""
        cells = stored(docs.select("id", "text").mapInArrow(_cells(self.length), CELLS), f"{self.path}/batch-{len(self.batches)}")
        self.batches.append(cells)
        self.levels.append(self._sorted(cells.select("key", "whole", F.lit(1).cast("long").alias("n"),
                                                     F.struct("id", "start").alias("first")), 0))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, new), (_, old) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._sorted(old.unionByName(new), rank + 1))

    def scan(self) -> DataFrame:
        """Suffixes (key, whole, n, first, differs) that begin like another one anywhere in the index."""
        suffixes = (reduce(DataFrame.unionByName, [level for _, level in self.levels])
                    .groupBy("key", "whole").agg(F.sum("n").alias("n"), F.min("first").alias("first")))
        alike = (suffixes.groupBy(F.col("key").alias("alike")).agg(F.sum("n").alias("all"), (F.count("n") > 1).alias("differs"))
                 .where(F.col("all") > 1))
        return suffixes.join(alike, F.col("key") == F.col("alike")).select("key", "whole", "n", "first", "differs")

    def cells(self) -> DataFrame:
        """The anchors (key, whole, id, start, width) of all documents."""
        return reduce(DataFrame.unionByName, self.batches)


def _again(first: np.ndarray, second: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each string, in ``order``, equals the one before it."""
    a, b = first[order], second[order]
    return np.r_[False, (a[1:] == a[:-1]) & (b[1:] == b[:-1])]


def _strings(length: int, buckets: int):
    """Packs the hashes of the strings to compare by bucket.

    A batch sends each string once, so that one in millions of texts does not fill its bucket. Those that the batch
    itself holds more than once need no comparison and go to buckets below zero.
    """
    def pack(batches):
        one, two = Hasher(_BASE), Hasher(_OTHER)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            found = []
            for row, (name, cells) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                text = raw[offsets[row]:offsets[row + 1]]
                start = np.concatenate([np.arange(c["start"], c["start"] + c["width"]) for c in cells])
                hashes = [h.spans(h.sums(text), start, start + length) for h in (one, two)]
                found.append((*hashes, np.full(len(start), name), start))
            if not found:
                continue
            first, second, ids, start = (np.concatenate(x) for x in zip(*found))
            second = (second >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(first)
            again = _again(first, second, order)
            known, once = order[again | np.r_[again[1:], False]], order[~again]
            if len(known):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - int(first[0] % np.uint64(buckets))], pa.int32()), pa.array([b""]), pa.array([b""]),
                     pa.array([ids[known].tobytes()]), pa.array([start[known].tobytes()])], names=["bucket", "first", "second", "ids", "starts"])
            first, second, ids, start = (values[once] for values in (first, second, ids, start))
            bucket = (first >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            filled = [i for i, part in enumerate(parts) if len(part)]
            columns = [pa.array([values[parts[i]].tobytes() for i in filled], pa.binary())
                       for values in (first, second, ids, start)]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *columns], names=["bucket", "first", "second", "ids", "starts"])
    return pack


def _equal_strings(rows):
    """The strings of a bucket (Arrow table) that it holds more than once, and all of a bucket below zero."""
    first, second, ids, start = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in
                                 (("first", np.uint64), ("second", np.uint32), ("ids", np.int64), ("starts", np.int64)))
    if rows.column("bucket")[0].as_py() < 0:
        return pa.table({"id": ids, "start": start})
    order = np.lexsort((second, first))
    again = _again(first, second, order)
    hit = order[again | np.r_[again[1:], False]]
    return pa.table({"id": ids[hit], "start": start[hit]})


def _cut_out(length: int):
    def cut(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            spans, kept, lists = [], [], batch.column(2).fill_null([])
            entries, ends = np.asarray(lists.flatten()), np.asarray(lists.offsets) - lists.offsets[0].as_py()
            for row in range(batch.num_rows):
                text, found = raw[offsets[row]:offsets[row + 1]], entries[ends[row]:ends[row + 1]]
                if not len(found):
                    spans.append([])
                    kept.append(text.tobytes())
                    continue
                steps = np.zeros(len(text) + 1, np.int64)
                start = found >> WIDTH_BITS
                np.add.at(steps, start, 1)
                np.add.at(steps, start + (found & (1 << WIDTH_BITS) - 1) - 1 + length, -1)
                gone = np.cumsum(steps[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                spans.append([{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(text[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=["id", "n_bytes", "removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, batches: int = BATCHES) -> DataFrame:
    """(id, n_bytes, removed, kept) for every document; ids are distinct longs.

    Every byte that lies in a ``length``-byte string which also starts anywhere else, in the same document or another,
    is removed, the first occurrence's too. ``removed`` lists the maximal runs (start, stop) in bytes, ``kept`` is the rest,
    joined. Null texts count as empty; texts shorter than ``length`` stay whole.
    """
    if not 0 < length < 1 << WIDTH_BITS:
        raise ValueError(f"length must be 1 to {(1 << WIDTH_BITS) - 1}")
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    path = fresh_dir(spark, "suffixes")
    index = SuffixIndex(path, length)
    with freed_shuffles(spark):
        for number in range(batches):
            index.add(rows.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number))
        shared = (stored(index.scan().where("n > 1 or differs"), f"{path}/shared")
                  .withColumnsRenamed({"key": "_key", "whole": "_whole"}))
        marked = (index.cells().join(shared, (F.col("key") == F.col("_key")) & (F.col("whole") == F.col("_whole")))
         .select("id", "start", "width", (F.col("n") > 1).alias("repeated"),
                 (F.col("differs") & (F.col("first") == F.struct("id", "start"))).alias("compare"))
         .where("repeated or compare"))
        marked = stored(marked, f"{path}/marked")
        compare = marked.where("compare").groupBy("id").agg(F.collect_list(F.struct("start", "width")).alias("cells"))
        strings = marked.where("compare").agg(F.sum("width")).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), strings // STRINGS_PER_TASK)
        equal = (rows.join(compare.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id")).select("id", "text", "cells")
         .mapInArrow(_strings(length, buckets), "bucket int, first binary, second binary, ids binary, starts binary")
         .groupBy("bucket").applyInArrow(_equal_strings, "id long, start long"))
        equal = stored(equal, f"{path}/equal")
    equal = equal.select("id", "start", F.lit(1).alias("width"))
    found = (marked.where("repeated").select("id", "start", "width").unionByName(equal)
             .groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.shiftleft("start", WIDTH_BITS) + F.col("width")).alias("found")))
    return (rows.join(found, F.col("id") == F.col("_id"), "left").select("id", "text", "found")
            .mapInArrow(_cut_out(length), "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"))
