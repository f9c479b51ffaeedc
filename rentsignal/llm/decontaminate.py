"""Finding benchmark passages in documents by winnowing.

Words are hashed, and runs of ``GRAM`` words (k-grams) get a hash each. In every window of ``span``
words the k-gram with the smallest hash is the window's fingerprint. Equal windows have equal
fingerprints, so joining the fingerprints of documents and benchmark items meets every shared
window; a hit is then extended to the item's window and compared word by word. Items shorter than
a window are one window themselves, and their own hash is looked up at every word of the documents.

Documents send only those fingerprints to the join that a bit table of the benchmark's may hold.
The table has a fixed size, whatever the benchmark's; where it lets others pass, the join drops them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import row_chunks, text_bytes

GRAM = 5
TABLE_BITS = 1 << 23

_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
_IN_WORD = _LETTERS | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_VALUE = np.where(_IN_WORD, _LOWER, 0).astype(np.uint64)
_LOWER = _LOWER.astype(np.uint8)
_BASE, _STEP, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(_MIX)
    return values ^ values >> np.uint64(29)


class Words:
    """The words of some texts: where each starts and ends in their bytes, its hash and its text's number."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.raw, self.rows = raw, len(offsets) - 1
        inside = _IN_WORD[raw]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(raw))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.first = np.searchsorted(self.start, offsets)  # the number of each text's first word
        if len(self.start):
            sums = np.add.reduceat(_VALUE[raw] * powers(_BASE, len(raw)), self.start)
            self.hash = mixed(sums * powers(pow(_BASE, -1, 1 << 64), len(raw))[self.start])
        else:
            self.hash = np.zeros(0, np.uint64)

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on."""
        count = max(0, len(self) - size + 1)
        out = np.full(count, size, np.uint64)
        for i in range(size):
            out = out * np.uint64(_STEP) + self.hash[i:i + count]
        return mixed(out)

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on are of one text."""
        count = max(0, len(self) - size + 1)
        return self.row[:count] == self.row[len(self) - count:]

    def text(self, first: int, last: int) -> str:
        low = _LOWER[self.raw[self.start[first]:self.end[last - 1]]].tobytes()
        at = self.start[first]
        return b" ".join(low[s - at:e - at] for s, e in zip(self.start[first:last], self.end[first:last])).decode()


def winnow(grams: np.ndarray, whole: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``width`` k-grams that lie in one text, and the place of each one's smallest (first) hash."""
    count = len(whole)
    least, place = grams[:count].copy(), np.zeros(count, np.int64)
    for i in range(1, width):
        lower = grams[i:i + count] < least
        least[lower] = grams[i:i + count][lower]
        place[lower] = i
    windows = np.flatnonzero(whole)
    return windows, windows + place[windows]


def _item_windows(span: int, gram: int):
    def windows(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            items, out = batch.column(0), []
            for a, b in row_chunks(offsets):
                words = Words(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                grams = words.grams(gram)
                for at, fit in zip(*winnow(grams, words.whole(span), span - gram + 1)):
                    out.append((int(grams[fit]), int(fit - at), span, words.text(at, at + span), items[a + int(words.row[at])].as_py()))
                counts = np.diff(words.first)
                for size in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
                    short = words.grams(size)
                    for row in np.flatnonzero(counts == size):
                        at = int(words.first[row])
                        out.append((int(short[at]), 0, size, words.text(at, at + size), items[a + int(row)].as_py()))
            keys, leads, sizes, texts, ids = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(leads, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(texts, pa.string()), pa.array(ids, pa.string())], names=["key", "lead", "size", "window", "item"])
    return windows


def _document_hits(span: int, gram: int, short_sizes: list[int], table):
    def hits(batches):
        held = table.value

        def possible(keys: np.ndarray) -> np.ndarray:
            spot = keys & np.uint64(TABLE_BITS - 1)
            return (held[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            for a, b in row_chunks(offsets):
                words = Words(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                rows = [[] for _ in range(a, b)]

                def keep(places, keys, size, reach):
                    for at, key in zip(places.tolist(), keys.view(np.int64).tolist()):
                        row = int(words.row[at])
                        low = max(int(words.first[row]), at - reach)
                        high = min(int(words.first[row + 1]), at + size + reach)
                        rows[row].append({"key": key, "at": at - int(words.first[row]), "lead": at - low,
                                          "near": words.text(low, high)})

                grams = words.grams(gram)
                chosen = np.unique(winnow(grams, words.whole(span), span - gram + 1)[1])
                chosen = chosen[possible(grams[chosen])]
                keep(chosen, grams[chosen], gram, span - gram)
                for size in short_sizes:
                    short = words.grams(size)
                    found = np.flatnonzero(words.whole(size) & possible(short))
                    keep(found, short[found], size, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(words.first)),
                     pa.array(rows, pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int64()), ("lead", pa.int32()), ("near", pa.string())])))],
                    names=["id", "n_words", "hits"])
    return hits


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits in which the low bits of every key are marked."""
    spot = F.col("key").bitwiseAND(TABLE_BITS - 1)
    marks = (keys.groupBy(F.shiftright(spot, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(TABLE_BITS // 64, np.int64)
    out[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return out.astype("<i8").view(np.uint8)


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """(id, n_words, n_hit, items) for every document; ``items`` is a sorted array of item ids as strings.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A window is ``span``
    consecutive words of an item, or all words of a shorter one. ``n_hit`` counts the document's words
    that lie in a window's occurrence, ``items`` names the items with such windows. Null and wordless
    texts have none; an item without id marks words but is not named; items that share an id count once.
    """
    spark = docs.sparkSession
    listed = (items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
              .mapInArrow(_item_windows(span, GRAM), "key long, lead int, size int, window string, item string"))
    windows = cut_lineage(listed.groupBy("key", "lead", "size", "window")
                          .agg(F.sort_array(F.collect_set("item")).alias("items"))
                          .withColumn("group", F.xxhash64("items")))
    groups = windows.groupBy("group").agg(F.first("items").alias("items"))
    short = sorted(r["size"] for r in windows.where(F.col("size") < span).select("size").distinct().collect())
    table = spark.sparkContext.broadcast(bit_table(windows))

    seen = cut_lineage(docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
                       .mapInArrow(_document_hits(span, GRAM, short, table),
                                   "id long, n_words long, hits array<struct<key: long, at: long, lead: int, near: string>>"))
    hits = seen.where(F.size("hits") > 0).select("id", F.inline("hits"))
    same = F.expr("array_join(slice(split(near, ' '), h.lead - w.lead + 1, size), ' ') = window")
    found = (hits.alias("h").join(windows.drop("items").alias("w"),
                                  (F.col("h.key") == F.col("w.key")) & (F.col("h.lead") >= F.col("w.lead")) & same)
             .select("id", (F.col("at") - F.col("w.lead")).alias("start"), "size", "group"))
    covered = F.expr("""aggregate(sort_array(collect_set(struct(start, start + size as stop))),
        struct(0L as words, 0L as upto),
        (s, x) -> struct(s.words + greatest(0L, x.stop - greatest(x.start, s.upto)) as words,
                         greatest(s.upto, x.stop) as upto), s -> s.words)""")
    words = found.groupBy("id").agg(covered.alias("n_hit"))
    named = (found.select("id", "group").distinct().join(groups, "group")
             .groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    hit = words.join(named, "id").withColumnRenamed("id", "hit_id")
    return (seen.select("id", "n_words").join(hit, F.col("id") == F.col("hit_id"), "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))
