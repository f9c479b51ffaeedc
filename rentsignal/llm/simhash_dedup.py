"""Near-duplicate texts by SimHash fingerprints, matched through Golay codewords.

A fingerprint has 64 bits, one for each bit that is set in more than half of a text's shingle
hashes. Texts are linked if their fingerprints differ in few bits (4 at most).

The fingerprint is cut into three segments. Four differing bits leave either a segment without
any, or two segments with one each at most. The first case is found by the segment's value. For
the second, segments are decoded with the binary Golay code, in which every 23-bit word is within
three bits of exactly one codeword: two words that differ in one bit either share their nearest
codeword, or each one's nearest is among the other's codewords at distance four. A pair of
segments thus gets keys of one segment's nearest and the other's nearby codewords. Fingerprints
that share a key are compared bit by bit, so no link is missed and none is wrong.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
MAX_BITS = 4
GOLAY_POLYNOMIAL = 0b101011100011
SMALL_BUCKET = 24


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of ``text`` over shingles of ``shingle`` words; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words than a
    shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and for each syndrome the error patterns to near codewords.

    A pattern row starts with the nearest codeword's. If that is three bits away, five codewords at
    four bits follow; else the row repeats its first entry.
    """
    unit = np.zeros(23, np.int64)
    for i in range(23):
        word = 1 << i
        for high in range(22, 10, -1):
            if word >> high & 1:
                word ^= GOLAY_POLYNOMIAL << (high - 11)
        unit[i] = word
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = int(np.bitwise_xor.reduce(unit[list(bits)])) if bits else 0
            if weight < 4 or near[syndrome][0].bit_count() == 3:
                near[syndrome].append(sum(1 << b for b in bits))
    return unit, np.array([(row + row[:1] * 6)[:6] for row in near], np.int64)


def bucket_keys(prints: np.ndarray) -> np.ndarray:
    """Keys (one row per fingerprint) of which any two fingerprints within four bits share one."""
    unit, near = golay_tables()
    keys, coded = [], []
    for number, (first, width) in enumerate(SEGMENTS):
        word = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        keys.append(word | number << 40)
        syndrome = np.zeros_like(word)
        for i in range(width):
            syndrome ^= (word >> i & 1) * unit[i]
        coded.append((word[:, None] ^ near[syndrome]) >> 11)  # a codeword's upper 12 bits name it
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2)), len(SEGMENTS)):
        for i in range(6):
            keys.append(coded[a][:, 0] << 12 | coded[b][:, i] | number << 40)
            if i:
                keys.append(coded[a][:, i] << 12 | coded[b][:, 0] | number << 40)
    return np.stack(keys, axis=1)


def _spread(batches):
    for batch in batches:
        ids = np.asarray(batch.column(0))
        prints = np.asarray(batch.column(1)).astype(np.int64)
        if not len(ids):
            continue
        keys = np.sort(bucket_keys(prints.view(np.uint64)), axis=1)
        fresh = np.ones(keys.shape, bool)
        fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
        row, _ = np.nonzero(fresh)
        yield pa.RecordBatch.from_arrays([pa.array(keys[fresh]), pa.array(ids[row]), pa.array(prints[row])],
                                         names=["key", "id", "print"])


def _crowd_links(ids: np.ndarray, prints: np.ndarray, bits: int):
    """Links (a, b) that connect a large bucket's members as all close pairs would.

    Members are reached from one of their group at a time, and those reached are not compared
    again, so a dense group costs little more than its size and gives a link per member.
    """
    while len(ids) > 1:
        root, queue = ids[0], [prints[0]]
        ids, prints = ids[1:], prints[1:]
        while queue and len(ids):
            close = np.bitwise_count(prints ^ queue.pop()) <= bits
            if close.any():
                yield np.full(int(close.sum()), root), ids[close]
                queue.extend(prints[close])
                ids, prints = ids[~close], prints[~close]


def _linker(bits: int):
    def links(batches):
        rest = [np.zeros(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is None:
                whole, held = rest, None
            else:
                held = [np.concatenate([r, np.asarray(c)]) for r, c in zip(rest, batch.columns)]
                cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
                whole, rest = [c[:cut] for c in held], [c[cut:] for c in held]
            key, ids, prints = whole
            if len(key) < 2:
                continue
            prints = prints.view(np.uint64)
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[first, len(key)])
            found = []
            for start, size in zip(first[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
                found.extend(_crowd_links(ids[start:start + size], prints[start:start + size], bits))
            small = np.repeat((sizes <= SMALL_BUCKET) & (sizes > 1), sizes)
            key, ids, prints = key[small], ids[small], prints[small]
            for step in range(1, min(SMALL_BUCKET, len(key))):
                same = np.flatnonzero(key[step:] == key[:-step])
                if not len(same):
                    break
                same = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= bits]
                found.append((ids[same], ids[same + step]))
            if found:
                pairs = np.unique(np.sort(np.stack([np.concatenate(x) for x in zip(*found)], 1), 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint long, component long) for every row of ``docs``; ids are distinct longs.

    ``component`` is the smallest id that can be reached over links of at most ``bits`` differing
    bits (0 to 4), the row's own included. Null and empty texts have fingerprint 0 and are linked
    like any other. Copies share one entry in the search, however many there are. A search task
    holds 16 bytes for each distinct fingerprint of the bucket it is at, and no text.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be 0 to {MAX_BITS}")

    def prints_of(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["id", "fingerprint"])

    prints = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
                         .mapInArrow(prints_of, "id long, fingerprint long"))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("id").alias("copies")))
    links = (groups.select("first", "fingerprint").mapInArrow(_spread, "key long, id long, print long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_linker(bits), "a long, b long"))
    linked = connected_components(links)
    known = (groups.join(linked, F.col("first") == F.col("node"), "left")
             .where("copies > 1 or node is not null")
             .select(F.col("fingerprint").alias("print"), F.coalesce("component", "first").alias("found")))
    return (prints.join(known, F.col("fingerprint") == F.col("print"), "left")
            .select("id", "fingerprint", F.coalesce("found", "id").alias("component")))
