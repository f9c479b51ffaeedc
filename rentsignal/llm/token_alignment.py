"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the bytes of a text into tokens. Where a token of one covers bytes of a token of the
other, the two are linked; where tokens of both end at the same byte, the text falls into groups that
correspond as a whole. Counted over all texts, links tell which tokens of one vocabulary stand for which of
the other, as needed to carry embeddings or output probabilities from one model to another.

Overlaps come from as-of joins keyed by document: every token start finds the token of the other side that
covers it, in both directions. A text is tokenized whole, in one task; texts are worked on in small runs of
rows, so memory follows the longest text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fresh_dir
from .common import row_chunks, text_bytes

CHUNK_BYTES = 1 << 21
COMMON_PAIRS = 1 << 18

# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{2000}")


@dataclass
class TokenReader:
    """Cuts texts into ids; ``tokens`` holds the bytes of every id."""
    encode: Callable[[Sequence[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_bpe_reader(source: bytes) -> TokenReader:
    """Reads space + text by a byte-level BPE vocabulary in JSON; strings of special tokens are plain text.

    Merges are done by ``tiktoken``, which is several times faster and gives the same ids. Its pattern engine
    fails on very long runs of white space; texts that hold one go through ``tokenizers``.
    """
    parsed, alphabet = json.loads(source), byte_alphabet()
    special = {t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in word): i for word, i in parsed["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_str(source.decode())
    slow.encode_special_tokens = True

    def encode(texts):
        return [slow.encode(" " + t, add_special_tokens=False).ids if LONG_GAP.search(t) else fast.encode_ordinary(" " + t)
                for t in texts]

    tokens = [b""] * (max([*ranks.values(), *special]) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return TokenReader(encode, tokens)


def piece_reader(source: bytes) -> TokenReader:
    """Reads texts by a sentencepiece model, which puts the space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    pieces = ((model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size()))
    tokens = [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for piece, byte in pieces]
    return TokenReader(lambda texts: model.encode(texts, num_threads=1), tokens)


_READERS: dict[str, tuple[TokenReader, TokenReader, list[bytes]]] = {}  # made once per task


def readers(first: bytes, second: bytes) -> tuple[TokenReader, TokenReader, list[bytes]]:
    """Both readers, and every id as it is written in the groups' text: inside its list or at the end of it."""
    key = hashlib.sha256(first + second).hexdigest()
    if key not in _READERS:
        a, b = byte_bpe_reader(first), piece_reader(second)
        written = [b"%d%s" % (i, end) for reader, last in ((a, b"|"), (b, b";")) for i in range(len(reader.tokens)) for end in (b",", last)]
        _READERS[key] = a, b, written
    return _READERS[key]


def covering(starts: np.ndarray, docs: np.ndarray, other_starts: np.ndarray, other_docs: np.ndarray) -> np.ndarray:
    """For each token start, the place of the other side's token that covers it in the same document."""
    left = pd.DataFrame({"start": starts, "doc": docs})
    right = pd.DataFrame({"start": other_starts, "doc": other_docs, "place": np.arange(len(other_starts))})
    return pd.merge_asof(left, right, on="start", by="doc")["place"].to_numpy(np.int64)


def align(texts: Sequence[str], a: TokenReader, b: TokenReader, written: list[bytes]):
    """Token, group and link counts, the groups' digest and the linked id pairs of every text.

    A pair (i, j) is the number i * (size of b's vocabulary) + j.
    """
    a_ids, b_ids = a.encode(texts), b.encode(texts)
    for k, text in enumerate(texts):
        whole = b" " + text.encode() if text else b""
        if not text or b"".join(map(a.tokens.__getitem__, a_ids[k])) != whole or b"".join(map(b.tokens.__getitem__, b_ids[k])) != whole:
            a_ids[k], b_ids[k] = [], []
    n = len(texts)
    sizes = [np.fromiter(map(len, ids), np.int64, n) for ids in (a_ids, b_ids)]
    x, y = (np.fromiter((i for ids in side for i in ids), np.int64, size.sum()) for side, size in zip((a_ids, b_ids), sizes))
    x_doc, y_doc = (np.repeat(np.arange(n), size) for size in sizes)
    # Both sides cover the same bytes, so running totals over all texts keep their starts comparable and sorted.
    x_start, y_start = (np.cumsum(r.lengths[ids]) - r.lengths[ids] for r, ids in ((a, x), (b, y)))
    x_in, y_in = covering(x_start, x_doc, y_start, y_doc), covering(y_start, y_doc, x_start, x_doc)
    x_opens, y_opens = y_start[x_in] == x_start, x_start[y_in] == y_start  # tokens that open a group

    linked_x, linked_y = np.r_[np.arange(len(x)), y_in[~y_opens]], np.r_[x_in, np.flatnonzero(~y_opens)]
    vocabulary = len(a.tokens) * len(b.tokens)
    keys, counts = np.unique(x_doc[linked_x] * vocabulary + x[linked_x] * len(b.tokens) + y[linked_y], return_counts=True)
    pair_ends = np.searchsorted(keys, np.arange(1, n + 1) * vocabulary)

    x_first, y_first = np.flatnonzero(x_opens), np.flatnonzero(y_opens)
    order = np.empty(len(x) + len(y), np.int64)
    order[np.arange(len(x)) + y_first[np.cumsum(x_opens) - 1]] = 2 * x + np.r_[x_opens[1:], x_opens[:1]]
    order[np.arange(len(y)) + np.r_[x_first, len(x)][np.cumsum(y_opens)]] = 2 * (len(a.tokens) + y) + np.r_[y_opens[1:], y_opens[:1]]
    ends = np.cumsum(sizes[0] + sizes[1])
    digests = [hashlib.sha256(b"".join(map(written.__getitem__, order[e - s:e].tolist()))[:-1]).hexdigest() if s else ""
               for e, s in zip(ends, sizes[0] + sizes[1])]
    return (sizes[0], sizes[1], np.bincount(x_doc[x_first], minlength=n), np.bincount(x_doc[linked_x], minlength=n), digests,
            keys % vocabulary, counts, pair_ends)


def _aligned(first: bytes, second: bytes):
    def run(batches):
        a, b, written = readers(first, second)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for start, stop in row_chunks(offsets, CHUNK_BYTES):
                texts = [t or "" for t in batch.column(1)[start:stop].to_pylist()]
                *counts, digests, pairs, times, ends = align(texts, a, b, written)
                bounds = pa.array(np.r_[0, ends], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], batch.column(2)[start:stop], *[pa.array(c, pa.int64()) for c in counts], pa.array(digests),
                     pa.ListArray.from_arrays(bounds, pa.array(pairs)), pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))],
                    names=["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    return run


def align_documents(docs: DataFrame, byte_bpe: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are.

    ``byte_bpe`` is the path of a byte-level BPE vocabulary in JSON (side a), ``pieces`` that of a sentencepiece
    model (side b); both are read by the driver and sent to the tasks. Returns one row per input row: id, n_a and n_b
    tokens, n_groups, n_links, n_best (links whose id pair is the commonest of its b id over all documents, ties
    included), count_sum (the sum over links of their pair's count over all documents) and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not given back whole by both vocabularies have zeros and ''.

    Pairs are counted per document first. Those in many documents are at most ``COMMON_PAIRS``, by their share of all
    rows, and so are broadcast; the others are joined by pair, where no pair holds many rows.
    """
    spark = docs.sparkSession
    with open(byte_bpe, "rb") as file:
        first = file.read()
    with open(pieces, "rb") as file:
        second = file.read()
    vocabulary = len(piece_reader(second).tokens)
    path = fresh_dir(spark, "token-alignment")
    schema = ("id {}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
              .format(docs.schema[doc_id].dataType.simpleString()))
    (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"),
                 F.monotonically_increasing_id().alias("row")).mapInArrow(_aligned(first, second), schema)
     .write.option("compression", "zstd").parquet(f"{path}/documents"))
    aligned = spark.read.parquet(f"{path}/documents")

    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
    totals = links.groupBy("pair").agg(F.sum("n").alias("count"), F.count("n").alias("rows"))
    totals.write.parquet(f"{path}/pairs")
    totals = spark.read.parquet(f"{path}/pairs").withColumn("b", F.col("pair") % vocabulary)
    highest = totals.groupBy(F.col("b").alias("_b")).agg(F.max("count").alias("highest"))
    rated = totals.join(highest, F.col("b") == F.col("_b")).select(
        F.col("pair").alias("_pair"), "count", (F.col("count") == F.col("highest")).alias("best"), "rows")
    all_rows = totals.agg(F.sum("rows")).first()[0] or 0
    common = F.col("rows") > all_rows / COMMON_PAIRS

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    met = links.join(F.broadcast(rated.where(common)), F.col("pair") == F.col("_pair"), "left")
    rare = met.where("_pair is null").select("row", "pair", "n").join(rated.where(~common), F.col("pair") == F.col("_pair"))
    sums = (summed(met.where("_pair is not null")).unionByName(summed(rare)).groupBy(F.col("row").alias("_row"))
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("pairs", "times").join(sums, F.col("row") == F.col("_row"), "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
