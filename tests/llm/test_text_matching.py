"""Near duplicates, benchmark passages and repeated passages against direct statements of their rules."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rentsignal.llm import decontaminate, embedding_dedup, repeated_text, simhash_dedup

rng = np.random.default_rng(5)
WORDS = [w.decode() for w in (b"%06x" % i for i in rng.integers(0, 1 << 24, 300))]


def sentence(n):
    return " ".join(rng.choice(WORDS, n))


def documents(spark, texts):
    # Columns that clash with the operators' own names must not matter.
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, component long").repartition(3)


def groups_of(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_golay_keys_meet_every_pair_within_four_bits():
    prints = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    for errors in range(5):
        flips = np.array([sum(1 << int(b) for b in rng.choice(64, errors, replace=False)) for _ in prints], np.uint64)
        for a, b in zip(simhash_dedup.bucket_keys(prints), simhash_dedup.bucket_keys(prints ^ flips)):
            assert set(a) & set(b)


def test_simhash_groups(spark):
    long = sentence(400)
    texts = [None, "", "  \n", "A b", "a B", long, long + " end", long.replace(" ", "\t"), "Start " + long, *(sentence(60) for _ in range(20)),
             *[long + f" {i}" for i in range(60)], "é \u00a0x y z w", sentence(20_000)]
    got = {r["id"]: r for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert {i: r["component"] for i, r in got.items()} == groups_of(range(len(texts)), links)


def test_benchmark_hits(spark):
    passage = sentence(30).split()
    items = [(1, " ".join(passage)), (1, "Twice named"), (2, " ".join(passage[5:25]).upper()), (3, "ab, CD"), (None, "lonely"), (4, None), (5, "--")]
    texts = [None, "", " ".join(passage[:9]), "x " + "; ".join(passage[3:14]) + " y", "ab cd ab!cd AB", "lonely", " ".join(passage * 2), sentence(3000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_hits(documents(spark, texts), benchmark).collect()}

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for i, text in enumerate(texts):
        own, hit, named = words(text), set(), set()
        for item, wanted in ((item, words(t)) for item, t in items):
            for at in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[at:at + 10]
                for k in range(len(own)):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        named |= {str(item)} - {"None"}
        assert got[i] == (len(own), len(hit), sorted(named))


def test_repeats_are_removed(spark):
    shared = sentence(40)
    texts = [None, "", "short", shared + sentence(20), sentence(15) + shared[7:] + sentence(9), "é" * 150, shared[:99] + "é" + shared[99:],
             "abc" * 90, sentence(30), shared, shared]
    length = 100
    got = {r["id"]: r for r in repeated_text.remove_repeats(documents(spark, texts), length=length).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            gone[k:k + length] |= seen[d[k:k + length]] > 1
        assert bytes(got[i]["kept"]) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert sum(s["stop"] - s["start"] for s in got[i]["removed"]) == gone.sum()


def test_a_header_of_all_texts(spark):
    header, texts = "h" + "".join(rng.choice(list("abcdef"), 120)), ["".join(rng.choice(list("uvwxyz"), 90)) for _ in range(400)]
    got = repeated_text.remove_repeats(documents(spark, [header + t for t in texts]).repartition(5), length=60).collect()
    assert len(got) == len(texts)
    for r in got:  # strings that reach into the text by a few characters may occur again as well
        kept = bytes(r["kept"]).decode()
        assert texts[r["id"]].endswith(kept) and len(kept) > 80


def test_a_batch_sends_each_string_once():
    raw = "".join(rng.choice(list("abcdef"), 70))
    cells = [[{"start": 0, "width": 11}]] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array([raw] * 50), pa.array(cells)], names=["id", "text", "cells"])
    sent = [row for part in repeated_text._strings(60, 4)([batch]) for row in part.to_pylist()]
    assert sum(len(row["starts"]) // 8 for row in sent if row["bucket"] >= 0) == 11
    assert sum(len(row["starts"]) // 8 for row in sent if row["bucket"] < 0) == 50 * 11


def test_no_text_is_long_enough_to_repeat(spark):
    got = repeated_text.remove_repeats(documents(spark, ["a", "a", None]), length=50).collect()
    assert sorted((r["id"], bytes(r["kept"]), r["removed"]) for r in got) == [(0, b"a", []), (1, b"a", []), (2, b"", [])]


def test_vector_links(spark):
    base = rng.standard_normal((40, 16))
    vectors = [*base, *(base + .3 * rng.standard_normal(base.shape)), *[base[0]] * 30, *(base[1] + .1 * rng.standard_normal((50, 16))), 3 * base[2]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in embedding_dedup.near_duplicates(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    component = groups_of(got, links.tolist())
    counts = Counter(links.ravel().tolist())
    assert got == {i: (counts[i], component[i]) for i in got}


@pytest.mark.parametrize("dimension", [1, 3, 64, 65])
def test_estimated_cosines(dimension):
    base = rng.standard_normal((300, dimension))
    both = np.concatenate([base, base + .45 * rng.standard_normal(base.shape)])
    unit = both / np.linalg.norm(both, axis=1)[:, None]
    turned = unit @ embedding_dedup.rotations(dimension, dimension)
    codes = embedding_dedup.Codes([embedding_dedup.encode(t) for t in turned], dimension)
    every = np.arange(len(unit))
    maybe, cosine = codes.may_link(every, every, 0.9), unit @ unit.T
    assert maybe[cosine >= 0.9].all()
    if dimension > 60:
        estimate = np.einsum("ij,ij->i", codes.signs[:300], codes.values[300:])
        assert abs((estimate - np.diag(cosine[:300, 300:])).mean()) < 0.01
        assert not maybe[cosine < 0.5].any()


@pytest.mark.parametrize("run", [lambda d: simhash_dedup.near_duplicates(d), lambda d: decontaminate.benchmark_hits(d, d, item_id="doc_id"),
                                 lambda d: repeated_text.remove_repeats(d)])
def test_empty_table(spark, run):
    assert run(documents(spark, ["x"]).limit(0)).count() == 0
