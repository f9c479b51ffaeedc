"""Near-duplicate vectors by randomly rotated binary codes.

A unit vector is turned by a random rotation and kept as one sign bit per coordinate, together with a
correction factor, the inner product of the vector and its code. Beside them stand the turned coordinates,
rounded at random to four bits. The code of one vector, divided by its factor, and the rounded coordinates
of another give an unbiased estimate of their cosine, and a bound on the estimate's error. Only vectors
that may reach the threshold with another one by that bound are fetched whole and worked out exactly.

Pairs to estimate are those that agree in all bits of at least one of several groups of rotated sign
bits. How many bits a group has follows from the number of vectors, and how many groups there are from
the wanted share of pairs at the threshold; pairs above it are found more surely still.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, fresh_dir
from .common import connected_components, whole_groups

BUCKET_ROWS = 32
SPLIT_ROWS = 2048
BLOCK = 512
DEVIATIONS = 4.5
LEVELS = 7  # rounded coordinates run from -LEVELS to LEVELS

_ROTATIONS: dict[tuple[int, int], np.ndarray] = {}  # made once per task process


def rotations(dimension: int, bits: int, seed: int = 11) -> np.ndarray:
    """Random rotations side by side, with at least ``bits`` columns."""
    if (dimension, bits) not in _ROTATIONS:
        rng = np.random.default_rng((seed, dimension))
        turns = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-bits // dimension))]
        _ROTATIONS[dimension, bits] = np.concatenate(turns, axis=1)
    return _ROTATIONS[dimension, bits]


def search_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per group so that a bucket has about ``BUCKET_ROWS`` unrelated vectors, and the number of groups."""
    width = min(24, max(4, round(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    agree = (1 - math.acos(min(1.0, threshold)) / math.pi) ** width
    return width, max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(agree, 1 - 1e-9))))


def encode(turned: np.ndarray) -> bytes:
    """Sign bits, four-bit coordinates, correction factor and step of a turned unit vector."""
    dimension = len(turned)
    factor, step = np.abs(turned).sum() / math.sqrt(dimension), np.abs(turned).max() / LEVELS
    shift = np.random.default_rng(dimension).random(dimension)  # the same in every task, so a repeated task gives the same codes
    levels = np.clip(np.floor(turned / step + shift), -LEVELS, LEVELS).astype(np.int8) + LEVELS
    levels = np.r_[levels, np.zeros(dimension % 2, np.int8)].astype(np.uint8)
    return (np.packbits(turned > 0).tobytes() + (levels[::2] << 4 | levels[1::2]).tobytes()
            + np.array([factor, step], np.float32).tobytes())


class Codes:
    """Packed codes of vectors of one ``dimension``, opened for estimates."""

    def __init__(self, packed: list[bytes], dimension: int):
        raw = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        bits = -(-dimension // 8)
        self.signs = (np.unpackbits(raw[:, :bits], axis=1, count=dimension) * np.float32(2) - 1) / np.float32(math.sqrt(dimension))
        levels = np.stack([raw[:, bits:-8] >> 4, raw[:, bits:-8] & 15], axis=2).reshape(len(packed), -1)[:, :dimension]
        self.factor, self.step = np.ascontiguousarray(raw[:, -8:]).view(np.float32).T
        self.values = (levels - np.float32(LEVELS)) * self.step[:, None]
        self.signs /= self.factor[:, None]

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
        """Whether the vectors ``a`` and ``b`` can have a cosine of ``threshold`` or more, by the estimates' bounds."""
        estimate = (self.signs[a] @ self.values[b].T + self.values[a] @ self.signs[b].T) / 2
        beside = (1 - max(threshold, 0.0) ** 2) / max(self.signs.shape[1] - 1, 1)
        turn = np.maximum(1 / self.factor ** 2 - 1, 0) * beside
        error = (np.sqrt(turn[a][:, None] + (self.step[b][None, :] / self.factor[a][:, None] / 2) ** 2)
                 + np.sqrt(turn[b][None, :] + (self.step[a][:, None] / self.factor[b][None, :] / 2) ** 2)) / 2
        return estimate + DEVIATIONS * error >= threshold - 1e-5


def _encoded(width: int, groups: int):
    def codes(batches):
        for batch in batches:
            units, marks, packed = [], [], []
            for vector in batch.column(1):
                unit = np.array(vector.as_py(), np.float64)
                unit /= np.abs(unit).max()
                unit /= np.linalg.norm(unit)
                turned = unit @ rotations(len(unit), width * groups + len(unit))
                marks.append(((turned[:width * groups] > 0).reshape(groups, width) @ (1 << np.arange(width))).astype(np.int32))
                packed.append(encode(turned[-len(unit):]))  # a rotation of its own
                units.append(unit.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(u) // 8 for u in units], pa.int32()), pa.array(units, pa.binary()),
                 pa.array(packed, pa.binary()), pa.array([m.tolist() for m in marks], pa.list_(pa.int32()))],
                names=["id", "copies", "dimension", "unit", "code", "marks"])
    return codes


def _blocks(rows: pa.Table):
    """Positions of all pairs of blocks to compare in one bucket or pair of its parts, and whether both are the same block."""
    first, second = (rows.column(c)[0].as_py() for c in ("low", "high"))
    part = np.asarray(rows.column("part"))
    left = np.flatnonzero(part == first)
    right = left if first == second else np.flatnonzero(part == second)
    for i in range(0, len(left), BLOCK):
        for j in range(i if first == second else 0, len(right), BLOCK):
            yield left[i:i + BLOCK], right[j:j + BLOCK], first == second and i == j


def _undecided(threshold: float):
    """Keeps the vectors of each bucket that may link with another one there."""
    def estimate(batches):
        for rows in whole_groups(batches, 5):
            if rows.num_rows < 2:
                continue
            codes = Codes(rows.column("code").to_pylist(), rows.column("dimension")[0].as_py())
            open_ = np.zeros(rows.num_rows, bool)
            for a, b, same in _blocks(rows):
                maybe = codes.may_link(a, b, threshold)
                if same:
                    np.fill_diagonal(maybe, False)
                open_[a] |= maybe.any(axis=1)
                open_[b] |= maybe.any(axis=0)
            if open_.any():
                yield from rows.drop_columns("code").filter(pa.array(open_)).combine_chunks().to_batches()
    return estimate


def spanning(links: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Few links that connect the same vectors as the matrix ``links`` of ``ids`` and ``others`` does."""
    if links.sum() <= 2 * sum(links.shape):
        i, j = np.nonzero(links)
        return [(ids[i], others[j])]
    out, left = [], links.copy()
    while left.any():
        start = int(np.flatnonzero(left.any(axis=1))[0])
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(left[rows].any(axis=0))
            out.append((np.full(len(columns), ids[start]), others[columns]))
            left[rows] = False
            rows = np.flatnonzero(left[:, columns].any(axis=1))
            out.append((np.full(len(rows), ids[start]), ids[rows]))
            left[:, columns] = False
    return out


def _compared(threshold: float):
    """Links of the vectors of each bucket, by exact cosines."""
    def compare(batches):
        for rows in whole_groups(batches, 5):
            if rows.num_rows < 2:
                continue
            group = rows.column("table")[0].as_py()
            ids, copies = (np.asarray(rows.column(c)) for c in ("id", "copies"))
            units = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(rows.num_rows, -1)
            marks = np.array(rows.column("marks").to_pylist(), np.int32)
            counts, edges = np.zeros(rows.num_rows, np.int64), []
            for a, b, same in _blocks(rows):
                links = units[a] @ units[b].T >= threshold
                if same:
                    links = np.triu(links, 1)
                for earlier in range(group if links.any() else 0):  # pairs that an earlier group of bits has met
                    links &= marks[a, earlier][:, None] != marks[b, earlier][None, :]
                if links.any():
                    counts[a] += links @ copies[b]
                    counts[b] += links.T @ copies[a]
                    edges.extend(spanning(links, ids[a], ids[b]))
            if edges:
                a, b = (np.concatenate(x) for x in zip(*edges))
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[ids[linked], a]), pa.array(np.r_[np.full(len(linked), -1), b], mask=np.r_[np.ones(len(linked), bool), np.zeros(len(b), bool)]),
                     pa.array(np.r_[counts[linked], np.zeros(len(a), np.int64)])], names=["a", "b", "links"])
    return compare


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.9,
                    recall: float = 0.999) -> DataFrame:
    """(id, n_links, component) for every row: vectors linked directly, and the smallest id reachable.

    Two vectors are linked if their cosine is ``threshold`` or more. Of the pairs right at the threshold about
    ``recall`` are found, of closer ones more, of copies all. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and those of different lengths do not link with each other. Copies share
    one entry. Buckets beyond ``SPLIT_ROWS`` vectors are compared part by part, in as many tasks as there are pairs of parts.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    sound = rows.where(F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                              "and exists(vector, x -> x <> 0)"))
    groups = sound.withColumn("same", F.xxhash64("vector")).groupBy("same", "vector").agg(F.min("id").alias("first"), F.count("id").alias("copies"))
    groups = cut_lineage(groups)
    width, tables = search_plan(groups.count(), threshold, recall)
    marked = cut_lineage(groups.select("first", "vector", "copies").repartition("first")
                         .mapInArrow(_encoded(width, tables), "id long, copies long, dimension int, unit binary, code binary, marks array<int>"))
    keys = ["dimension", "table", "mark"]
    spread = marked.select("dimension", F.posexplode("marks").alias("table", "mark"), "id", "code")
    crowded = (spread.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("id").alias("n")).where(F.col("n") > SPLIT_ROWS)
               .withColumn("parts", F.ceil(F.col("n") / SPLIT_ROWS).cast("int")).drop("n"))
    path = fresh_dir(vectors.sparkSession, "crowded-buckets")  # a written table has a known size, so a small one is joined without a shuffle
    crowded.write.parquet(path)
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    parted = (spread.join(vectors.sparkSession.read.schema(crowded.schema).parquet(path), same, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    order = [*keys, "low", "high"]
    undecided = (parted.select(*keys, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "id", "code")
                 .repartition(*order).sortWithinPartitions(*order)
                 .mapInArrow(_undecided(threshold), "dimension int, table int, mark int, low int, high int, part int, id long"))
    met = (cut_lineage(undecided).join(marked.select("id", "copies", "unit", "marks"), "id").select(*order, "part", "id", "copies", "unit", "marks")
           .repartition(*order).sortWithinPartitions(*order).mapInArrow(_compared(threshold), "a long, b long, links long"))
    met = cut_lineage(met)
    counts = met.where("links > 0").groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    components = connected_components(met.where("b is not null").select("a", "b"))
    known = (groups.join(counts, F.col("first") == F.col("linked"), "left").join(components, F.col("first") == F.col("node"), "left")
             .where("copies > 1 or linked is not null")
             .select("same", F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    return (rows.withColumn("_same", F.xxhash64("vector")).join(known, (F.col("_same") == F.col("same")) & (F.col("vector") == F.col("_vector")), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))
