"""Whitening of embedding vectors: turned to their principal components and scaled to unit deviation.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Products X v and X' u
alternate; every new vector is made orthogonal to all earlier ones. The bidiagonal matrix that results is
small, and its singular values and vectors give the deviations and components. Rows stay in Spark: the
vectors on the rows' side are kept as X w, with a short w each, so no state lies with the tasks and a lost
executor only repeats its part of one product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, fresh_dir

STEPS = 64.0
SHIFT = 1_000_000
LARGEST = 9.2e18  # sums beyond this do not fit a long


def as_matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as rows of numbers."""
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(id, x) of all sound vectors, their entries as whole 64ths with a shift.

    Left out are vectors that are null or hold null or non-finite entries, and those of another length than
    the most frequent one (ties: the longest).
    """
    entries = F.transform(F.col(embedding), lambda c: F.try_add(F.floor(c.cast("double") * STEPS), F.lit(SHIFT).cast("long")))
    sound = vectors.where(F.forall(F.col(embedding), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))))
    rows = sound.select(F.col(vec_id).alias("id"), entries.alias("x"))
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (usual["length"] if usual else 0))


def _totals(batches):
    total = None
    for batch in batches:
        if batch.num_rows:
            part = np.r_[batch.num_rows, as_matrix(batch.column(0)).sum(axis=0)]
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"total": [total.tolist()]})


def _centred(n: int, sums: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"block": [((n * as_matrix(batch.column(0)) - sums) / n).tobytes()]})
    return run


@dataclass
class Rows:
    """Centred rows in blocks, each as the bytes of a matrix with ``width`` columns."""
    blocks: DataFrame
    width: int

    def summed(self, part) -> np.ndarray:
        """The sum over all blocks of the numbers that ``part`` gives for each; one short row a task is collected."""
        width = self.width

        def run(batches):
            total = 0.0
            for batch in batches:
                for block in batch.column(0):
                    total = total + part(np.frombuffer(block.as_buffer()).reshape(-1, width))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_pydict({"total": [total.tolist()]})

        return np.sum([r["total"] for r in self.blocks.mapInArrow(run, "total array<double>").collect()], axis=0)


def _unit_outside(basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, float]:
    """What is left of ``vector`` outside the span of ``basis``, as a unit vector, and its length."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    length = float(np.linalg.norm(vector))
    return vector / (length or 1.0), length


def bidiagonalise(rows: Rows, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of the rows and their right singular vectors, as columns.

    Stops when these have converged to double precision, or when as many steps are done as the rows have columns.
    If the steps run out of new directions, they go on from a new random one, so that equal values are all found.
    """
    d, rng = rows.width, np.random.default_rng(seed)
    right, left, images = (np.zeros((d, 0)) for _ in range(3))  # v; w with u = X w; X' u
    upper, beta, scale = np.zeros((d, d)), 0.0, 0.0
    vector, _ = _unit_outside(right, rng.standard_normal(d))
    for k in range(d):
        right = np.c_[right, vector]
        short = vector - beta * left[:, -1] if k else vector
        before = None
        while True:  # X v without its part along earlier u; again if most of it was taken away
            def products(x, short=short, left=left):
                new = x @ short
                return np.r_[(x @ left).T @ new, new @ new, new @ x]
            found = rows.summed(products)
            along, length, image = found[:k], found[k], found[k + 1:]
            short, image = short - left @ along, image - images @ along
            rest = max(length - along @ along, 0.0)
            if before is not None or rest > 0.5 * length or length == 0:
                break
            before = length
        alpha = rest ** 0.5
        scale = max(scale, alpha, beta)
        if alpha <= 1e-13 * scale or alpha == 0:
            alpha, short, image = 0.0, np.zeros(d), np.zeros(d)
        else:
            short, image = short / alpha, image / alpha
        left, images = np.c_[left, short], np.c_[images, image]
        upper[k, k] = alpha
        vector, beta = _unit_outside(right, image - alpha * right[:, -1])
        p, values, q = np.linalg.svd(upper[:k + 1, :k + 1])
        if beta <= 1e-13 * scale:
            if k + 1 < d:
                beta = 0.0
                vector, _ = _unit_outside(right, rng.standard_normal(d))
        elif k + 1 >= wanted and (beta * np.abs(p[-1, :wanted]) <= 1e-15 * values[0]).all():
            break
        if k + 1 < d:
            upper[k, k + 1] = beta
    return values[:wanted], right @ q[:wanted].T


def _whitened(n: int, sums: np.ndarray, components: np.ndarray, deviations: np.ndarray, shares: np.ndarray, error: float):
    many = len(deviations)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            moved = n * as_matrix(batch.column(1)) - sums
            fits = (moved.astype(float) ** 2).sum(axis=1) < LARGEST
            far = np.where(fits[:, None], moved, 0)
            scores = moved / n @ components / deviations
            rows = np.repeat(np.arange(batch.num_rows), many)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(len(rows), n)), pa.array((far * far).sum(axis=1)[rows], mask=~fits[rows]), pa.array(scores.ravel()),
                 pa.array(np.tile(shares, batch.num_rows)), pa.array(np.full(len(rows), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each vector and each of its first ``components`` whitened coordinates.

    Entries are counted in whole 64ths. Means and components are fitted on the distinct vectors, so copies weigh
    nothing. Columns: id; component from 1, by falling deviation; n, the number of distinct vectors; deviation, the exact
    squared distance from the mean times n squared (null if too large for a long); whitened; explained, the component's
    share of the total variance; identity_error, the largest difference between the whitened vectors' covariance and the
    identity. Components without variance are left out, so a table whose vectors are all alike, or an empty one, has no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, vec_id, embedding)
    schema = (f"id {vectors.schema[vec_id].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    distinct = cut_lineage(rows.select("x").distinct())
    totals = [np.array(r["total"]) for r in distinct.mapInArrow(_totals, "total array<long>").collect()]
    n, sums = (int(sum(totals)[0]), sum(totals)[1:]) if totals else (0, np.zeros(0))
    if n < 2 or not len(sums):
        return spark.createDataFrame([], schema)
    path = fresh_dir(spark, "whitening")
    distinct.mapInArrow(_centred(n, sums), "block binary").write.parquet(path)
    fitted = Rows(spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK), len(sums))

    values, axes = bidiagonalise(fitted, min(components, len(sums)))
    real = values > 1e-12 * values[0]
    deviations, axes = values[real] / n ** 0.5, axes[:, real]

    def squares(x):
        turned = x @ axes / deviations
        return np.r_[(x * x).sum(), (turned.T @ turned).ravel()]
    total, *covariance = fitted.summed(squares) / n
    error = np.abs(np.reshape(covariance, (real.sum(), -1)) - np.eye(real.sum())).max()
    fitted.blocks.unpersist()
    return rows.mapInArrow(_whitened(n, sums, axes, deviations, deviations ** 2 / total, float(error)), schema)
