"""Whiten embeddings: project them on the leading eigenvectors of their
covariance and scale each projection to variance 1.

The covariance matrix is never formed. Jacobi-Davidson only needs its product
with a few vectors, which one pass over the distinct vectors gives: every task
centres its rows and adds up its part. A small search space on the driver (some
vectors of the embeddings' dimension) is improved step by step:

1. Rayleigh-Ritz on the search space gives the best approximate eigenvectors.
2. Pairs whose residual is as small as double precision allows are locked.
3. For the others, the projected correction equation is solved roughly by
   MINRES, all of them together, so that a MINRES step is one pass too.
4. The corrections join the search space, which restarts from its best vectors
   when it is full.

Entries are fixed-point numbers (1/64 apart), so equal vectors are found exactly
and sums are whole numbers without rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstseen.sources.tables import stage

STEPS_PER_UNIT = 64
OFFSET = 1_000_000  # keeps fixed-point entries positive
COMPONENTS = 16
GUARDS = 4  # further vectors sought, so that the last component converges fast too
INNER_STEPS = 6
# Residuals count as zero from this share of the largest eigenvalue on.
PRECISION = 32 * np.finfo(float).eps
# Passes in which no residual halves before what is left is taken for rounding.
STALLED = 4
# Directions with a smaller share of the variance than this have none to scale.
LEAST_SHARE = 1e-12
LARGEST_ENTRY = 2.0**31

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """`vec_id` and `x`, the vector in whole steps, of usable rows: those whose
    vector is there, is as long as most, and has no entry that is missing, not
    finite or beyond 2^31."""
    entry = F.col(column).cast("array<double>")
    usable = vectors.select("vec_id", entry.alias("c")).where(
        F.forall("c", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY), F.lit(False))) & (F.size("c") > 0)
    )
    rows = usable.select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS_PER_UNIT) + OFFSET).alias("x"))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return rows.join(length.select("length"), F.size("x") == F.col("length")).drop("length")


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A batch's vectors as rows of whole numbers."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


class Distinct:
    """The distinct vectors: their number `n`, the `sums` of their dimensions
    and products of their covariance with other vectors."""

    def __init__(self, rows: DataFrame):
        self.rows = stage(rows.select("x").distinct(), "distinct-vectors")
        parts = self._added(lambda x: np.append(x.sum(axis=0), len(x)), "long")
        self.sums, self.n = parts[:-1], int(parts[-1]) if len(parts) else 0

    def _added(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Sum over all batches of an array that `part` makes of each."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    own = part(matrix(batch)).ravel()
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

        cells = self.rows.mapInArrow(run, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
        return np.array([r.total for r in sorted(cells.collect())])

    def product(self, block: np.ndarray) -> np.ndarray:
        """The covariance times the columns of `block`: one pass."""
        n, sums = self.n, self.sums

        def part(x: np.ndarray) -> np.ndarray:
            own = centred(x, n, sums)
            return own.T @ (own @ block) / n

        return self._added(part, "double").reshape(block.shape)

    def total_variance(self) -> float:
        n, sums = self.n, self.sums
        return float(self._added(lambda x: np.array([(centred(x, n, sums) ** 2).sum() / n]), "double")[0])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n; the difference is taken before anything is rounded."""
    return (n * x - sums) / n


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Roughly solve `product`(x) = right for each column by `steps` MINRES
    steps, all columns in one product."""
    tiny = np.finfo(float).tiny
    x = np.zeros_like(right)
    norm = np.linalg.norm(right, axis=0)
    v, before = right / np.maximum(norm, tiny), np.zeros_like(right)
    d1, d2 = np.zeros_like(right), np.zeros_like(right)
    beta, left = np.zeros(right.shape[1]), norm
    c1 = c2 = np.ones(right.shape[1])
    s1 = s2 = np.zeros(right.shape[1])
    for _ in range(steps):
        # Lanczos: the next vector of each column's Krylov space.
        w = product(v) - beta * before
        alpha = np.einsum("ij,ij->j", v, w)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        # Rotate the new column of the tridiagonal matrix to upper triangular.
        r3, r2 = s2 * beta, c1 * c2 * beta + s1 * alpha
        r1_open = c1 * alpha - s1 * c2 * beta
        r1 = np.maximum(np.hypot(r1_open, following), tiny)
        c2, s2, c1, s1 = c1, s1, r1_open / r1, following / r1
        d1, d2 = (v - r2 * d1 - r3 * d2) / r1, d1
        x += c1 * left * d1
        left = -s1 * left
        before, v, beta = v, w / np.maximum(following, tiny), following
    return x


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions of `new` that `basis` lacks, orthonormal to it."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 1e-300] / size[size > 1e-300]
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left -= basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenpairs(product: Product, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors
    (columns) of a symmetric positive matrix that only `product` knows."""
    sought = min(dims, wanted + GUARDS)
    most = min(dims, 4 * sought)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(dims, sought)))[0]
    image = product(basis)
    best, stalled = np.inf, 0
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:sought], turn[:, ::-1][:, :sought]
        vectors, images = basis @ turn, image @ turn
        residual = images - vectors * values
        size = np.linalg.norm(residual, axis=0)
        # The others are locked: they stay in the search space as they are.
        open_ = size > PRECISION * max(values[0], np.finfo(float).tiny)
        worst = size[:wanted].max()
        best, stalled = (worst, 0) if worst < best / 2 else (best, stalled + 1)
        rounding = stalled >= STALLED and worst < 1e4 * PRECISION * values[0]
        if not open_[:wanted].any() or rounding:
            return values[:wanted], vectors[:, :wanted]
        if basis.shape[1] == dims:
            # No direction is missing: only rounding of the images is left, which
            # fresh images of the best vectors remove.
            basis = np.linalg.qr(basis @ np.linalg.eigh((small + small.T) / 2)[1][:, ::-1])[0]
            image = product(basis)
            continue
        shift = values[open_]

        def corrected(z: np.ndarray, vectors=vectors, shift=shift) -> np.ndarray:
            z = z - vectors @ (vectors.T @ z)
            z = product(z) - z * shift
            return z - vectors @ (vectors.T @ z)

        new = minres(corrected, -residual[:, open_], INNER_STEPS)
        if basis.shape[1] + new.shape[1] > most and most < dims:
            basis, image = vectors, images
        new = orthonormal(new, basis)[:, : dims - basis.shape[1]]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on each of the leading components, with variance 1.

    Reads `vec_id` and `embedding`; other columns are ignored. The covariance is
    that of the distinct vectors, so copies don't weigh more, but each row with a
    usable vector (see `fixed_point`) gets its rows in the result, repeated ones
    too: `vec_id`, `component` (from 1, by falling variance), `n` (distinct
    vectors), `deviation` (squared distance from the mean times n squared, exact;
    null beyond a long), `whitened`, `explained` (the component's share of the
    variance) and `identity_error` (how far the whitened covariance is from the
    identity at most). There are fewer components where the vectors have fewer
    dimensions or don't vary in them; an empty table, or one of equal vectors,
    gives no rows."""
    rows = stage(fixed_point(vectors), "fixed-point-vectors")
    fitted = Distinct(rows)
    n, sums, dims = fitted.n, fitted.sums, len(fitted.sums)
    total = fitted.total_variance() if n > 1 else 0.0
    values, axes = np.zeros(0), np.zeros((dims, 0))
    error = 0.0
    if total:
        values, axes = leading_eigenpairs(fitted.product, dims, min(components, dims))
        values, axes = values[values > LEAST_SHARE * total], axes[:, values > LEAST_SHARE * total]
        covariance = axes.T @ fitted.product(axes) / np.sqrt(np.outer(values, values))
        error = float(np.abs(covariance - np.eye(len(values))).max())
    scaled, share = axes / np.sqrt(values), values / (total or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(share)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = matrix(batch)
            whole = n * x - sums
            fits = (whole.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((whole * whole).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array((centred(x, n, sums) @ scaled).ravel()),
                    pa.array(np.tile(share, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    schema = rows.select("vec_id").schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), *((c, "double") for c in ("whitened", "explained", "identity_error"))):
        schema = schema.add(name, kind)
    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components, with unit variance."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
