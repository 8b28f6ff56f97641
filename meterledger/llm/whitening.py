"""Project vectors on the main directions of their spread, each scaled to variance 1.

The directions are the eigenvectors of the covariance with the greatest
eigenvalues, found by subspace iteration.  The covariance itself is never
formed: a pass over the vectors multiplies it with a block of a few dozen
columns, and its tasks return sums as small as that block.

A round applies a Chebyshev polynomial of the covariance to the block, one pass
for each degree.  The polynomial stays below 1 between 0 and the least value
seen in the block and grows steeply beyond, so it damps all directions that are
not wanted.  Then the columns are made orthogonal (QR), and the eigenvectors of
the covariance within their span are taken (Rayleigh-Ritz).  Rounds end when the
residuals certify the result: an eigenvalue of the covariance is as near to each
value as its residual is long.

Vectors are lists of whole numbers, ``floor(scale * entry) + shift``, so sums are
exact and each vector is centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.shipping import ship_package
from meterledger.sources.sinks import scratch_path

# Columns of the block beyond the wanted ones: more of them make rounds fewer.
EXTRA = 24
DEGREE = 8
# Residuals relative to the greatest eigenvalue at which the result is certified.
TOLERANCE = 1e-13
ROUNDS = 60
# Vectors multiplied together in a task.
ROWS = 8192
# Tasks that add up the sums of all others.
ADDERS = 8


@dataclass
class Whitening:
    """What ``fit`` finds: the exact sums of ``count`` vectors, and the directions as columns with their variances."""

    count: int
    sums: np.ndarray
    total: float
    values: np.ndarray
    directions: np.ndarray
    residual: float = 0.0
    passes: int = 0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; the difference is exact until the division."""
        return (self.count * x - self.sums) / self.count

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.values)


def whole_vectors(embeddings: DataFrame, vector_col: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Rows with a vector of finite entries, and the vector as whole numbers in ``x``.

    Vectors that are null, empty or hold a null or non-finite entry are left out.
    """
    entry = f"CAST(floor({scale}D * CAST(c AS DOUBLE)) AS BIGINT) + {shift}L"
    finite = f"forall({vector_col}, c -> c IS NOT NULL AND abs(CAST(c AS DOUBLE)) < DOUBLE('Infinity') AND NOT isnan(c))"
    return embeddings.where(f"size({vector_col}) > 0 AND {finite}").withColumn("x", F.expr(f"transform({vector_col}, c -> {entry})"))


def matrices(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of a bounded number of rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    for row in range(0, len(flat), ROWS):
        yield flat[row:row + ROWS]


def add_up(vectors: DataFrame, dimensions: int, product: Callable[[np.ndarray], np.ndarray], rows: int, kind: type = np.float64) -> np.ndarray:
    """Sum of ``product`` of all vectors, a matrix of ``rows`` rows.

    Every task returns one matrix, cut into bands; a few tasks add up the bands.
    """
    bands = min(ADDERS, rows)
    edges = np.linspace(0, rows, bands + 1).astype(int)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in matrices(batch["x"], dimensions):
                own = product(x)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(bands), pa.int32()), pa.array([total[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["band", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for band, sums in zip(batch["band"].to_pylist(), batch["sums"]):
                own = np.frombuffer(sums.as_buffer(), dtype=kind)
                totals[band] = totals[band] + own if band in totals else own
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["band", "sums"])

    schema = "band int, sums binary"
    found = vectors.select("x").mapInArrow(partial, schema).repartition(bands, "band").mapInArrow(merge, schema).collect()
    return np.concatenate([np.frombuffer(r.sums, dtype=kind) for r in sorted(found, key=lambda r: r.band)]).reshape(rows, -1)


def chebyshev(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, bound: float, top: float) -> np.ndarray:
    """The block under a polynomial that is small from 0 to ``bound`` and 1 at ``top``.

    ``product`` is the covariance times the block.  The scaled recurrence keeps numbers near 1.
    """
    half = bound / 2
    sigma = first = half / (top - half)
    before, now = block, (product - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * following / half * (multiply(now) - half * now) - sigma * following * before
        sigma = following
    return now


def fit(vectors: DataFrame, components: int = 8, seed: int = 7) -> Whitening:
    """Find the main directions of the column ``x`` of equally long vectors.

    Returns at most ``components`` directions, and fewer where the vectors have
    fewer dimensions or lie in a smaller space.
    """
    sizes = vectors.agg(F.max(F.size("x")).alias("most"), F.min(F.size("x")).alias("least"), F.count(F.lit(1)).alias("count")).first()
    if not sizes["count"]:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))
    dimensions, count = sizes["most"], sizes["count"]
    if sizes["least"] != dimensions:
        raise ValueError(f"vectors have from {sizes['least']} to {dimensions} entries")
    sums = add_up(vectors, dimensions, lambda x: x.sum(axis=0, keepdims=True).T, dimensions, np.int64).ravel()
    found = Whitening(count, sums, 0.0, np.zeros(0), np.zeros((dimensions, 0)))
    centred = found.centred

    def multiply(block: np.ndarray) -> np.ndarray:
        """The covariance times the block, in one pass over the vectors."""
        def product(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)
        found.passes += 1
        return add_up(vectors, dimensions, product, dimensions) / count

    found.total = float(add_up(vectors, dimensions, lambda x: np.square(centred(x)).sum(axis=0)[:, None], dimensions).sum()) / count
    width = min(dimensions, components + EXTRA)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, width)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        product = multiply(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = slice(0, min(components, width))
        found.residual = float(np.linalg.norm(product[:, wanted] - block[:, wanted] * values[wanted], axis=0).max())
        # Rounding can keep residuals just above the tolerance; they then no longer fall.
        if found.residual <= TOLERANCE * values[0] or found.residual <= 1e3 * TOLERANCE * values[0] and found.residual > best / 2:
            break
        best = min(best, found.residual)
        block = np.linalg.qr(chebyshev(multiply, block, product, values[-1], values[0]))[0]
    else:
        raise ArithmeticError(f"residuals are still {found.residual} after {ROUNDS} rounds")
    some = np.flatnonzero(values[wanted] > 1e-12 * max(found.total, 1e-300))
    signs = np.sign(block[np.abs(block).argmax(axis=0), np.arange(width)])
    found.values, found.directions = values[some], (block * signs)[:, some]
    return found


def whiten(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each usable vector and direction: ``id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``component`` counts from 1 by falling variance, and ``n`` is the number of
    vectors.  ``deviation`` is the sum of ``(n * x - sums)`` squared, exact, and
    null beyond 64 bits.  ``explained`` is the direction's share of all variance.
    ``identity_error`` is the largest difference between the covariance of the
    results and the identity matrix.  Vectors of different length are an error.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "vectors")
    whole_vectors(embeddings, vector_col).select(F.col(id_col).alias("id"), "x").write.parquet(folder)
    vectors = spark.read.parquet(folder)
    model = fit(vectors, components)
    width, dimensions = len(model.values), len(model.sums)
    error = 0.0
    if width:
        def spread(x: np.ndarray) -> np.ndarray:
            w = model.project(x)
            return w.T @ w
        error = float(np.abs(add_up(vectors, dimensions, spread, width) / model.count - np.eye(width)).max())
    explained = model.values / model.total if width else model.values

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for x in matrices(batch["x"], dimensions):
                far = model.count * x - model.sums
                # Products that pass 64 bits wrap around, which the estimate in floating point shows.
                deviation, known = np.square(far).sum(axis=1), np.square(far.astype(float)).sum(axis=1) < 2.0 ** 63
                own = np.repeat(np.arange(len(x)), width)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(x)).take(pa.array(own)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(deviation[own], mask=~known[own]), pa.array(model.project(x).ravel()), pa.array(np.tile(explained, len(x)))],
                    names=["id", "component", "deviation", "whitened", "explained"])
                row += len(x)

    kind = vectors.schema["id"].dataType.simpleString()
    out = vectors.mapInArrow(apply, f"id {kind}, component int, deviation long, whitened double, explained double")
    return out.select("id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained",
                      F.lit(error).alias("identity_error"))
