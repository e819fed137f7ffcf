"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading directions of the vectors' covariance are found without ever forming
it. A pass over the table multiplies it by a thin block of directions: every task
centres its vectors, multiplies them, and returns one small matrix. A Chebyshev
recurrence over such passes damps the part of the spectrum below the block, so a
few rounds of filtering, orthogonalising and solving the small problem within the
block (Rayleigh-Ritz) are enough. A round ends the search when what each direction
is off from being an eigenvector is down to rounding errors.

The driver holds only matrices of one row per dimension, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table, stage

COMPONENTS = 8
# Directions kept beside the wanted ones; the more, the fewer passes.
GUARDS = 24
DEGREE = 10
ROUNDS = 60
TOLERANCE = 1e-14
# Vectors are whitened as whole numbers, so that their sums are exact.
SCALE, SHIFT = 1024, 100_000
# Entries from here on have no exact whole number.
LARGEST = float(2**42)
STAGED_BYTES = 2**26


def whole_number_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable vectors as whole numbers ``floor(1024 * c) + 100000``: ``vec_id, x``.

    Left out are vectors that are null or empty, that hold null, non-finite or
    huge (2**42 and more) entries, or whose length is not the table's most common one.
    """
    usable = vectors.select("vec_id", F.col(column).cast("array<double>").alias("v")).filter(
        F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size("v") > 0)
    )
    lengths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length, rows = (lengths["n"], lengths["count"]) if lengths else (0, 0)
    x = F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).cast("array<long>")
    numbers = usable.filter(F.size("v") == length).select("vec_id", x.alias("x"))
    return stage(numbers.repartition(1 + rows * length * 8 // STAGED_BYTES), "whole-number-vectors")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """The sum over all batches of vectors of the matrix that ``part`` makes of one."""
    names = [f"c{k}" for k in range(columns)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for x in _matrices(batches):
            found = part(x) if found is None else found + part(x)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), *map(pa.array, found.T)], ["place", *names])

    parts = vectors.select("x").mapInArrow(add_up, ", ".join(["place long", *[f"{name} {kind}" for name in names]]))
    rows = parts.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).orderBy("place").collect()
    return np.array([row[1:] for row in rows])


def leading_directions(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, components: int, guards: int = GUARDS
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit vectors, as columns.

    ``multiply`` returns the covariance times a block of columns.
    """
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, components + guards))))[0]
    image, off_before = multiply(block), np.inf
    for _ in range(ROUNDS):
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.abs(image - block * values)[:, :components].max()
        if off <= TOLERANCE * values[0] or (off < 1e-11 * values[0] and off > off_before / 2):
            return values[:components], block[:, :components]
        off_before = off
        # Eigenvalues from 0 to the block's smallest are damped; those above grow.
        half = max(values[-1], 1e-6 * values[0]) / 2
        before, now = block, image / half - block
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) / half - now) - before
        block = np.linalg.qr(now)[0]
        image = multiply(block)
    raise ArithmeticError(f"directions are still off by {off:.1e} after {ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and an array ``column``. Returns a row for each vector
    and component: ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors
    used), ``deviation`` (squared distance from the mean, times n squared; null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the
    identity).

    :func:`whole_number_vectors` says which vectors are left out. Repeated rows count
    as often as they occur. Directions without variance are no components, so a table
    of equal vectors, a single vector or none gives no rows.
    """
    numbers = whole_number_vectors(vectors, column)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    n = numbers.count()
    sums = total(numbers, lambda x: x.sum(0)[:, None], 1, "long")[:, 0] if n else np.empty(0)
    mean = sums / max(n, 1)
    variance = total(numbers, lambda x: ((x - mean) ** 2).sum(0)[:, None], 1).sum() / n if n else 0
    if not variance:
        return numbers.sparkSession.createDataFrame([], schema)

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return total(numbers, part, block.shape[1]) / n

    values, directions = leading_directions(multiply, len(mean), components)
    found = values > 1e-12 * values[0]
    values, directions = values[found], directions[:, found]
    scaled = directions / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    *gram, white_sum = total(numbers, products, len(values)) / n
    error = float(np.abs(gram - np.outer(white_sum, white_sum) - np.eye(len(values))).max())
    count = len(values)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch]):
                deviation = _squares(x, sums, n)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                        "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        "n": pa.array(np.full(len(x) * count, n)),
                        "deviation": pa.array([d for d in deviation for _ in range(count)], pa.int64()),
                        "whitened": pa.array(((x - mean) @ scaled).ravel()),
                        "explained": pa.array(np.tile(values / variance, len(x))),
                        "identity_error": pa.array(np.full(len(x) * count, error)),
                    }
                )

    return numbers.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(describe, schema)


def _squares(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """The exact sum of ``(n * x - sums) ** 2`` of every row; None beyond 64 bits."""
    if (((x - sums / n) * n) ** 2).sum(1).max() < 2.0**62 and np.abs(x).max() * float(n) < 2.0**62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(d) if d < 2**63 else None for d in exact]


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every row of the embeddings table."""
    return whiten(read_corpus_table(spark, folder, "embeddings"))
