"""Whitening of embedding vectors along their strongest principal components.

The covariance matrix is never built. A block Jacobi-Davidson search only asks for its
products with a few vectors at a time. Each product is one Spark job over all embeddings,
in which a task adds up its own rows and sends a matrix of one column per vector; nothing
that grows with the number of rows reaches the driver.

Vectors are fixed-point numbers: long integers, whose sums are exact in any order. The
mean is therefore exact, and rows are centred before anything is multiplied, so that a
common offset of all entries costs no digits.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.session import checkpoint_dir

EPSILON = float(np.finfo(float).eps)
#: Products with the covariance matrix that refine each correction.
INNER_STEPS = 6
#: The search space is cut back to its best part when it has this many vectors for each
#: wanted component.
SPACE = 4
MOST_ROUNDS = 300
#: Components with less than this share of the largest variance are rounding noise.
LEAST_SHARE = 1e-11


@dataclass
class Whitening:
    """What the rows' ``count``, exact ``sums`` per dimension and ``components`` (unit
    columns) with their ``variances`` say about a table of vectors. ``total`` is the
    variance of all dimensions, ``identity_error`` the largest entry by which the whitened
    rows' covariance matrix differs from the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * entry) + offset`` of every entry, as longs. Null for a vector that
    is null or empty, or has an entry that is null, not finite or too large for doubles
    to hold its whole part."""
    usable = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry.cast("double") * scale) < 2.0**53) & ~F.isnan(entry))
    scaled = F.transform(vector, lambda entry: F.floor(entry.cast("double") * scale) + F.lit(offset).cast("long"))
    return F.when(usable & (F.size(vector) > 0), scaled)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on every row of the ``vector`` column (arrays of longs, without null entries).

    The number of dimensions is the length that most vectors have (the larger one in a
    tie); null and other vectors are left out. Repeated rows count each time. Directions
    without variance are no components, so equal vectors give none. Returns None for a
    table without vectors.
    """
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if found is None:
        return None
    size, count = found
    blocks = _stored_blocks(vectors.where(F.size("vector") == size))
    sums = _total(blocks, size, lambda rows: rows.sum(0, keepdims=True), np.int64)[0]

    def centred_total(function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _total(blocks, size, lambda rows: function(centre(rows, count, sums)), np.float64) / count

    total = float(centred_total(lambda rows: np.square(rows).sum(keepdims=True))[0, 0])
    rounding = max(size, math.sqrt(count)) * EPSILON
    variances, axes = largest_eigenpairs(lambda some: centred_total(lambda rows: rows.T @ (rows @ some)), size, components, rounding)
    kept = variances > LEAST_SHARE * max(variances[0], EPSILON)
    variances, axes = variances[kept], axes[:, kept]
    error = 0.0
    if len(variances):
        scaled = axes / np.sqrt(variances)
        whitened = centred_total(lambda rows: (rows @ scaled).T @ (rows @ scaled))
        error = float(np.abs(whitened - np.eye(len(variances))).max())
    return Whitening(count, sums, axes, variances, total, error)


def whitened_rows(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, the coordinate on every component divided by its standard
    deviation, to rows with a ``vector`` of the fitted length; other rows are left out."""
    scaled = fitted.components / np.sqrt(fitted.variances)
    count, sums, size = fitted.count, fitted.sums, len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centre(_matrix(batch.column("vector"), size), count, sums) @ scaled
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*batch.schema.names, "whitened"])

    fitting = vectors.where(F.size("vector") == size)
    schema = fitting.drop("whitened").withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return fitting.drop("whitened").mapInArrow(project, schema)


def centre(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows of longs minus their mean ``sums / count``. The mean's whole part is taken off
    exactly before its fraction is."""
    whole = sums // count
    return (rows - whole) - (sums - whole * count) / count


def largest_eigenpairs(
    times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, rounding: float, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without
    negative eigenvalues that only ``times`` knows: it returns the matrix' product with
    the columns it gets.

    Block Jacobi-Davidson. Every round takes the best approximations that the search space
    holds, locks the leading ones whose residual is ``rounding`` of the largest eigenvalue
    or less, and adds a correction for each of the others to the space.
    """
    wanted = min(wanted, size)
    random = np.random.default_rng(seed)
    locked, locked_values = np.empty((size, 0)), np.empty(0)
    space = np.linalg.qr(random.standard_normal((size, wanted)))[0]
    images = times(space)
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        missing = wanted - len(locked_values)
        residuals = images[:, :missing] - space[:, :missing] * values[:missing]
        largest = max([*locked_values[:1], values[0], 0.0])
        # Only a leading run is locked: a pair further down may yet prove not to be wanted.
        unfinished = np.append(np.linalg.norm(residuals, axis=0) > rounding * largest, True)
        done = int(np.argmax(unfinished))
        locked, locked_values = np.hstack([locked, space[:, :done]]), np.append(locked_values, values[:done])
        if done == missing:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        space, images, values, residuals = space[:, done:], images[:, done:], values[done:], residuals[:, done:]
        missing -= done
        corrections = _corrections(times, np.hstack([locked, space[:, :missing]]), values[:missing], residuals)
        if space.shape[1] + missing > SPACE * wanted:
            space, images = space[:, : 2 * wanted], images[:, : 2 * wanted]
        known = np.hstack([locked, space])
        added = _new_directions(np.hstack([corrections, random.standard_normal((size, 1))]), known)
        space, images = np.hstack([space, added]), np.hstack([images, times(added)])
    raise ArithmeticError(f"{wanted - len(locked_values)} components did not converge in {MOST_ROUNDS} rounds")


def _corrections(times: Callable, known: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions, one for each column, of the matrix minus the column's value,
    restricted to what is orthogonal to ``known``, times the correction = minus residual.
    MINRES steps of all columns share each product with the matrix."""

    def outside(columns: np.ndarray) -> np.ndarray:
        return columns - known @ (known.T @ columns)

    def over(columns: np.ndarray, scale: np.ndarray) -> np.ndarray:
        return np.divide(columns, scale, out=np.zeros_like(columns), where=scale > 0)

    now = outside(-residuals)
    norm = np.linalg.norm(now, axis=0)
    now, before = over(now, norm), np.zeros_like(now)
    solution, step, last_step = (np.zeros_like(now) for _ in range(3))
    cosine, last_cosine, sine, last_sine = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    rest, coupling = norm, np.zeros_like(norm)
    for _ in range(INNER_STEPS):
        image = outside(times(now) - now * values)
        diagonal = (now * image).sum(0)
        image = outside(image - now * diagonal - before * coupling)
        norm = np.linalg.norm(image, axis=0)
        turned = cosine * diagonal - last_cosine * sine * coupling
        pivot = np.hypot(turned, norm)
        new_step = over(now - step * (sine * diagonal + last_cosine * cosine * coupling) - last_step * (last_sine * coupling), pivot)
        last_cosine, last_sine = cosine, sine
        cosine, sine = over(turned, pivot), over(norm, pivot)
        solution += new_step * (cosine * rest)
        rest = -sine * rest
        last_step, step = step, new_step
        before, now, coupling = now, over(image, norm), norm
    return solution


def _new_directions(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``columns`` add to the orthonormal ``known`` ones."""
    lengths = np.linalg.norm(columns, axis=0)
    columns = columns[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):  # the second pass removes what rounding left in the first
        columns = columns - known @ (known.T @ columns)
        axes, weights, _ = np.linalg.svd(columns, full_matrices=False)
        room = known.shape[0] - known.shape[1]
        columns = axes[:, weights > 1e-10 * weights[0]][:, :room]
    return columns


def _stored_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors as one binary block for each Arrow batch, written to the checkpoint
    folder: each product reads them, and unpacking them row by row takes longest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).flatten().to_numpy().tobytes()], pa.binary())], ["block"])

    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/vectors-{uuid.uuid4().hex}"
    vectors.select("vector").mapInArrow(pack, "block binary").write.parquet(folder)
    return spark.read.parquet(folder)


def _total(blocks: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``function`` (a matrix) over all blocks of rows. Tasks add up their blocks,
    then a few tasks add up those sums, and the driver gets one sum from each of them."""

    def add(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in matrices:
            total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([len(total)]), pa.array([total.astype(kind).tobytes()], pa.binary())], ["height", "total"])

    def over_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(function(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size)) for batch in batches for block in batch.column("block"))

    def over_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(_unpacked(row, kind) for batch in batches for row in batch.select(["height", "total"]).to_pylist())

    parts = blocks.mapInArrow(over_rows, "height long, total binary").withColumn("part", F.spark_partition_id())
    groups = math.isqrt(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    summed = parts.repartition(groups, "part").sortWithinPartitions("part").mapInArrow(over_totals, "height long, total binary")
    return sum(_unpacked(row.asDict(), kind) for row in summed.collect())


def _unpacked(row: dict, kind: type) -> np.ndarray:
    return np.frombuffer(row["total"], kind).reshape(row["height"], -1)


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)
