"""Whitening of embeddings by the exact spectrum of their covariance.

Components count as whole numbers, so the scatter matrix of all distinct vectors is an exact
matrix of integers. Spark sums it over all tasks and finds its characteristic polynomial modulo
many primes at once, one in each row. From the polynomial follow the eigenvalues to any precision, and from
these the components. All that reaches the driver grows with the dimension, not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import spectrum
from reelframe.sources.sinks import stage

#: Binary places of the eigenvalues of the scatter matrix.
_PLACES = 64
_LIMB = 20


def _whole_rows(vectors: pa.Array, scale: int, width: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The rows of usable vectors, and these as a matrix of ``floor(scale * x)``."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.flatnonzero(sizes == width if width else sizes > 0)
    if not len(rows):
        return rows, np.empty((0, width or 0), np.int64)
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(flat * scale)
        fits = np.abs(whole) < 2.0**62  # false for NaN, which a null is too
    if width is None:
        bad = np.add.reduceat(~fits, np.cumsum(sizes[rows]) - sizes[rows])
        return rows[bad == 0], np.empty((0, 0), np.int64)
    good = fits.reshape(-1, width).all(1)
    return rows[good], whole.reshape(-1, width)[good].astype(np.int64)


def _pack_rows(matrix: np.ndarray) -> list[bytes]:
    """Each row as bytes of the narrowest integers that hold it; equal rows have equal bytes."""
    out = np.empty(len(matrix), object)
    most = np.maximum(matrix.max(1), ~matrix.min(1)) if len(matrix) else np.empty(0)
    for low, high, kind in ((0, 2**7, "<i1"), (2**7, 2**15, "<i2"), (2**15, 2**31, "<i4"), (2**31, 2**63, "<i8")):
        rows = np.flatnonzero((most >= low) & (most < high))
        data, step = matrix[rows].astype(kind).tobytes(), matrix.shape[1] * np.dtype(kind).itemsize
        out[rows] = [data[k * step:(k + 1) * step] for k in range(len(rows))]
    return out.tolist()


def _unpack_rows(packed: pa.Array, width: int) -> np.ndarray:
    sizes = pc.binary_length(packed).to_numpy(zero_copy_only=False) // width
    out = np.empty((len(packed), width), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        data = b"".join(packed.take(pa.array(rows)).to_pylist())
        out[rows] = np.frombuffer(data, f"<i{size}").reshape(-1, width)
    return out


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of an integer matrix, as exact Python integers."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for low in range(0, len(rows), 2**12):
        block = rows[low:low + 2**12]
        limbs = []
        while True:  # floats multiply limbs of 20 bits exactly
            if np.abs(block).max() <= 2**_LIMB:
                limbs.append(block.astype(np.float64))
                break
            limbs.append((block & 2**_LIMB - 1).astype(np.float64))
            block = block >> _LIMB
        for i, one in enumerate(limbs):
            for j, other in enumerate(limbs):
                total += (one.T @ other).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _sum_cells(width: int):
    """Sums of all vectors and of all products of two dimensions, each in a high and a low part."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width + 1, width + 1), object), 0
        for batch in batches:
            rows = _unpack_rows(batch.column(0), width)
            if len(rows):
                total += exact_products(np.c_[rows, np.ones(len(rows), np.int64)])
                count += len(rows)
        if count:
            values = total[np.triu_indices(width + 1)]
            yield pa.record_batch({"cell": pa.array(np.arange(len(values)), pa.int32()),
                                   "high": pa.array((values >> 60).tolist(), pa.decimal128(38, 0)),
                                   "low": pa.array((values & (1 << 60) - 1).tolist(), pa.decimal128(38, 0))})
    return add


@dataclass
class Whitening:
    """What whitening learned: count and sums of the distinct vectors, and their components."""

    count: int
    sums: list[int]
    #: Unit vectors, one per column, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _learn(spark: SparkSession, distinct: DataFrame, width: int, most: int) -> Whitening:
    cells = (distinct.mapInArrow(_sum_cells(width), "cell int, high decimal(38,0), low decimal(38,0)")
             .groupBy("cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("cell").collect())
    table = np.zeros((width + 1, width + 1), object)
    table[np.triu_indices(width + 1)] = [(int(c.high) << 60) + int(c.low) for c in cells]
    count, sums = table[width, width], table[:width, width]
    products = np.triu(table[:width, :width]) + np.triu(table[:width, :width], 1).T
    scatter = products * count - sums[:, None] * sums  # count squared times the covariance
    trace = int(scatter.trace())
    primes = spectrum.primes_for(2 * spectrum.polynomial_bound(scatter))
    rows = [[int(x) for x in row] for row in scatter]

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.array(rows, object)
        for batch in batches:
            found = [spectrum.polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.record_batch({"prime": batch.column(0), "remainders": pa.array(found, pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
             .mapInArrow(remainders, "prime long, remainders array<long>").collect())
    polynomial = spectrum.join_remainders([r.remainders for r in found], [r.prime for r in found])
    roots = spectrum.largest_roots(polynomial, most, _PLACES) if trace else []
    components = list(spectrum.eigenvectors(scatter, roots, _PLACES))
    return Whitening(count, [int(x) for x in sums], np.array(components, np.float64).reshape(-1, width).T,
                     np.array([float(Fraction(r, count * count << _PLACES)) for r in roots]),
                     np.array([float(Fraction(r, trace << _PLACES)) for r in roots]))


def _whitened(rows: np.ndarray, learned: Whitening) -> np.ndarray:
    centre = np.array([s // learned.count for s in learned.sums], np.int64)
    rest = np.array([float(Fraction(s % learned.count, learned.count)) for s in learned.sums])
    return ((rows - centre) - rest) @ learned.components / np.sqrt(learned.variances)


def _identity_error(distinct: DataFrame, learned: Whitening, width: int) -> float:
    """The largest entry, by amount, of the covariance of all distinct whitened vectors less the identity."""
    size = learned.components.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.c_[_whitened(_unpack_rows(batch.column(0), width), learned), np.ones(len(batch))]
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(np.arange(total.size), pa.int32()), "total": pa.array(total.ravel())})

    cells = distinct.mapInArrow(add, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell")
    total = np.array([c.total for c in cells.collect()]).reshape(size + 1, size + 1) / learned.count
    return float(np.abs(total[:size, :size] - np.outer(total[size, :size], total[size, :size]) - np.eye(size)).max())


def _deviations(rows: np.ndarray, learned: Whitening) -> list[int | None]:
    """Squared distance of each row to the mean, both times the count; None from 2**63 on."""
    n = learned.count
    centre = [s // n for s in learned.sums]
    rest = np.array([s - n * c for s, c in zip(learned.sums, centre)], object)
    near = rows - np.array(centre, np.int64)
    # Whole numbers are added up in 64 bits where they fit.
    fits = len(near) == 0 or int(np.abs(near).max()) * max(n, int(np.abs(near).max())) * rows.shape[1] < 2**63
    wide = near if fits else near.astype(object)
    squares, mixed = (wide * wide).sum(1).astype(object), (wide * (rest.astype(np.int64) if fits else rest)).sum(1).astype(object)
    values = n * n * squares - 2 * n * mixed + int((rest * rest).sum())
    return [x if x < 2**63 else None for x in values.tolist()]


def _apply(learned: Whitening, error: float, width: int, scale: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = learned.components.shape[1]
        for batch in batches:
            chosen, rows = _whole_rows(batch.column(1), scale, width)
            count = len(rows)
            yield pa.record_batch({
                "vec_id": batch.column(0).take(pa.array(np.repeat(chosen, size))),
                "component": pa.array(np.tile(np.arange(1, size + 1), count), pa.int32()),
                "n": pa.array(np.full(count * size, learned.count), pa.int64()),
                "deviation": pa.array(_deviations(rows, learned), pa.int64()).take(pa.array(np.repeat(np.arange(count), size))),
                "whitened": pa.array(_whitened(rows, learned).ravel()),
                "explained": pa.array(np.tile(learned.explained, count)),
                "identity_error": pa.array(np.full(count * size, error))})
    return apply


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Per usable row and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Entries count as ``floor(scale * x)``. The ``n`` distinct vectors are learned from. Components
    are those of the highest variance, ``components`` at most and none without variance, so a
    table of equal vectors gives no rows. ``deviation`` is the squared distance to the mean, both
    times ``n`` (null from 2**63 on). ``whitened`` is the distance to the mean along a component in
    standard deviations, ``explained`` the component's share of all variance, and
    ``identity_error`` says how far the covariance of ``whitened`` over the distinct vectors is from
    the identity.

    Left out are vectors that are null or empty, hold a null, NaN or infinite entry or one beyond
    2**62, or have another length than most (of equally common lengths the greatest counts). Ids
    may be null or repeat. Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, _ = _whole_rows(batch.column(0), scale, None)
            yield pa.record_batch({"width": pc.list_value_length(batch.column(0)).take(pa.array(usable)).cast(pa.int32())})

    commonest = rows.select("vector").mapInArrow(widths, "width int").groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return spark.createDataFrame([], schema)
    width = commonest["width"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"packed": pa.array(_pack_rows(_whole_rows(batch.column(0), scale, width)[1]), pa.binary())})

    distinct = stage(rows.select("vector").mapInArrow(pack, "packed binary").distinct(), "distinct-vectors")
    learned = _learn(spark, distinct, width, components)
    if not learned.components.shape[1]:
        return spark.createDataFrame([], schema)
    return rows.mapInArrow(_apply(learned, _identity_error(distinct, learned, width), width, scale), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each embedding lie along the 16 directions in which embeddings vary most?"""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
