"""Embedding whitening with eigendecompositions that grow row by row.

Every task keeps the eigenvalues and eigenvectors of what it has read.  A new
vector is one centred rank-one update: the new eigenvalues are the roots of a
secular equation, and directions that the update doesn't touch are deflated.  A
block of rows is first folded into at most as many rows as there are dimensions,
with the same scatter.  Spectra of tasks are combined by the same updates, in a
tree.  A last distributed pass projects all vectors on the combined eigenvectors
(Rayleigh-Ritz), which makes these exact to double precision.

Memory and everything sent to the driver are bounded by the square of the number
of dimensions, time by its fourth power for each block of rows; meant for up to a
few hundred dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.rows import stored
from telemetron.session import work_dir
from telemetron.sources.tables import read_table

#: Rows folded into one block before their updates are applied.
BLOCK_ROWS = 4096
#: Numbers of tasks that combine the tasks' results, step by step.
TREE = (64, 8, 1)
#: Halvings that place a root between two poles.
HALVINGS = 60
#: A component with at most this share of all variance has no spread to scale.
NO_SPREAD = 1e-13
EPSILON = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Count, mean, and eigenvalues (rising) and eigenvectors (columns) of the scatter about the mean."""

    count: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0.0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def plus(self, count: float, mean: np.ndarray, rows: np.ndarray) -> Spectrum:
        """With ``count`` more vectors, whose scatter about their ``mean`` is ``rows.T @ rows``."""
        total = self.count + count
        values, vectors = self.values, self.vectors
        for row in (*rows, (mean - self.mean) * np.sqrt(self.count * count / total)):
            values, vectors = rank_one_update(values, vectors, row)
        return Spectrum(total, self.mean + (mean - self.mean) * (count / total), values, vectors)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - root)), and each pole minus each root.

    Poles rise strictly and weights are positive.  Every root lies between two
    poles, or up to the sum of the weights above the last.  It is found as a
    distance from the nearer pole, so that the differences keep their precision.
    """
    gap = np.append(np.diff(poles), weights.sum())
    apart = poles[:, None] - poles
    right = 1 + (weights[:, None] / (apart - gap / 2)).sum(0) < 0
    right[-1] = False
    origin = np.arange(len(poles)) + right
    apart = apart[:, origin]
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, gap / 2)
    high[-1] = gap[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = 1 + (weights[:, None] / (apart - middle)).sum(0) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    middle = (low + high) / 2
    return poles[origin] + middle, apart - middle


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition of ``vectors @ diag(values) @ vectors.T + outer(row, row)``; values rise."""
    share = vectors.T @ row
    length = np.sqrt(share @ share)
    if length == 0:
        return values, vectors
    vectors = vectors.copy()
    tolerance = 8 * EPSILON * max(values[-1], length * length)
    # Deflation: of directions with one eigenvalue, a reflection leaves the row's share to the last.
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    for first, last in zip(np.append(0, edges), np.append(edges, len(values)), strict=True):
        part = share[first:last]
        size = np.sqrt(part @ part)
        if last - first > 1 and size > 0:
            mirror = part.copy()
            mirror[-1] += np.copysign(size, part[-1])
            mirror /= np.sqrt(mirror @ mirror)
            vectors[:, first:last] -= 2 * np.outer(vectors[:, first:last] @ mirror, mirror)
            share[first:last] = 0
            share[last - 1] = -np.copysign(size, mirror[-1])
    # Deflation: directions in which the row has no share keep their eigenvalue and eigenvector.
    touched = np.flatnonzero(np.abs(share) * length > tolerance)
    if not len(touched):
        return values, vectors
    poles, share = values[touched], share[touched]
    roots, apart = secular_roots(poles, share * share)
    # The row's shares that have exactly these roots: the new eigenvectors are orthogonal then.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    share = np.copysign(np.sqrt(np.prod(-apart / between, axis=1)), share)
    turn = share[:, None] / apart
    turn /= np.sqrt((turn * turn).sum(0))
    vectors[:, touched] = vectors[:, touched] @ turn
    values = values.copy()
    values[touched] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        whole = _matrix(batch.column(0), dimensions)
        for first in range(0, len(whole), BLOCK_ROWS):
            yield whole[first:first + BLOCK_ROWS]


def _numbers(name: str, *parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    flat = np.concatenate([np.ravel(part) for part in parts])
    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(flat)], pa.array(flat))], names=[name])


def _combined(results: DataFrame, combine: Callable) -> np.ndarray | None:
    """The tasks' results combined in a tree; one array reaches the driver."""
    for tasks in TREE:
        results = results.repartition(tasks).mapInArrow(combine, results.schema)
    found = results.collect()
    return np.array(found[0][0]) if found else None


def fit_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """The spectrum of all rows of ``vectors``, whose only column holds ``dimensions`` numbers a row."""
    def read(batches):
        spectrum = Spectrum.empty(dimensions)
        for block in _blocks(batches, dimensions):
            mean = block.mean(0)
            spectrum = spectrum.plus(len(block), mean, np.linalg.qr(block - mean, mode="r"))
        if spectrum.count:
            yield from _numbers("spectrum", [spectrum.count], *spectrum[1:])

    def unpacked(row) -> Spectrum:
        return Spectrum(row[0], row[1:1 + dimensions], row[1 + dimensions:1 + 2 * dimensions], row[1 + 2 * dimensions:].reshape(dimensions, -1))

    def combine(batches):
        spectrum = None
        for batch in batches:
            for row in batch.column(0):
                other = unpacked(row.values.to_numpy())
                spectrum = other if spectrum is None else spectrum.plus(
                    other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
        if spectrum is not None:
            yield from _numbers("spectrum", [spectrum.count], *spectrum[1:])
    return unpacked(_combined(vectors.mapInArrow(read, "spectrum array<double>"), combine))


def projected_scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The scatter about ``mean`` of all rows of ``vectors``, projected on the columns of ``basis``."""
    def read(batches):
        scatter = np.zeros((basis.shape[1],) * 2)
        for block in _blocks(batches, len(mean)):
            projected = (block - mean) @ basis
            scatter += projected.T @ projected
        yield from _numbers("scatter", scatter)

    def combine(batches):
        total = None
        for batch in batches:
            part = _matrix(batch.column(0), basis.shape[1] ** 2).sum(0)
            total = part if total is None else total + part
        if total is not None:
            yield from _numbers("scatter", total)
    return _combined(vectors.mapInArrow(read, "scatter array<double>"), combine).reshape((basis.shape[1],) * 2)


class Whitening(NamedTuple):
    """Components (columns, by falling variance) of ``count`` distinct vectors whose exact sums are ``sums``."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None

    def has_spread(self) -> np.ndarray:
        return self.variances > NO_SPREAD * self.total_variance


def fit_whitening(vectors: DataFrame, dimensions: int, components: int) -> Whitening:
    """Fits on every row of ``vectors``, a stored table of distinct arrays of whole numbers."""
    column = vectors.columns[0]
    place = F.posexplode(column).alias("place", "entry")
    sums = vectors.select(place).groupBy("place").agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("sum")).orderBy("place").collect()
    count, sums = vectors.count(), [int(row["sum"]) for row in sums]
    mean = np.array([total / count for total in sums])
    basis, _ = np.linalg.qr(fit_spectrum(vectors, dimensions).vectors)
    variances, turn = np.linalg.eigh(projected_scatter(vectors, mean, basis) / count)
    kept = np.argsort(-variances)[:components]
    model = Whitening(count, np.array(sums, object), mean, (basis @ turn)[:, kept], np.maximum(variances[kept], 0),
                      float(np.maximum(variances, 0).sum()), None)
    spread = model.has_spread()
    if not spread.any():
        return model
    scaled = model.components[:, spread] / np.sqrt(model.variances[spread])
    error = np.abs(projected_scatter(vectors, mean, scaled) / count - np.eye(scaled.shape[1])).max()
    return model._replace(identity_error=float(error))


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every row and component.

    Entries are first rounded down to whole multiples of 1 / ``scale``.  The
    components are fitted on the distinct rounded vectors, ``n`` of them, so
    repeated rows don't count twice.  ``whitened`` is a row's place along the
    component in standard deviations, ``explained`` the component's share of all
    variance, ``identity_error`` the greatest entry by which the covariance of
    the whitened vectors departs from the identity.  ``deviation`` is the squared
    distance from the mean times n * n, in whole numbers.

    Rows whose vector is null, or holds nulls or entries that aren't finite, are
    left out.  Shorter vectors count as ending in zeros.  Rows with null or equal
    ids are rows of their own.  A component without spread (a single distinct
    vector, equal entries) has null in ``whitened``; a ``deviation`` too large
    for a long is null.  No vectors give no rows.  Other columns are not read.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vector_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).alias("id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("x"))
    result = f"id {table.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    dimensions = rows.agg(F.max(F.size("x"))).first()[0]
    if not dimensions:
        return table.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_column)
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("x"))))
    model = fit_whitening(stored(rows.select("x").distinct(), f"{work_dir(table.sparkSession, 'whitening')}/vectors"), dimensions, components)
    width, spread = len(model.variances), model.has_spread()
    scaled = model.components / np.sqrt(np.where(spread, model.variances, 1))
    explained = model.variances / model.total_variance if model.total_variance else None

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            size = len(x)
            rough = ((model.count * (x - model.mean)) ** 2).sum(1)
            deviation = np.zeros(size, np.int64)
            fits = rough < 2.0**63 * (1 - 1e-9)
            if fits.any():
                # Whole numbers wrap on the way but not in the end: the sum fits, so it is exact.
                away = x[fits] * np.int64(model.count) - np.array([(s + 2**63) % 2**64 - 2**63 for s in model.sums], np.int64)
                deviation[fits] = (away * away).sum(1)
            each = np.repeat(np.arange(size), width)
            white = ((x - model.mean) @ scaled).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), size)),
                pa.array(np.full(size * width, model.count)), pa.array(deviation[each], mask=~fits[each]),
                pa.array(white, mask=~np.tile(spread, size)),
                pa.array(np.tile(explained, size)) if explained is not None else pa.nulls(size * width, pa.float64()),
                pa.array([model.identity_error] * (size * width), pa.float64())],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(run, result).withColumnRenamed("id", id_column)


def run_whiten_embeddings(spark, tables_dir: str) -> DataFrame:
    """All stored embeddings along their four strongest components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
