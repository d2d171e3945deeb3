"""Whitening of embeddings: uncorrelated components of unit variance.

The eigenvectors of the covariance are found incrementally. Every partition
keeps the spectrum (eigenvalues and eigenvectors) of the rows it has seen and
takes in more by centred rank-one updates: each solves the secular equation for
the new eigenvalues, leaving out the directions that the update does not change
(deflation). Rows come in blocks, of which a QR factor with the same scatter is
taken in, so a block costs as many updates as there are dimensions, whatever
its length. Spectra are combined in a tree, again by successive rank-one
updates. A last pass over all rows refines the result (Rayleigh-Ritz): the
covariance in the found directions is summed up over the partitions and its
small eigenproblem gives the components to double precision.

Entries are first put on a grid, ``floor(64 * c) + 1000000``, whose sums are
exact whole numbers, so the mean does not depend on the order of the rows.

Defined results: a vector that is null or empty, or holds a null, a non-finite
number or one beyond 2^40, is left out, as is one whose length is not the most
frequent (of equally frequent lengths, the longest counts). Repeated rows count
and are returned as often as they occur; a null id stays null; other columns are
not read. Components without variance have no rows, so equal vectors alone, or a
single one, give none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.sources.tables import materialize, read_table

COMPONENTS = 32
GRID, SHIFT = 64.0, 1_000_000
LARGEST = 2.0**40
#: Rows whose QR factor is taken in at once.
BLOCK_ROWS = 4096
#: Spectra that one task combines.
COMBINED = 16
#: Directions with less than this share of the largest value count as unchanged, or as without variance.
NEGLIGIBLE = 1e-14
#: Relative change at which a root counts as found.
PRECISION = 4e-15


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` for rising, distinct ``d`` and non-zero ``z``.

    Root i lies between ``d[i]`` and the next entry. It is returned as the index
    of the nearer of the two (its pole) and the distance from it, so differences
    to ``d`` keep their relative precision. All roots are found at once, by steps
    to the root of a simpler equation with the same two nearest poles, or by
    halving the bracket where such a step would leave it.
    """
    n = len(d)
    gap = np.diff(np.append(d, d[-1] + z @ z))
    weight = z * z
    middle = d + gap / 2
    at_middle = 1 + np.sum(weight / (d - middle[:, None]), axis=1)
    row = np.arange(n)
    pole = row + ((at_middle < 0) & (row < n - 1))
    from_pole = d - d[pole][:, None]
    # The bracket of the distance from the pole: the half of the gap that holds the root.
    left = pole == row
    low = np.where(left, np.where(at_middle < 0, gap / 2, 0), -gap / 2)
    high = np.where(left, np.where(at_middle < 0, gap, gap / 2), 0)
    x = (low + high) / 2
    next_row, lower_side = np.minimum(row + 1, n - 1), np.tri(n, dtype=bool)
    for _ in range(80):
        distance = from_pole - x[:, None]
        terms = weight / distance
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The nearest form that has the poles on both sides: c + s / (lower - y) + t / (upper - y).
        squares = terms / distance
        slope, below = squares.sum(axis=1), np.sum(squares, axis=1, where=lower_side)
        lower, upper = distance[row, row], distance[row, next_row]
        c = value - lower * below - upper * (slope - below)
        a, b = (lower + upper) * value - lower * upper * slope, lower * upper * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = x[-1] + lower[-1] + lower[-1] ** 2 * below[-1] / (value[-1] - lower[-1] * below[-1])
        inside = np.isfinite(step) & (step >= low) & (step <= high) & (step != 0)
        new = np.where(inside, step, (low + high) / 2)
        done = np.abs(new - x) <= PRECISION * np.abs(new)
        x = new
        if done.all():
            break
    return pole, x


class Spectrum:
    """Number, mean and scatter of the rows seen so far, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, dims: int):
        self.n = 0
        self.mean = np.zeros(dims)
        self.values = np.zeros(dims)
        self.vectors = np.eye(dims)

    def add_direction(self, v: np.ndarray) -> None:
        """Rank-one update: add ``v v'`` to the scatter."""
        z = self.vectors.T @ v
        order = np.argsort(self.values, kind="stable")
        d, z, q = self.values[order], z[order], self.vectors[:, order]
        size = max(d[-1], z @ z)
        if size == 0:
            return
        # Deflation: of equal eigenvalues one direction takes the whole update, the others stay.
        same = np.flatnonzero(np.diff(d) <= NEGLIGIBLE * size)
        for i in same:
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                c, s = z[i + 1] / length, z[i] / length
                q[:, [i, i + 1]] = q[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, length
        moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > NEGLIGIBLE * size)
        if len(moved):
            part, pole_z = d[moved], z[moved]
            pole, x = secular_roots(part, pole_z)
            # distance[i, j]: entry j less root i.
            distance = part - part[pole][:, None] - x[:, None]
            # The z for which these roots are exact keeps the eigenvectors orthogonal.
            between = part - part[:, None]
            np.fill_diagonal(between, 1.0)
            ratio = -distance / between.T
            exact = np.sqrt(np.abs(np.prod(ratio, axis=0)))
            vectors = np.copysign(exact, pole_z) / distance
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            q[:, moved] = q[:, moved] @ vectors.T
            d[moved] = part[pole] + x
        self.values, self.vectors = d, q

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in a block of rows: their scatter around their own mean, then the distance of the means."""
        mean = rows.mean(axis=0)
        factor = np.linalg.qr(rows - mean, mode="r")
        self._add(len(rows), mean, factor)

    def add_spectrum(self, other: Spectrum) -> None:
        self._add(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)

    def _add(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        for direction in directions:
            self.add_direction(direction)
        if self.n:
            self.add_direction((mean - self.mean) * np.sqrt(self.n * n / (self.n + n)))
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes, dims: int) -> Spectrum:
        numbers = np.frombuffer(raw)
        found = cls(dims)
        found.n, found.mean = int(numbers[0]), numbers[1 : dims + 1]
        found.values, found.vectors = numbers[dims + 1 : 2 * dims + 1].copy(), numbers[2 * dims + 1 :].reshape(dims, dims).copy()
        return found


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors on the grid, less the grid's shift."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            entries = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, np.floor(GRID * entries).reshape(-1, dims)


def _usable(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose vectors can be used, and these vectors' length (0 if there are none)."""
    bad = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST))
    rows = rows.filter((F.size("vector") > 0) & ~bad)
    length = F.size("vector")
    common = rows.groupBy(length.alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    return rows.filter(length == dims), dims


def _grid_sums(rows: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension on the grid, less the shift."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dims, np.int64)
        for _, block in _blocks(batches, dims):
            n += len(block)
            sums += block.astype(np.int64).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"dim": np.arange(-1, dims), "total": np.append(n, sums)})

    parts = rows.select("vector").mapInArrow(add_up, "dim long, total long")
    totals = parts.groupBy("dim").agg(F.sum("total").alias("total")).orderBy("dim").collect()
    return totals[0]["total"], np.array([r["total"] for r in totals[1:]], np.int64)


def _spectrum(rows: DataFrame, dims: int) -> Spectrum:
    """The spectrum of all rows: one per partition, then combined in a tree."""

    def take_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(dims)
        for _, block in _blocks(batches, dims):
            spectrum.add_rows(block)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict({"spectrum": [spectrum.to_bytes()]})

    def combine(group: pa.Table) -> pa.Table:
        first, *others = (Spectrum.from_bytes(raw, dims) for raw in sorted(group.column("spectrum").to_pylist()))
        for other in others:
            first.add_spectrum(other)
        return pa.table({"spectrum": [first.to_bytes()]})

    spectra = materialize(rows.select("vector").mapInArrow(take_in, "spectrum binary"), "spectra")
    left = spectra.count()
    while left > 1:
        left = -(-left // COMBINED)
        dealt = spectra.withColumn("task", F.pmod(F.xxhash64("spectrum"), F.lit(left)))
        spectra = materialize(dealt.groupBy("task").applyInArrow(combine, "spectrum binary"), "spectra")
        left = spectra.count()
    return Spectrum.from_bytes(spectra.first()["spectrum"], dims)


def _covariance(rows: DataFrame, dims: int, centre: np.ndarray, directions: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred rows along the given directions, summed up over the partitions."""
    size = directions.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((size, size)), np.zeros(size)
        for _, block in _blocks(batches, dims):
            along = (block - centre) @ directions
            total += along.T @ along
            sums += along.sum(axis=0)
        values = np.append(total.ravel(), sums)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "total": values})

    parts = rows.select("vector").mapInArrow(add_up, "place long, total double")
    totals = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    values = np.array([r["total"] for r in totals])
    mean = values[size * size :] / n
    return values[: size * size].reshape(size, size) / n - np.outer(mean, mean)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector along the leading components, each scaled to unit variance.

    Returns one row per vector: the id, ``n`` (vectors in all), ``deviation``
    (squared distance from the mean times the square of n, exact; null beyond a
    long), ``whitened`` and ``explained`` (each component's value and share of
    the variance, by falling share) and ``identity_error`` (how far the
    covariance of all whitened values is from the identity).
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows, dims = _usable(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    if not dims:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    n, sums = _grid_sums(rows, dims)
    centre = sums / n
    # Rayleigh-Ritz: the eigenproblem of the covariance seen from the found directions.
    found, _ = np.linalg.qr(_spectrum(rows, dims).vectors[:, ::-1])
    values, turned = np.linalg.eigh(_covariance(rows, dims, centre, found, n))
    values, axes = values[::-1], (found @ turned)[:, ::-1]
    kept = int(np.sum(values[:components] > max(values[0], 0) * NEGLIGIBLE * dims))
    explained = values[:kept] / np.sum(values)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(_covariance(rows, dims, centre, scaled, n) - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, dims):
            size = len(block)
            far = np.abs(block).max() * n + np.abs(sums).max()
            # Whole numbers of any size where a long could overflow.
            whole = block.astype(np.int64).astype(object if far * far * dims > 2.0**62 else np.int64)
            squares = ((whole * n - sums.astype(whole.dtype)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.full(size, n)),
                    pa.array([int(x) if x < 1 << 63 else None for x in squares], pa.int64()),
                    _lists((block - centre) @ scaled),
                    _lists(np.tile(explained, (size, 1))),
                    pa.array(np.full(size, error)),
                ],
                ["id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def _lists(rows: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(bounds, np.ascontiguousarray(rows).ravel())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 leading components of all embeddings, one row per component."""
    found = whiten(read_table(spark, folder, "embeddings"))
    return found.select(
        "vec_id",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"),
        "n",
        "deviation",
        "identity_error",
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "value.whitened",
        "value.explained",
        "identity_error",
    )
