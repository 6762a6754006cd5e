"""Cluster whole-number vectors around centroids, exactly and repeatably.

The nearest centroid is found by progressive search. Vectors and centroids go
through the Walsh-Hadamard transform, which for whole numbers is exact and
multiplies every squared distance by the vector's length. A few coefficients
tell most centroids apart: squared differences are summed from coarse to fine,
and a centroid whose part sum already exceeds another's whole sum is given up.
Those that are left get all coefficients, so no distance is an estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed, unpacked
from ledgerlens.llm.scratch import keep

ADDED = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
SIZE = 64
SCALE = 1024
# Up to this size of component, transforms and squared distances fit in 64 bits. Larger ones are summed as Python's whole numbers.
_FITS = 1 << 20
_LONGEST = 2**63 - 1
# Coefficients added in each step, coarse to fine.
_STEPS = (8, 8, 16, 32)
_ROWS = 20_000


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with the fewest sign changes first."""
    size = rows.shape[1]
    out, half = rows.copy(), 1
    while half < size:
        pairs = out.reshape(len(rows), size // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    signs = np.array([[bin(i & j).count("1") % 2 for i in range(size)] for j in range(size)])
    return out[:, np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first on ties, and its squared distance."""
    if rows.dtype != object and (abs(centroids) > _FITS).any():
        rows = rows.astype(object)
    x, c = transform(rows), transform(centroids.astype(rows.dtype))
    sums = np.zeros((len(rows), len(c)), x.dtype)
    alive = np.ones(sums.shape, bool)
    best = whole = None
    start = 0
    for step in _STEPS:
        stop = start + step
        for k in range(len(c)):
            at = np.flatnonzero(alive[:, k])
            sums[at, k] += ((x[at, start:stop] - c[k, start:stop]) ** 2).sum(axis=1)
        if best is None:  # the whole sum of the one that leads after the first step
            best = sums.argmin(axis=1)
            whole = sums[np.arange(len(x)), best] + ((x[:, stop:] - c[best, stop:]) ** 2).sum(axis=1)
        alive &= sums <= whole[:, None]
        start = stop
    # A row's leader is never given up, so one centroid at least is left; argmax finds the first of the least.
    least = np.where(alive, sums, whole[:, None] + 1).min(axis=1)
    cluster = (alive & (sums == least[:, None])).argmax(axis=1)
    return cluster, least // x.shape[1]


def _whole_numbers(vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Each component as ``floor(SCALE * x)``, a few thousand rows at a time, whose components all fit or all don't."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, SIZE)
    for first in range(0, len(values), _ROWS):
        part = np.floor(SCALE * values[first : first + _ROWS])
        rows = part.astype(np.int64) if (abs(part) <= _FITS).all() else np.array([[int(v) for v in row] for row in part], object)
        yield slice(first, first + len(part)), rows


def _sums(centroids: np.ndarray):
    """Per task and cluster: how many vectors it has, and the sum of each component, in decimal."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            for _, rows in _whole_numbers(batch.column(0)):
                cluster, _distance = nearest(rows, centroids)
                for k in np.unique(cluster):
                    members = rows[cluster == k]
                    count[k] += len(members)
                    total[k] += members.sum(axis=0).astype(object)
        for k in np.flatnonzero(count):
            columns = [pa.array([k], pa.int32()), pa.array([count[k]], pa.int64()), pa.array([[str(v) for v in total[k]]], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "rows", "total"])

    return add


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    parts = vectors.mapInArrow(_sums(centroids), "cluster int, rows long, total array<string>")
    # A vector's components cannot be added up as arrays, so they are added one by one.
    parts = parts.select("cluster", "rows", F.posexplode("total").alias("place", "value"))
    exact = parts.groupBy("cluster", "place").agg(F.sum("rows").alias("rows"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for r in exact.collect():  # one row for each centroid and component
        moved[r.cluster, r.place] = int(r.total) // r.rows
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Add the nearest centroid after ``rounds`` moves of all centroids, and how tight its cluster is.

    Vectors count with each component as ``floor(1024 * x)``. Those that are
    null, have other than 64 components, or hold null or non-finite ones are
    left out. The first centroids are the vectors whose id has the smallest
    SHA-256 after the seed; with fewer vectors there are fewer clusters, and an
    empty table gives an empty result. Rows that repeat an id or a vector each
    count. ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its
    sums over the cluster and over all; what exceeds a long is given as the
    largest one. Components may have 36 digits at most.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) == SIZE) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = packed(vectors.where(F.coalesce(sound, F.lit(False))), id=F.col(id_col), vector=F.col(vector_col))
    plain = rows.select("vector")
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.select(turn.alias("turn"), "vector").orderBy("turn", "vector").limit(clusters).toArrow()
    starts = [[int(v) for v in row] for _, part in _whole_numbers(first["vector"]) for row in part] if len(first) else []
    centroids = np.array(starts, object).reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(plain, centroids)

    @F.arrow_udf("struct<cluster: int, exact: string>")
    def place(vectors: pa.Array) -> pa.Array:
        found = [nearest(part, centroids) for _, part in _whole_numbers(vectors)]
        cluster = np.concatenate([c for c, _ in found]) if found else np.zeros(0, int)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array([str(d) for _, part in found for d in part], pa.string())], ["cluster", "exact"])

    placed = rows.select("row", place("vector").alias("at")).select("row", "at.cluster", F.col("at.exact").cast("decimal(38,0)").alias("exact"))
    placed = keep(placed, "clustered-vectors")
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum("exact").alias("total")).collect()}
    long = lambda x: F.least(x, F.lit(_LONGEST)).cast("long")
    known = [(k, min(total, _LONGEST), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k, total in sorted(sums.items())]
    of = lambda place: F.element_at(F.create_map(*[F.lit(x) for r in known for x in (r[0], r[place])]), F.col("cluster")) if known else F.lit(None)
    return unpacked(
        placed.select(
            "row",
            "cluster",
            long(F.col("exact")).alias("distance"),
            of(1).cast("long").alias("cluster_inertia"),
            F.lit(min(sum(sums.values()), _LONGEST)).cast("long").alias("inertia"),
            of(2).cast("string").alias("centroid_sha256"),
        ),
        *ADDED,
    )
