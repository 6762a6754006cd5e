"""Link vectors that point almost the same way, without comparing all of them in full.

Vectors are turned by a fixed random rotation and cut into blocks of a few
coordinates. The squared distance of two vectors is the sum over the blocks,
so if it is within a limit, some block is within its share of the limit, in
proportion to its width. Each block is joined on its own: its first
coordinates deal the vectors out to cells, and a vector also asks in the
neighbouring cells that its share reaches. Pairs within the share are then
compared by their exact cosine, once, in the first block that brings them together.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import packed, unpacked
from ledgerlens.llm.linking import link
from ledgerlens.llm.scratch import keep
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.sizing import broadcast_if_bounded

ADDED = ("n_links", "component_id", "kept")
BLOCK_WIDTH = 8
# Coordinates of a block that deal vectors out to cells.
AXES = 2
# Vectors of a crowded cell that one task compares with as many others.
LOT = 4096
# Rotated coordinates are rounded to this fraction. Sums of their products are exact, so every task finds the same distances.
_GRAIN = 1 << 20
_SLACK = 1e-5
_CELLS = 1 << 20
_PAIRS = 1 << 18


def _units(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / abs(rows).max(axis=1, keepdims=True)  # squares of the largest and smallest numbers stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class _Blocks:
    """How vectors of one size are rotated and cut, and each block's share of the limit."""

    def __init__(self, size: int, least: float):
        turned, signs = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
        self.rotation = turned * np.sign(np.diag(signs))
        cuts = np.linspace(0, size, max(1, size // BLOCK_WIDTH) + 1).astype(int)
        self.spans = list(itertools.pairwise(cuts))
        self.budgets = [(2 - 2 * least) * (stop - start) / size + _SLACK for start, stop in self.spans]

    def grains(self, units: np.ndarray) -> np.ndarray:
        return np.rint(units @ self.rotation * _GRAIN)

    def cells(self, grains: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(rows, their cell, whether they only ask there)."""
        start, stop = self.spans[block]
        reach = math.sqrt(self.budgets[block])
        at = grains[:, start : min(stop, start + AXES)] / _GRAIN
        number = lambda cell: (cell.astype(np.int64) + _CELLS // 2) @ (_CELLS ** np.arange(cell.shape[1]))
        own = number(np.floor(at / (4 * reach)))
        yield np.arange(len(at)), own, False
        low, high = np.floor((at - reach) / (4 * reach)), np.floor((at + reach) / (4 * reach))
        for corner in itertools.product((False, True), repeat=at.shape[1]):
            cell = number(np.where(corner, high, low))
            # Of two cells, the vectors of the lower one ask. Where low and high agree, one corner speaks for both.
            fresh = (cell > own) & ~(corner & (low == high)).any(axis=1)
            yield np.flatnonzero(fresh), cell[fresh], True


def _dealt(least: float):
    """A row for each vector, block and cell that it belongs to or asks in."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, _Blocks] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                plan = plans.setdefault(int(size), _Blocks(int(size), least))
                grains = plan.grains(_units(rows.column("vector")))
                for block in range(len(plan.spans)):
                    for at, cell, asks in plan.cells(grains, block):
                        some = rows.take(pa.array(at))
                        columns = [pa.array(np.full(len(at), block, np.int32)), pa.array(cell), pa.array(np.full(len(at), asks))]
                        yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, "block", "cell", "asks"])

    return deal


def _close_pairs(grains: np.ndarray, plan: _Blocks, block: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within the block's share that no earlier block brings together."""
    squares = [(grains[:, a:b] ** 2).sum(axis=1) for a, b in plan.spans[: block + 1]]
    limits = [budget * _GRAIN**2 for budget in plan.budgets]
    start, stop = plan.spans[block]
    step = max(1, _PAIRS // max(1, len(right)))
    for first in range(0, len(left), step):
        some = left[first : first + step]
        apart = squares[block][some][:, None] + squares[block][right] - 2 * (grains[some, start:stop] @ grains[right, start:stop].T)
        a, b = np.nonzero(apart <= limits[block])
        a, b = some[a], right[b]
        for k, (low, high) in enumerate(plan.spans[:block]):
            apart = squares[k][a] + squares[k][b] - 2 * (grains[a, low:high] * grains[b, low:high]).sum(axis=1)
            a, b = a[apart > limits[k]], b[apart > limits[k]]
        yield a, b


def _links(least: float):
    """Per tile: how many vectors each one is linked to there, and the first that links lead to."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        key, copies, asks, lot = (table[c].to_numpy() for c in ("key", "copies", "asks", "lot"))
        units = _units(table["vector"].combine_chunks())
        plan, block = _Blocks(units.shape[1], least), table["block"][0].as_py()
        grains = plan.grains(units)
        one, other = table["tile"][0]["a"].as_py(), table["tile"][0]["b"].as_py()
        left, right = np.flatnonzero(lot == one), np.flatnonzero(lot == other)
        links, root = np.zeros(len(key)), np.arange(len(key))
        for a, b in _close_pairs(grains, plan, block, left, right):
            wanted = ~(asks[a] & asks[b]) & ((a < b) | (one != other))
            a, b = a[wanted], b[wanted]
            for first in range(0, len(a), _PAIRS // 16):
                x, y = a[first : first + _PAIRS // 16], b[first : first + _PAIRS // 16]
                alike = (units[x] * units[y]).sum(axis=1) >= least
                x, y = x[alike], y[alike]
                links += np.bincount(x, copies[y], len(key)) + np.bincount(y, copies[x], len(key))
                link(root, x, y)
        found = np.flatnonzero(links)
        return pa.table({"key": key[found], "links": links[found].astype(np.int64), "root": key[root[found]]})

    return compare


def similar_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every vector.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts the others that a vector is linked to,
    ``component_id`` is the smallest id that links lead to, the own one
    included, and the vector with that id is ``kept``. Null, empty and zero
    vectors, those with a null or non-finite component and those without a
    label link with nothing; nor do vectors of different sizes. Equal vectors
    are compared once. Rows that repeat an id each count, and a null id is
    nobody's component. Vectors are told apart by 64-bit hashes.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    label = F.col(label_col)
    # Adding zero makes a negative zero positive, so that equal vectors hash alike.
    key = F.when(F.coalesce(sound & label.isNotNull(), F.lit(False)), F.xxhash64(label, F.transform(vector, lambda x: x + 0)))
    rows = packed(vectors, id=F.col(id_col), label=label, vector=vector, key=key)
    each = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    each = keep(each.withColumn("size", F.size("vector")), "different-vectors")

    kind = {f.name: f.dataType.simpleString() for f in each.schema}
    schema = ", ".join(f"{c} {kind[c]}" for c in ("key", "copies", "label", "vector", "size")) + ", block int, cell long, asks boolean"
    dealt = keep(each.select("key", "copies", "label", "vector", "size").mapInArrow(_dealt(least), schema), "dealt-vectors")
    cell = ["label", "size", "block", "cell"]
    crowds = dealt.groupBy(*cell).agg(F.ceil(F.count("*") / LOT).cast("int").alias("lots"), F.count_if(~F.col("asks")).alias("own"))
    crowds = keep(crowds.where("own > 0").select(*cell, "lots"), "vector-cells")
    dealt = dealt.join(broadcast_if_bounded(crowds, crowds.count(), 96), cell).withColumn("lot", F.pmod(F.xxhash64("key"), "lots").cast("int"))
    # Each lot of a crowded cell meets each other one, and itself, in a tile of their own.
    pairs = F.transform(F.sequence(F.lit(0), F.col("lots") - 1), lambda k: F.struct(F.least("lot", k).alias("a"), F.greatest("lot", k).alias("b")))
    tiles = dealt.withColumn("tile", F.explode(pairs)).select(*cell, "tile", "lot", "asks", "key", "copies", "vector")
    found = keep(tiles.groupBy(*cell, "tile").applyInArrow(_links(least), "key long, links long, root long"), "vector-links")

    linked = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    linked = linked.select(F.col("node").alias("key"), F.col("component").alias("root"))
    others = found.groupBy("key").agg(F.sum("links").alias("links")).join(linked, "key")
    same = each.where("copies > 1").select("key", F.col("copies") - 1)
    totals = others.unionByName(same.toDF("key", "links").withColumn("root", F.lit(None).cast("long")))
    totals = keep(totals.groupBy("key").agg(F.sum("links").alias("links"), F.coalesce(F.max("root"), "key").alias("root")), "link-counts")
    placed = rows.join(broadcast_if_bounded(totals, totals.count(), 64), "key", "left")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    smallest = keep(smallest, "smallest-vectors")
    placed = placed.join(broadcast_if_bounded(smallest, smallest.count(), 64), "root", "left")
    placed = placed.select("row", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component_id"), "id")
    return unpacked(placed.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))), *ADDED)
