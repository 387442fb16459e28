"""Nearest neighbours of every point without comparing all pairs.

Space is cut into cells by the medians of a bounded sample. In each round a point visits
the nearest cells that it has not seen, as long as they lie closer than its k-th
neighbour so far. Points and visitors of a cell meet in one task, where small boxes cut
the work again in the same way. Most points are done after their own cell and a few next
to it, so the work grows with the number of points and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col, spread
from tabscope.session import ship_package
from tabscope.sources.tables import checkpoint_root

CELL_ROWS = 20_000
MAX_CELLS = 16_384
_SAMPLE_PER_CELL = 32
_BOX_ROWS = 128
_ROUNDING = 1e-9
_NEAR = "array<struct<d:double,tie:double,nid:long>>"
_NEAR_TYPE = pa.list_(pa.struct([("d", pa.float64()), ("tie", pa.float64()), ("nid", pa.int64())]))


class Boxes(NamedTuple):
    """Corners of boxes that each enclose some points."""

    low: np.ndarray
    high: np.ndarray

    def gaps(self, x: np.ndarray) -> np.ndarray:
        """The distance of each point to each box, 0 inside."""
        total = np.zeros((len(x), len(self.low)))
        for f in range(x.shape[1]):
            value = x[:, f, None]
            total += np.maximum(0, np.maximum(self.low[:, f] - value, value - self.high[:, f])) ** 2
        return np.sqrt(total)


class Cuts(NamedTuple):
    """A tree of cuts through space; a leaf holds the number of its cell instead of a feature."""

    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(x), np.int64)
        open_ = np.flatnonzero(self.right[node] > 0)
        while len(open_):
            at = node[open_]
            over = x[open_, self.feature[at]] >= self.threshold[at]
            node[open_] = np.where(over, self.right[at], at + 1)
            open_ = open_[self.right[node[open_]] > 0]
        return self.feature[node]


def fit_cuts(sample: np.ndarray, cells: int) -> Cuts:
    """Halve the sample along its widest side until about ``cells`` parts are left."""
    size = max(1, len(sample) // max(1, cells))
    feature, threshold, right, found = [], [], [], 0
    todo = [(sample, None)]
    while todo:
        part, parent = todo.pop()
        if parent is not None:
            right[parent] = len(feature)
        spread = np.ptp(part, axis=0) if len(part) else np.zeros(1)
        f = int(np.argmax(spread))
        node = len(feature)
        if len(part) < 2 * size or not spread[f] > 0:
            feature.append(found)
            threshold.append(0.0)
            right.append(0)
            found += 1
            continue
        values = part[:, f]
        cut = np.median(values)
        cut = cut if cut > values.min() else values[values > cut].min()
        feature.append(f)
        threshold.append(float(cut))
        right.append(0)
        todo += [(part[values >= cut], node), (part[values < cut], None)]
    return Cuts(np.array(feature), np.array(threshold), np.array(right))


def box_parts(x: np.ndarray, size: int) -> list[np.ndarray]:
    """Cut points into boxes of at most ``size``, each halved along its widest side."""
    parts, todo = [], [np.arange(len(x))]
    while todo:
        at = todo.pop()
        if len(at) <= size:
            parts.append(at)
            continue
        half = len(at) // 2
        order = np.argpartition(x[at, np.argmax(np.ptp(x[at], axis=0))], half)
        todo += [at[order[half:]], at[order[:half]]]
    return parts


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances, right but for rounding."""
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)


def search_cell(asks: np.ndarray, ask_ids: np.ndarray, bound: np.ndarray, x: np.ndarray, ids: np.ndarray,
                tie: np.ndarray, k: int, slack: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The up to ``k`` nearest of the points ``x`` within each asking point's bound, itself left out.

    Yields places of asking points, of their neighbours in ``x``, and the distances, nearest first.
    """
    size = max(_BOX_ROWS, 2 * (k + 1))  # so that a box of many holds k others
    parts = box_parts(x, size)
    boxes = Boxes(np.array([x[p].min(axis=0) for p in parts]), np.array([x[p].max(axis=0) for p in parts]))
    middle = x.mean(axis=0)
    for some in box_parts(asks, _BOX_ROWS):
        me, mine = asks[some] - middle, ask_ids[some][:, None]
        gap = boxes.gaps(asks[some]) * (1 + slack - _ROUNDING)
        first = np.concatenate([parts[i] for i in np.unique(np.argmin(gap, axis=1))])
        error = _ROUNDING * ((me * me).sum(axis=1) + 1)
        limit = bound[some]
        if len(first) > k:
            d = _squares(me, x[first] - middle)
            d[mine == ids[first]] = np.inf
            limit = np.minimum(limit, np.sqrt(np.maximum(0, np.partition(d, k - 1, axis=1)[:, k - 1]) + error))
        near = np.flatnonzero((gap <= limit[:, None]).any(axis=0))
        if not len(near):
            continue
        place = np.concatenate([parts[i] for i in near])
        d = _squares(me, x[place] - middle)
        if len(place) > k:
            d[mine == ids[place]] = np.inf
            limit = np.minimum(limit, np.sqrt(np.maximum(0, np.partition(d, k - 1, axis=1)[:, k - 1]) + error))
        row, at = np.nonzero(d <= (limit * limit + error)[:, None])
        other = mine[row, 0] != ids[place[at]]
        row, at = row[other], place[at[other]]
        d = np.sqrt(((asks[some[row]] - x[at]) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], tie[at], d, row))
        row, at, d = row[order], at[order], d[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield some[row[best]], at[best], d[best]


def _matrix(column: pa.ChunkedArray | pa.Array, features: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), float).reshape(-1, features)


def _visit(features: int, k: int, slack: float):
    def run(asks: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ask_ids, ids, tie = np.asarray(asks["rid"]), np.asarray(held["of_rid"]), np.asarray(held["of_tie"], float)
        if len(asks) and len(held):
            found += search_cell(_matrix(asks["x"], features), ask_ids, np.asarray(asks["bound"]),
                                 _matrix(held["of_x"], features), ids, tie, k, slack)
        ask, at, d = (np.concatenate(v) for v in zip(*found, strict=True))
        order = np.argsort(ask, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(ask, minlength=len(asks)))).astype(np.int32)
        at = at[order]
        near = pa.StructArray.from_arrays([pa.array(d[order]), pa.array(tie[at]), pa.array(ids[at])], fields=list(_NEAR_TYPE.value_type))
        return pa.table({"rid": asks["rid"], "more": pa.ListArray.from_arrays(pa.array(ends), near).cast(_NEAR_TYPE)})

    return run


def _next_cells(boxes: Boxes, numbers: np.ndarray, features: int, cells: int, slack: float):
    """Add the nearest ``cells`` unseen cells that may hold a closer neighbour."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (4 << 20) // len(boxes.low))
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                seen, bound = np.asarray(part["seen"])[:, None], np.asarray(part["bound"])
                gap = boxes.gaps(_matrix(part["x"], features))
                order = np.argsort(gap, axis=1, kind="stable")
                place = np.arange(len(boxes.low))
                go = (place >= seen) & (place < seen + cells)
                go &= np.take_along_axis(gap, order, axis=1) * (1 + slack - _ROUNDING) <= bound[:, None]
                ends = np.append(0, np.cumsum(go.sum(axis=1))).astype(np.int32)
                visit = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers[order[go]], pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, visit], names=[*part.schema.names, "visit"])

    return run


def _assign(cuts: Cuts, features: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cuts.cells(_matrix(batch["x"], features))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], names=[*batch.schema.names, "cell"])

    return run


def nearest(points: DataFrame, features: list[str], k: int, row_id: str, tie: str, slack: float = 0.0,
            cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest other points of every point, by Euclidean distance.

    Returns ``rid`` and ``near``, a list of (``d``, ``tie``, ``nid``) with the nearest
    first; of equal distances the smaller ``tie``, then the smaller id comes first. With
    ``slack`` 0 the neighbours are exact. Otherwise a cell is skipped unless it lies
    closer than 1 / (1 + slack) of the k-th distance, so no missed neighbour is closer
    than that. ``points`` needs a stable, unique ``row_id`` and no null features. More
    than ``k`` + 1 points in one place should be thinned first, as no cut parts them.
    """
    spark = points.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    width = len(features)
    table = points.select(col(row_id).alias("rid"), col(tie).cast("double").alias("tie"),
                          F.array(*[col(f).cast("double") for f in features]).alias("x"))
    n = table.count()
    # enough cells to keep all cores busy, none of them tiny
    cells = int(min(max(n / cell_rows, spark.sparkContext.defaultParallelism), MAX_CELLS, max(1, n / 500)))
    share = min(1.0, cells * _SAMPLE_PER_CELL / max(1, n))
    drawn = table.select("x").sample(share, seed=11).limit(2 * MAX_CELLS * _SAMPLE_PER_CELL).toArrow()
    cuts = fit_cuts(_matrix(drawn["x"], width), cells)
    held = table.mapInArrow(_assign(cuts, width), "rid long, tie double, x array<double>, cell long").checkpoint()
    edges = held.groupBy("cell").agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(width)]).orderBy("cell").collect()
    if not edges:
        return held.select("rid", F.lit(None).cast(_NEAR).alias("near"))
    corners = np.array([list(r)[1:] for r in edges], float)
    boxes = Boxes(corners[:, :width], corners[:, width:])
    numbers = np.array([r["cell"] for r in edges])
    held = held.select(F.col("cell").alias("of"), F.col("rid").alias("of_rid"), F.col("tie").alias("of_tie"), F.col("x").alias("of_x"))

    schema = f"rid long, x array<double>, near {_NEAR}, seen int, bound double, visit array<long>"
    asking = held.select(F.col("of_rid").alias("rid"), F.col("of_x").alias("x"), F.array().cast(_NEAR).alias("near"),
                         F.lit(0).alias("seen"), F.lit(float("inf")).alias("bound"))
    done, step, tasks = [], 1, 2 * len(edges)
    while True:
        asking = asking.mapInArrow(_next_cells(boxes, numbers, width, step, slack), schema).checkpoint()
        done.append(asking.where(F.size("visit") == 0).select("rid", "near"))
        asking = asking.where(F.size("visit") > 0)
        if asking.isEmpty():
            break
        visits = asking.select("rid", "x", "bound", F.explode("visit").alias("cell"))
        # a stated number of partitions is not merged, so cells are searched side by side
        found = (visits.repartition(tasks, "cell").groupBy("cell").cogroup(held.repartition(tasks, "of").groupBy("of"))
                 .applyInArrow(_visit(width, k, slack), f"rid long, more {_NEAR}"))
        # lists of neighbours are wide, so a task gets a bounded number of them
        found = spread(found, n, ["rid"]).groupBy("rid").agg(F.flatten(F.collect_list("more")).alias("more"))
        near = F.slice(F.array_sort(F.concat("near", "more")), 1, k)
        asking = (asking.join(found, "rid").select("rid", "x", near.alias("near"), (F.col("seen") + F.size("visit")).alias("seen"))
                  .withColumn("bound", F.when(F.size("near") < k, float("inf")).otherwise(F.element_at("near", -1)["d"])))
        step *= 8
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole
