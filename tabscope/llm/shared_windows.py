"""Finding windows of tokens that occur in more than one place of a corpus.

Texts are dealt into blocks by a hash. Every window has an anchor that depends on
its content alone, so equal windows meet in the bucket of their anchor:

1. each task sends the hashes of its anchors to buckets, once for each block;
2. a bucket reports the anchors that occur more than once to their blocks;
3. blocks cut a fragment around each of these and send it to the anchor's bucket, equal
   ones once;
4. a bucket compares its fragments, which ``resolve`` does, and reports spans;
5. blocks receive the spans of their texts, which ``finish`` turns into results.

Only hashes and fragments of repeated text are shuffled besides the texts
themselves, and all of it in packed arrays. Blocks and buckets follow
``spark.sql.shuffle.partitions``, so each stays small if that setting suits the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.tokens import Tokens, anchors, mix, slices, text_bytes
from tabscope.session import ship_package

_LAST = np.iinfo(np.int64).max
_ID = np.uint64((1 << 40) - 1)
_BLOCKS_PER_PARTITION = 4
_ROWS_AT_ONCE = 1 << 14


class Fragments(NamedTuple):
    """Pieces of text laid side by side so that their anchors stand in the same columns.

    Row i holds tokens in columns low[i] to high[i] + window - 1; windows may begin in
    columns low[i] to high[i]. Other cells hold ``pad``, which no text contains. Rows are
    distinct; ``doc`` is the smallest document that has the fragment.
    """

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray
    doc: np.ndarray


class Windows(NamedTuple):
    """What counts as a repeat: tokens, window length, anchor length and the comparison.

    ``resolve`` marks the repeated windows of distinct fragments. ``copied`` says of each copy
    of a fragment, by its document, the first document and the number of copies, whether the
    copies alone make all its windows repeats.
    """

    tokenize: Callable[[np.ndarray, np.ndarray], Tokens]
    cell: Callable[[np.ndarray, Tokens, np.ndarray], np.ndarray]
    dtype: str
    pad: int
    window: int
    gram: int
    resolve: Callable[[Fragments, int], np.ndarray]
    copied: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def blocked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts with a row key and the block that they are dealt to."""
    n = _buckets(docs) * _BLOCKS_PER_PARTITION
    out = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return out.withColumn("key", F.xxhash64("doc", "text")).withColumn("block", F.pmod("key", F.lit(n)).cast("int"))


def _split(by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``by`` with the rows that have it."""
    order = np.argsort(by, kind="stable")
    cuts = np.flatnonzero(np.diff(by[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            yield int(by[rows[0]]), rows


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on: like bytes side by side compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _joined(table: pa.Table, name: str, dtype: str | np.dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x.as_py(), np.uint8).reshape(size, -1).T for x in table[name]]
    return np.concatenate([np.zeros((0, size), np.uint8), *parts]).ravel().view(dtype)


def _place(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each anchor and its 40-bit name in there."""
    return ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32), hashes & _ID


def _anchor_names(spec: Windows, buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("names", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            block = np.asarray(batch["block"]).astype(np.uint64)
            found = []
            for i, j in slices(offsets):
                a = anchors(spec.tokenize(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]), spec.window, spec.gram)
                found.append((a.hash, block[i:j][a.text]))
            if not found:
                continue
            place, name = _place(np.concatenate([x[0] for x in found]), buckets)
            name = (name << np.uint64(24)) | (np.concatenate([x[1] for x in found]) << np.uint64(1))
            rows = []
            for bucket, at in _split(place):
                each, times = np.unique(name[at], return_counts=True)
                rows.append((bucket, _packed(each | (times > 1))))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], schema=schema)

    return run


def _repeated_names(table: pa.Table) -> pa.Table:
    bucket = np.uint64(table["bucket"][0].as_py())
    packed = np.sort(_joined(table, "names", "<u8"))
    name = packed >> np.uint64(24)
    same = name[1:] == name[:-1]
    again = (packed & np.uint64(1)).astype(bool)
    again[1:] |= same
    again[:-1] |= same
    # one entry with its mark set makes the name repeated for all blocks that have it
    packed, name = packed[again], name[again]
    block = ((packed >> np.uint64(1)) & np.uint64((1 << 23) - 1)).astype(np.int32)
    rows = [(b, _packed(np.unique((bucket << np.uint64(40)) | name[at]))) for b, at in _split(block)]
    return pa.table({"block": pa.array([r[0] for r in rows], pa.int32()), "names": pa.array([r[1] for r in rows], pa.binary())})


def _in_order(docs: pa.Table) -> pa.Table:
    """Rows of a block in an order that is the same each time; equal keys are equal rows."""
    return docs.take(pa.array(np.argsort(np.asarray(docs["key"]), kind="stable")))


def _distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for each different one, and for every row which of these it equals."""
    factors = mix(np.arange(1, cells.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    names = np.concatenate([mix((cells[k:k + _ROWS_AT_ONCE] + np.uint64(1)) * factors).sum(axis=1) for k in range(0, len(cells), _ROWS_AT_ONCE)] or [np.zeros(0, np.uint64)])
    _, each, which = np.unique(names, return_index=True, return_inverse=True)
    return each, which


def _cut_fragments(spec: Windows, buckets: int):
    width = 2 * spec.window - spec.gram

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        out = {"bucket": [], "block": [], "rows": [], "cells": []}
        if len(docs) and len(shared):
            block = docs["block"][0].as_py()
            docs = _in_order(docs)
            wanted = np.sort(_joined(shared, "names", "<u8"))
            doc = np.asarray(docs["doc"].fill_null(_LAST))
            data, offsets = text_bytes(docs["text"])
            parts = []
            for i, j in slices(offsets):
                part = data[offsets[i]:offsets[j]]
                tokens = spec.tokenize(part, offsets[i:j + 1] - offsets[i])
                a = anchors(tokens, spec.window, spec.gram)
                if not len(a.text):
                    continue
                place, name = _place(a.hash, buckets)
                name |= place.astype(np.uint64) << np.uint64(40)
                at = np.minimum(np.searchsorted(wanted, name), len(wanted) - 1)
                every = np.flatnonzero(wanted[at] == name)
                for hit in np.array_split(every, len(every) // _ROWS_AT_ONCE + 1):
                    text, first, last = a.text[hit], a.first[hit], a.last[hit]
                    low = first - a.at[hit] + spec.window - spec.gram
                    column = low[:, None] <= np.arange(width)
                    column &= np.arange(width) < (low + last - first + spec.window)[:, None]
                    source = (tokens.offsets[text] + first - low)[:, None] + np.arange(width)
                    cells = np.where(column, spec.cell(part, tokens, np.where(column, source, 0)), np.dtype(spec.dtype).type(spec.pad))
                    each, which = _distinct(cells)
                    rows = np.zeros(len(hit), _ROW)
                    rows["text"], rows["doc"], rows["first"] = i + text, doc[i:j][text], first
                    rows["low"], rows["high"], rows["cells"] = low, low + last - first, which + sum(len(p[2]) for p in parts)
                    parts.append((place[hit], rows, cells[each]))
            if parts:
                place, rows, cells = (np.concatenate([p[k] for p in parts]) for k in range(3))
                for bucket, at in _split(place):
                    own = rows[at]
                    used, own["cells"] = np.unique(own["cells"], return_inverse=True)
                    out["bucket"].append(bucket)
                    out["block"].append(block)
                    out["rows"].append(_packed(own))
                    out["cells"].append(np.ascontiguousarray(cells[used]).tobytes())
        return pa.table({"bucket": pa.array(out["bucket"], pa.int32()), "block": pa.array(out["block"], pa.int32()),
                         "rows": pa.array(out["rows"], pa.binary()), "cells": pa.array(out["cells"], pa.binary())})

    return run


_ROW = np.dtype([("text", "<u4"), ("doc", "<i8"), ("first", "<u4"), ("low", "<u2"), ("high", "<u2"), ("cells", "<u4")])
_SPAN = np.dtype([("text", "<u4"), ("start", "<u4"), ("end", "<u4")])


def _compare(spec: Windows):
    width = 2 * spec.window - spec.gram

    def run(table: pa.Table) -> pa.Table:
        rows = _joined(table, "rows", _ROW)
        cells = np.frombuffer(b"".join(x.as_py() for x in table["cells"]), spec.dtype).reshape(-1, width)
        counts = np.array([len(x.as_py()) for x in table["rows"]]) // _ROW.itemsize
        held = np.array([len(x.as_py()) for x in table["cells"]]) // (width * cells.itemsize)
        block = np.repeat(np.asarray(table["block"]), counts)
        each, which = _distinct(cells)
        which = which[rows["cells"] + np.repeat(np.cumsum(held) - held, counts)]
        low, high, doc = np.zeros(len(each), np.int64), np.zeros(len(each), np.int64), np.full(len(each), _LAST)
        low[which], high[which] = rows["low"], rows["high"]
        np.minimum.at(doc, which, rows["doc"])
        marked = spec.resolve(Fragments(cells[each], low, high, doc), spec.window)
        whole = spec.copied(rows["doc"], doc[which], np.bincount(which)[which])
        rest = np.flatnonzero(~whole & marked.any(axis=1)[which])
        edge = np.diff(np.pad(marked[which[rest]], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        whole = np.flatnonzero(whole)
        row, begin = np.append(whole, rest[row]), np.append(rows["low"][whole], begin)
        end = np.append(rows["high"][whole] + 1, np.nonzero(edge == -1)[1])
        spans = np.zeros(len(row), _SPAN)
        shift = rows["first"][row].astype(np.int64) - rows["low"][row]
        spans["text"], spans["start"], spans["end"] = rows["text"][row], shift + begin, shift + end - 1 + spec.window
        out = [(b, _packed(spans[at])) for b, at in _split(block[row])]
        return pa.table({"block": pa.array([r[0] for r in out], pa.int32()), "spans": pa.array([r[1] for r in out], pa.binary())})

    return run


def covered(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A mark for each token that a span covers; ``offsets`` has where each text begins."""
    n = int(offsets[-1])
    base = offsets[spans["text"]]
    steps = np.bincount(base + spans["start"], minlength=n + 1) - np.bincount(base + spans["end"], minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def cut_repeats(docs: DataFrame, id_col: str, text_col: str, spec: Windows,
                finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Mark repeated windows and let ``finish`` make a result row of each text.

    ``finish`` gets a block's texts (``doc``, ``text``) and their spans, whose
    ``text`` counts the rows of the block. ``schema`` names its columns.
    """
    ship_package(docs.sparkSession)
    buckets = _buckets(docs)
    texts = blocked(docs, id_col, text_col)
    names = texts.select("block", "text").mapInArrow(_anchor_names(spec, buckets), "bucket int, names binary")
    shared = names.groupBy("bucket").applyInArrow(_repeated_names, "block int, names binary")
    pieces = (texts.groupBy("block").cogroup(shared.groupBy("block"))
              .applyInArrow(_cut_fragments(spec, buckets), "bucket int, block int, rows binary, cells binary"))
    spans = pieces.groupBy("bucket").applyInArrow(_compare(spec), "block int, spans binary")

    def last(left: pa.Table, right: pa.Table) -> pa.Table:
        return finish(_in_order(left), _joined(right, "spans", _SPAN))

    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(last, schema)
