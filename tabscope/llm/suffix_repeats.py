"""Removal of byte strings that an earlier document already contains.

The suffixes of a collection are put in order column by column: each round inserts
one symbol of every text in front of the suffixes sorted so far, and derives the new
order and the new common prefix lengths of neighbours from those of the round before.
Neighbours with a common prefix of the full window length hold the same string.

Only suffixes around equal anchors can share a window (see ``shared_windows``), so
the collection of a bucket consists of short fragments that are aligned at their
anchors, and takes as many rounds as a fragment has columns, however long texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.shared_windows import Fragments, Windows, covered, cut_repeats
from tabscope.llm.tokens import Tokens, byte_tokens, text_bytes

MIN_BYTES = 50
_PAD = 0xFF  # never occurs in UTF-8


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low + 1 : high + 1] for each pair, where low < high."""
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    table = [values]
    for k in range(int(level.max(initial=0))):
        table.append(table[-1].copy())
        table[-1][:-(1 << k)] = np.minimum(table[-2][:-(1 << k)], table[-2][1 << k:])
    table = np.stack(table)
    return np.minimum(table[level, low + 1], table[level, high + 1 - (1 << level)])


def earlier_strings(fragments: Fragments, window: int) -> np.ndarray:
    """Mark the columns at which a fragment has a window that a smaller document has too."""
    columns = np.ascontiguousarray(fragments.cells.T)
    n = columns.shape[1]
    marked = np.zeros(fragments.cells.shape, bool)
    order = np.arange(n)
    common = np.zeros(n, np.uint8)  # of each suffix with the one sorted before it
    for column in range(len(columns) - 1, -1, -1):
        symbol = columns[column][order]  # the transform: what stands before each sorted suffix
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        after = np.zeros(n, np.uint8)
        same = np.flatnonzero(symbol[1:] == symbol[:-1])
        after[same + 1] = np.minimum(_least_between(common, moved[same], moved[same + 1]), 254) + 1 if len(same) else 0
        order, common = order[moved], after
        if column > len(columns) - window:
            continue
        again = common >= window
        if again.any():
            head = np.flatnonzero(~again)
            run = np.cumsum(~again) - 1
            doc = fragments.doc[order]
            marked[order, column] = doc > np.minimum.reduceat(doc, head)[run]
    start = np.arange(marked.shape[1])
    return marked & (fragments.low[:, None] <= start) & (start <= fragments.high[:, None])


def _cells(data: np.ndarray, tokens: Tokens, at: np.ndarray) -> np.ndarray:
    return data[at]


def _has_earlier(doc: np.ndarray, first: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return doc > first


def _keep(docs: pa.Table, spans: np.ndarray) -> pa.Table:
    data, offsets = text_bytes(docs["text"])
    gone = covered(spans, offsets)
    before = np.zeros(len(gone) + 1, np.int64)
    np.cumsum(gone, out=before[1:])
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    inner = offsets[:-1][offsets[:-1] < len(gone)]
    begins[inner] = gone[inner]
    runs = np.zeros(len(gone) + 1, np.int64)
    np.cumsum(begins, out=runs[1:])
    left = data[~gone].tobytes()
    cuts = offsets - before[offsets]
    return pa.table({"doc_id": docs["doc"], "n_bytes": np.diff(offsets), "n_removed": np.diff(before[offsets]),
                     "n_spans": np.diff(runs[offsets]), "kept": pa.array([left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def remove_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a string that a document with a smaller id contains.

    Strings are ``min_bytes`` long (20 to 120); overlapping ones add up, and all are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes, for every input row.

    A null text counts as empty. A null id counts as larger than all others. Rows with
    equal ids don't remove each other's text. Other columns are ignored.
    """
    gram = min_bytes * 2 // 5
    spec = Windows(byte_tokens, _cells, "u1", _PAD, min_bytes, gram, earlier_strings, _has_earlier)
    return cut_repeats(docs, id_col, text_col, spec, _keep,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings_removed(spark, data_dir: str) -> DataFrame:
    """What remains of each document without the strings that earlier documents contain."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_earlier_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))
