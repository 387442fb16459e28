"""Removal of word passages that occur more than once, by relative Lempel-Ziv parsing.

A bucket's fragments (see ``shared_windows``) form a reference block, indexed by the
hash of every window. Each fragment is parsed against it from left to right: where the
index has another place with the same window, the longest common stretch from there on
is one factor. The next lookup begins with the first window that crosses the factor's
end, since another place of the block may hold that one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.shared_windows import Fragments, Windows, covered, cut_repeats
from tabscope.llm.tokens import BASE, Tokens, mix, powers, slices, text_bytes, word_tokens

MIN_WORDS = 35


def _other_places(fragments: Fragments, window: int) -> np.ndarray:
    """For each fragment and column, a fragment with the same window there, or -1."""
    n, width = fragments.cells.shape
    prefix = np.zeros((width + 1, n), np.uint64)
    np.cumsum((fragments.cells * powers(BASE, width)).T, axis=0, out=prefix[1:])
    start = np.arange(width - window + 1)
    row, column = np.nonzero((fragments.low[:, None] <= start) & (start <= fragments.high[:, None]))
    found = mix(prefix[column + window, row] - prefix[column, row] + column.astype(np.uint64))
    order = np.argsort(found)
    found, row, column = found[order], row[order], column[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(found) else np.zeros(0, np.int64)
    other = row[head]
    second = np.flatnonzero(new[:-1] & ~new[1:])
    other[new] = -1
    other[second] = row[second + 1]
    out = np.full((n, width), -1)
    out[row, column] = other
    return out


def parse(fragments: Fragments, window: int) -> np.ndarray:
    """Mark the windows that long factors of the reference block cover."""
    other = _other_places(fragments, window)
    marked = np.zeros(fragments.cells.shape, bool)
    width = marked.shape[1]
    at = fragments.low.astype(np.int64)
    high = fragments.high.astype(np.int64)
    # windows without any other place are skipped at once
    following = np.where(other >= 0, np.arange(width), width)
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1]
    active = np.arange(len(at))
    while len(active):
        at[active] = following[active, np.minimum(at[active], width - 1)]
        active = active[at[active] <= high[active]]
        here, there = at[active], other[active, at[active]]
        differ = fragments.cells[active] != fragments.cells[there]
        differ &= np.arange(width) >= here[:, None]
        end = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        end = np.minimum(end, np.minimum(high[active], high[there]) + window)
        start = np.arange(width)
        marked[active] |= (here[:, None] <= start) & (start <= (end - window)[:, None])
        at[active] = np.maximum(end - window, here) + 1
        active = active[at[active] <= high[active]]
    return marked


def _cells(data: np.ndarray, tokens: Tokens, at: np.ndarray) -> np.ndarray:
    return tokens.values[at]


def _has_copies(doc: np.ndarray, first: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return copies > 1


def _keep(docs: pa.Table, spans: np.ndarray) -> pa.Table:
    data, offsets = text_bytes(docs["text"])
    words, removed, kept = [], [], []
    spans = np.sort(spans, order="text")
    for i, j in slices(offsets):
        part = data[offsets[i]:offsets[j]]
        tokens = word_tokens(part, offsets[i:j + 1] - offsets[i])
        own = spans[np.searchsorted(spans["text"], i):np.searchsorted(spans["text"], j)].copy()
        own["text"] -= i
        gone = covered(own, tokens.offsets)
        # a kept word goes with one space after it
        size = np.where(gone, 0, tokens.ends - tokens.starts)
        source = np.append(part, np.uint8(32))
        step = size + (size > 0)
        total = np.zeros(len(step) + 1, np.int64)
        np.cumsum(step, out=total[1:])
        line = source[np.minimum(np.arange(total[-1]) + np.repeat(tokens.starts - total[:-1], step), len(part))]
        line[total[1:][size > 0] - 1] = 32
        line, cuts = line.tobytes(), total[tokens.offsets]
        kept += [line[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        words.append(np.diff(tokens.offsets))
        count = np.zeros(len(gone) + 1, np.int64)
        np.cumsum(gone, out=count[1:])
        removed.append(np.diff(count[tokens.offsets]))
    whole = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.table({"doc_id": docs["doc"], "n_words": whole(words), "n_removed": whole(removed),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a passage that begins anywhere else as well.

    Passages are ``min_words`` words long (8 or more) and judged on the input, copies in
    the same document included. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space, for every input row.

    A null text has no words. Repeated rows count as copies of each other. Ids may be
    null and may repeat. Other columns are ignored.
    """
    spec = Windows(word_tokens, _cells, "<u8", 0, min_words, max(2, min_words // 8), parse, _has_copies)
    return cut_repeats(docs, id_col, text_col, spec, _keep, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_removed(spark, data_dir: str) -> DataFrame:
    """What remains of each document without the passages that occur elsewhere too."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2("kept", 256).alias("kept_sha256"))
