"""Finding benchmark items in documents, edited copies included.

Words take the place of characters. A random walk embeds every window of a text: it
puts out the word it stands on, and moves on or stays as a random bit of that word
says, so that edits shift few of its steps. Windows within a small edit distance thus
agree in most steps. Several samples of steps are hashed for each window of a document,
and looked up among those of the items' windows. Every hit is verified by the exact
edit distance between the item and the place found.

Windows take as many steps as the shortest item has words, at most 16, and fewer only if the
recall asked for needs it, as long windows meet fewer places by chance. They begin at every
word of items and documents, so that each stretch of an item that no edit touches gives
another chance. The number of samples follows from the recall asked for: copies with as
many edits as allowed are made up and looked up until enough of them are found. Items too
short for windows are looked up as they are, word for word.

Documents need no shuffle; items go to the executors in blocks of bounded size, each of
which takes another pass over the documents. Words are stored end to end and compared in
batches of bounded size, so a very long item or text takes no more memory than its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabscope.llm.tokens import Tokens, mix, slices, text_bytes, word_tokens
from tabscope.session import ship_package

MAX_EDITS = 0.2
MIN_RECALL = 0.97
EXACT_BELOW = 8
BLOCK_BYTES = 4 << 20
_STEPS = 16
_LEAST_SAMPLES = 8
_MOST_SAMPLES = 12
_SAMPLED = 5
_SPAN = 0.7
_TRIALS = 2000
_TABLE_BITS = 20
_CELL = 16
_WORDS_AT_ONCE = 200_000


def _sampled_steps(steps: int, samples: int) -> list[np.ndarray]:
    """Steps drawn for each sample, far enough apart that short common phrases alone don't match."""
    rng = np.random.default_rng(7)
    found = []
    while len(found) < samples:
        drawn = np.sort(rng.choice(steps, min(steps, _SAMPLED), replace=False))
        if drawn[-1] - drawn[0] >= min(_SPAN * steps, steps - 1):
            found.append(drawn)
    return found


def embed(words: np.ndarray, steps: int, samples: int) -> list[np.ndarray]:
    """For each sample, a hash of the sampled steps of the walk that begins at each word."""
    samples = _sampled_steps(steps, samples)
    factors = mix(np.arange(1, steps + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.append(words, np.zeros(steps + 1, np.uint64))
    at = np.arange(len(words))
    keys = [np.full(len(words), k, np.uint64) for k in range(len(samples))]
    for step in range(steps):
        word = padded[at]
        value = word * factors[step]
        for key, sample in zip(keys, samples, strict=True):
            if step in sample:
                key += value
        at += ((word >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return keys  # sums of scrambled words times odd numbers are spread well enough


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy of ``words`` with so many words inserted, deleted or replaced at random."""
    for _ in range(edits):
        at, kind = rng.integers(len(words)), rng.integers(3)
        new = rng.integers(1 << 63, size=int(kind > 0), dtype=np.uint64)
        words = np.concatenate([words[:at], new, words[at + (kind < 2):]])
    return words


@cache
def samples_for(size: int, steps: int, max_edits: float, recall: float) -> int:
    """How many samples find that share of the copies of ``size``-word items with the most edits allowed.

    One more than ``_MOST_SAMPLES`` if these don't.
    """
    rng = np.random.default_rng(11)
    items = [rng.integers(1 << 63, size=size, dtype=np.uint64) for _ in range(_TRIALS)]
    copies = [edited(item, int(max_edits * size), rng) for item in items]

    def keys(texts: list[np.ndarray], after: np.ndarray) -> list[np.ndarray]:
        """The keys of all windows, each with its trial's number mixed in."""
        trial = np.repeat(np.arange(_TRIALS), [len(t) + steps for t in texts]).astype(np.uint64)
        words = np.concatenate([x for pair in zip(texts, after, strict=True) for x in pair])
        return [(key ^ mix(trial + np.uint64(1)))[:-steps] for key in embed(words, steps, _MOST_SAMPLES)]

    around = rng.integers(1 << 63, size=(2, _TRIALS, steps), dtype=np.uint64)
    trial = np.repeat(np.arange(_TRIALS), size + steps)[:-steps]
    missed = np.ones(_TRIALS, bool)
    for k, (own, other) in enumerate(zip(keys(items, around[0]), keys(copies, around[1]), strict=True)):
        missed[trial[np.isin(own, other)]] = False
        if missed.mean() <= 1 - recall:
            return k + 1
    return _MOST_SAMPLES + 1


def _walks(sizes: list[int], max_edits: float, recall: float) -> tuple[int, int]:
    """The number of steps and of samples for items of these sizes."""
    # of items with equally many edits the shortest are the hardest to find, and long ones have many chances
    hardest = {int(max_edits * n): n for n in sorted({min(n, 2 * _STEPS) for n in sizes}, reverse=True)}.values()
    for steps in range(min([_STEPS, *hardest]), _SAMPLED, -1):
        samples = max((samples_for(n, steps, max_edits, recall) for n in hardest), default=1)
        if samples <= _MOST_SAMPLES:
            return steps, max(samples, _LEAST_SAMPLES)
    return _SAMPLED, _MOST_SAMPLES


def least_edits(items: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least edit distance of each row's item to any stretch of its place, and where that ends.

    ``sizes`` has the words of each item and must not increase, so the rows still at work
    are always the first ones.
    """
    column = np.arange(places.shape[1] + 1)
    cost = np.zeros((len(places), len(column)), np.int64)
    for i in range(items.shape[1]):
        n = np.searchsorted(-sizes, -i)  # rows whose item has more than i words
        own = cost[:n]
        moved = np.minimum(own[:, 1:] + 1, own[:, :-1] + (places[:n] != items[:n, i, None]))
        own = np.concatenate([np.full((n, 1), i + 1), moved], axis=1) - column
        cost[:n] = np.minimum.accumulate(own, axis=1) + column
    end = cost.argmin(axis=1)
    return cost[np.arange(len(places)), end], end


class ItemIndex:
    """The items of one block with the keys of all their windows, and the short items as they are."""

    def __init__(self, items: list[tuple[object, str]], min_words: int, max_edits: float, recall: float):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        tokens = word_tokens(data, offsets, lower=True)
        words = [tokens.values[a:b] for a, b in zip(tokens.offsets[:-1], tokens.offsets[1:], strict=True)]
        long = [len(w) >= max(min_words, EXACT_BELOW) for w in words]
        self.ids = [i for (i, _), keep in zip(items, long, strict=True) if keep]
        self.words = [w for w, keep in zip(words, long, strict=True) if keep]
        self.size = np.array([len(w) for w in self.words], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.concatenate([*self.words, np.zeros(1, np.uint64)])
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash, the places in ``ids``
        for (i, _), w in zip(items, words, strict=True):
            if max(min_words, 1) <= len(w) < EXACT_BELOW:
                self.short.setdefault(len(w), {}).setdefault(int(_runs(w, len(w))[0]), []).append(len(self.ids))
                self.ids.append(i)
        self.max_edits = max_edits
        self.steps, self.samples = _walks(self.size.tolist(), max_edits, recall)
        keys = [embed(w, self.steps, self.samples) for w in self.words]
        self.keys, self.owner, self.offset = [], [], []
        self.tables = []
        for k in range(self.samples):
            key = np.concatenate([x[k] for x in keys]) if keys else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(self.words)), self.size)
            offset = np.arange(len(owner)) - np.repeat(self.start, self.size)
            order = np.argsort(key, kind="stable")
            self.keys.append(key[order])
            self.owner.append(owner[order])
            self.offset.append(offset[order])
            table = np.zeros((2, 1 << _TABLE_BITS), bool)
            table[0, key >> np.uint64(64 - _TABLE_BITS)] = True
            table[1, key & np.uint64((1 << _TABLE_BITS) - 1)] = True
            self.tables.append(table)

    def find_short(self, tokens: Tokens) -> list[tuple[int, int, int, int, int]]:
        """As ``find``, for the first exact copy of each short item in each text."""
        found = {}
        for n, items in self.short.items():
            runs = _runs(tokens.values, n)
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                text = int(np.searchsorted(tokens.offsets, at, "right")) - 1
                if at + n <= tokens.offsets[text + 1]:
                    for item in items[int(runs[at])]:
                        found.setdefault((text, item), (text, item, at - int(tokens.offsets[text]), n, 0))
        return list(found.values())

    def find(self, tokens: Tokens) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first word, number of words and edit distance of the best place of each item."""
        hits = []
        for k, key in enumerate(embed(tokens.values, self.steps, self.samples) if self.words else []):
            at = np.flatnonzero(self.tables[k][0][key >> np.uint64(64 - _TABLE_BITS)])
            at = at[self.tables[k][1][key[at] & np.uint64((1 << _TABLE_BITS) - 1)]]
            first, last = (np.searchsorted(self.keys[k], key[at], side) for side in ("left", "right"))
            which = np.repeat(np.arange(len(at)), last - first)
            entry = np.arange(len(which)) - np.repeat(np.cumsum(last - first) - last, last - first)
            hits.append(np.stack([self.owner[k][entry], at[which], at[which] - self.offset[k][entry]], axis=1))
        if not hits or not sum(map(len, hits)):
            return []
        item, at, begin = np.concatenate(hits).T
        text = np.searchsorted(tokens.offsets, at, "right") - 1
        cells = np.unique(np.stack([item, text, begin // _CELL], axis=1), axis=0)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        cells = cells[np.argsort(-self.size[cells[:, 0]], kind="stable")]
        while len(cells):
            n = max(_WORDS_AT_ONCE // int(self.size[cells[0, 0]]), 1)
            own, cells = cells[:n], cells[n:]
            words = self.size[own[:, 0]]
            column = np.arange(words[0])
            wanted = self.flat[np.where(column < words[:, None], self.start[own[:, 0], None] + column, -1)]
            most = np.floor(self.max_edits * words).astype(np.int64)
            low, high = tokens.offsets[own[:, 1]], tokens.offsets[own[:, 1] + 1]
            begin = own[:, 2] * _CELL - most
            place = begin[:, None] + np.arange((words + 2 * most).max(initial=0) + _CELL)
            inside = (low[:, None] <= place) & (place < high[:, None])
            found = np.where(inside, tokens.values[np.where(inside, place, 0)], np.uint64(0))
            edits, end = least_edits(wanted, words, found)
            for row in np.flatnonzero(edits <= most):
                (i, t, _), n, stop = own[row], edits[row], end[row]
                if n < best.get((t, i), (most[row] + 1,))[0]:
                    length = stretch_length(self.words[i][::-1], found[row, :stop][::-1])
                    best[t, i] = (int(n), int(begin[row] + stop - length - low[row]), length)
        return [(int(t), int(i), start, length, n) for (t, i), (n, start, length) in sorted(best.items())]


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on, as far as there are so many."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(len(words) - n + 1, 0)
    return sum((words[k:k + count] * factors[k] for k in range(n)), np.zeros(count, np.uint64))


def stretch_length(item: np.ndarray, place: np.ndarray) -> int:
    """How many words of ``place``, from its first one on, are nearest to ``item``."""
    column = np.arange(len(place) + 1)
    cost = column
    for i, word in enumerate(item):
        moved = np.minimum(cost[1:] + 1, cost[:-1] + (place != word))
        cost = np.minimum.accumulate(np.append(i + 1, moved) - column) + column
    return int(cost.argmin())


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Row]]:
    """Items by the block, each of about BLOCK_BYTES at most."""
    items = items.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES) or 1
    for block in range(n):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()


def _indexes(docs: DataFrame, items: DataFrame, item_id: str, item_text: str, min_words: int, max_edits: float, recall: float) -> list:
    ship_package(docs.sparkSession)
    return [docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in block], min_words, max_edits, recall))
            for block in _item_blocks(items, item_id, item_text)]


def _found(column: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        tokens = word_tokens(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower=True)
        for text, *rest in index.find(tokens) + index.find_short(tokens):
            yield i + text, *rest


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", min_words: int = 1,
               max_edits: float = MAX_EDITS, recall: float = MIN_RECALL) -> DataFrame:
    """The benchmark items that each document contains, at their best place.

    A document contains an item if a stretch of it comes within ``max_edits`` times the
    item's words of inserted, deleted or replaced words; A-Z count as a-z. Returns
    ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``edits``.

    At least the share ``recall`` of copies with the most edits allowed is found, and more of
    those with fewer. Items of fewer than ``EXACT_BELOW`` words are found only where they
    occur unchanged, and those of fewer than ``min_words`` aren't searched.
    Null or empty texts contain nothing. Repeated rows, and null or repeated ids, give a
    row for each match. Other columns are ignored.
    """
    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_found(batch["text"], index.value))
                column = lambda k, rows=rows: pa.array([r[k] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(column(0)), pa.array([index.value.ids[r[1]] for r in rows], pa.int64()),
                     column(2), column(3), column(4)], names=["doc_id", "item_id", "first_word", "n_words", "edits"])
        return run

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return reduce(DataFrame.union, (texts.mapInArrow(search(index), "doc_id long, item_id long, first_word long, n_words long, edits long")
                                    for index in _indexes(docs, items, item_id, item_text, min_words, max_edits, recall)))


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", min_words: int = EXACT_BELOW, max_edits: float = MAX_EDITS,
                  recall: float = MIN_RECALL) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text contains none of the items (see ``find_items``).

    Unless ``min_words`` says otherwise, items of a few words condemn no document, as they turn
    up by chance.
    """
    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[r[0] for r in _found(batch[text_col], index.value)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(docs, items, item_id, item_text, min_words, max_edits, recall):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the place and the edits."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
