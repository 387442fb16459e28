"""Grouping the spelling variants of a corpus vocabulary.

Words one edit apart agree in a whole half: all before the edit or all behind it. So the
vocabulary is dealt to buckets by halves of words, once by first and once by last halves,
and each bucket is searched by itself. Its words, each closed by a delimiter, form an
index of sorted suffixes in which adding one character to a matched string only narrows
an interval of suffix ranks. A search matches one half exactly and then crosses the other
half with at most one edit. The search from the words' ends runs on an index of reversed
words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.llm.tokens import ranges
from tabscope.session import ship_package
from tabscope.sources.tables import checkpoint_root

MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2
BUCKET_WORDS = 50_000
HALF_WORDS = 20_000
_HELD_WORDS = 500_000
_ASKED_AT_ONCE = 8192
_WORD = re.compile("[A-Za-zÀ-ÿ]+")


def words_as_written(doc_id: int | None, text: str) -> list[str]:
    """The words of a text in their order, lower-cased in A-Z."""
    return _WORD.findall(text.encode("utf-8", "replace").lower().decode())


def words_with_slips(doc_id: int | None, text: str, one_in: int = 97) -> list[str]:
    """As ``words_as_written``, but about one in ``one_in`` different words of a text lacks a character.

    The checksum of ``<doc_id>:<word>`` decides which words and characters, so the
    result is the same in every run.
    """
    words = words_as_written(doc_id, text)
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    slips = {}
    for word in set(words):
        h = crc32(word.encode(), start)
        if h % one_in == 0:
            at = h % len(word)
            slips[word] = word[:at] + word[at + 1:]
    return [slips.get(word, word) for word in words] if slips else words


def _count(words_of, min_length: int):
    def table(total: Counter[str]) -> pa.RecordBatch:
        long = {word: n for word, n in total.items() if len(word) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                total.update(words_of(doc_id, text.as_py() or ""))
                if len(total) > _HELD_WORDS:
                    yield table(total)
                    total = Counter()
        yield table(total)

    return run


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_of=words_as_written,
               min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each ``word`` of at least ``min_length`` characters that occurs ``min_count`` times or more, with its count ``n``."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_count(words_of, min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class SuffixRanks:
    """An index of words in which matched strings are intervals of sorted suffixes.

    Every word is read as a ring closed by a delimiter (code 0). ``extend`` puts one
    character before the matched string.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        size = np.diff(offsets) + 1
        start = np.cumsum(size) - size
        ring = np.zeros(int(size.sum()), np.int64)
        word = np.repeat(np.arange(len(size)), size)
        letters = np.ones(len(ring), bool)
        letters[start + size - 1] = False
        ring[letters] = codes
        following = np.arange(1, len(ring) + 1)
        following[start + size - 1] = start
        rank, span = ring, 1
        jump = following
        while span <= size.max(initial=0):
            _, rank = np.unique(rank * (len(ring) + 1) + rank[jump], return_inverse=True)
            if len(ring) and rank.max() == len(ring) - 1:
                break
            jump, span = jump[jump], span * 2
        order = np.argsort(rank, kind="stable")
        before = np.empty(len(ring), np.int64)
        before[following] = ring
        self.size, self.symbols = len(ring), int(ring.max(initial=0)) + 1
        self.before, self.word = before[order], word[order]
        self.first = np.searchsorted(ring[order], np.arange(self.symbols))
        self.places = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after putting ``symbol`` before each match."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (interval, symbol) by which the intervals can grow, but for the delimiter."""
        narrow = high - low <= self.symbols
        one, all_ = np.flatnonzero(narrow), np.flatnonzero(~narrow)
        width = (high - low)[one]
        pairs = np.unique(np.repeat(one, width) * self.symbols + self.before[ranges(low[one], width)])
        pairs = np.append(pairs, (all_[:, None] * self.symbols + np.arange(self.symbols)).ravel())
        at, symbol = np.divmod(pairs, self.symbols)
        return at[symbol > 0], symbol[symbol > 0]


def near_words(index: SuffixRanks, codes: np.ndarray, offsets: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, indexed word) that differ by one edit behind the query's first ``exact`` characters.

    ``index`` holds reversed words, so that a match grows from a word's start to its end.
    Queries are codes from 1 on; codes that the index lacks match nothing.
    """
    length = np.diff(offsets)
    ask = np.arange(len(length))
    at, edits = np.zeros(len(ask), np.int64), np.zeros(len(ask), np.int64)
    low, high = np.zeros(len(ask), np.int64), np.full(len(ask), index.first[1] if index.symbols > 1 else index.size)
    found = []
    while len(ask):
        done = at == length[ask]
        # at a word's end, the delimiter must follow
        last = np.flatnonzero(done & (edits == 1))
        a, b = index.extend(low[last], high[last], np.zeros(len(last), np.int64))
        hit = b > a
        found.append((ask[last][hit], index.word[a[hit]]))

        step = np.flatnonzero(~done)
        symbol = codes[offsets[ask[step]] + at[step]]
        known = symbol < index.symbols
        a, b = index.extend(low[step[known]], high[step[known]], symbol[known])
        states = [(ask[step[known]], at[step[known]] + 1, edits[step[known]], a, b)]

        free = np.flatnonzero((edits == 0) & (at >= exact[ask]))
        which, symbol = index.choices(low[free], high[free])
        which = free[which]
        a, b = index.extend(low[which], high[which], symbol)
        one = np.ones(len(which), np.int64)
        states.append((ask[which], at[which], one, a, b))  # the other word has one more character
        put = np.flatnonzero(~done[which])
        put = put[codes[offsets[ask[which[put]]] + at[which[put]]] != symbol[put]]
        states.append((ask[which[put]], at[which[put]] + 1, one[put], a[put], b[put]))  # another character
        cut = free[~done[free]]
        states.append((ask[cut], at[cut] + 1, np.ones(len(cut), np.int64), low[cut], high[cut]))  # one character fewer
        ask, at, edits, low, high = (np.concatenate(x) for x in zip(*states, strict=True))
        # the same place is often reached by several edits, as in a run of equal characters
        alive = np.flatnonzero(high > low)
        alive = alive[np.lexsort((low[alive], edits[alive], at[alive], ask[alive]))]
        now = np.stack([ask[alive], at[alive], edits[alive], low[alive], high[alive]])
        new = np.append(True, (now[:, 1:] != now[:, :-1]).any(axis=0))[:len(alive)]
        ask, at, edits, low, high = now[:, new]
    pairs = np.unique(np.concatenate([np.stack(f, axis=1) for f in found]), axis=0) if found else np.zeros((0, 2), np.int64)
    return pairs[:, 0], pairs[:, 1]


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = column.to_pylist()
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return points, np.append(0, np.cumsum([len(w) for w in words])).astype(np.int64)


def _turn(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The codes with every word reversed."""
    size = np.diff(offsets)
    return codes[np.repeat(offsets[1:] + offsets[:-1] - 1, size) - np.arange(len(codes))]


def _search(table: pa.Table) -> pa.Table:
    asked = table.filter(table["asks"])
    # a word comes twice where two of its halves fall into the same bucket
    held = table.filter(pc.invert(table["asks"])).group_by(["word", "n"]).aggregate([])
    points, offsets = _codes(held["word"])
    letters = np.unique(points)
    index = SuffixRanks(_turn(np.searchsorted(letters, points) + 1, offsets), offsets)
    points, offsets = _codes(asked["word"])
    place = np.minimum(np.searchsorted(letters, points), max(0, len(letters) - 1))
    codes = np.where(letters[place] == points, place + 1, len(letters) + 1) if len(letters) else np.ones(len(points), np.int64)
    exact, found = np.asarray(asked["exact"]).astype(np.int64), [np.zeros((2, 0), np.int64)]
    for i in range(0, len(exact), _ASKED_AT_ONCE):
        some = exact[i:i + _ASKED_AT_ONCE]
        query, near = near_words(index, codes, offsets[i:i + len(some) + 1], some)
        found.append(np.stack([query + i, near]))
    query, near = (pa.array(x) for x in np.concatenate(found, axis=1))
    return pa.table({"word": asked["word"].take(query), "near": held["word"].take(near), "near_n": held["n"].take(near)})


def _half_pairs(words: DataFrame, half: Column, other_halves: Column, buckets: int) -> DataFrame:
    """Pairs of words that agree in the first ``half`` characters and differ by one edit behind them."""
    held = words.select("word", "n", F.explode(F.array_distinct(other_halves)).alias("size"))
    held = held.select("word", "n", F.expr("left(word, size)").alias("half"))
    # words with a very common half are split, and those who ask for it ask every part
    parts = held.groupBy("half").agg(F.ceil(F.count("*") / HALF_WORDS).alias("parts")).where("parts > 1")
    bucket = F.pmod(F.xxhash64("half", "part"), F.lit(buckets)).alias("bucket")
    held = (held.join(parts, "half", "left")
            .withColumn("part", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))))
            .select(bucket, F.lit(False).alias("asks"), "word", "n", F.lit(0).alias("exact")))
    asks = (words.select("word", "n", half.alias("exact")).withColumn("half", F.expr("left(word, exact)"))
            .join(parts, "half", "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
            .select(bucket, F.lit(True).alias("asks"), "word", "n", "exact"))
    return (held.union(asks).groupBy("bucket")
            .applyInArrow(_search, "word string, near string, near_n long"))


def near_pairs(words: DataFrame) -> DataFrame:
    """Each ``word`` with every other word (``near``, ``near_n``) that is one inserted, deleted or replaced character away."""
    size = F.length("word")
    buckets = max(1, -(-words.count() // BUCKET_WORDS)) * 2
    spread = max(buckets, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    front = F.floor(size / 2).cast("int")
    others = lambda cut: F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: cut(size + d).cast("int"))
    ahead = _half_pairs(words, front, others(lambda n: F.floor(n / 2)), spread)
    turned = words.select(F.reverse("word").alias("word"), "n")
    behind = (_half_pairs(turned, size - front, others(lambda n: n - F.floor(n / 2)), spread)
              .select(F.reverse("word").alias("word"), F.reverse("near").alias("near"), "near_n"))
    # an edit between equal characters is found from both ends, and two parts of a half may share a bucket
    return ahead.union(behind).distinct()


def variant_groups(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Link each word to its commonest near word and follow the links to a root.

    ``words`` has one row for each ``word`` with its count ``n``. Two words are near when
    they differ by one inserted, deleted or replaced character. A word's ``form`` is the
    near word with the largest count (the smallest word of equal ones), if that is at
    least ``ratio`` times the word's own; else null. ``root`` is the last word reached by
    following forms. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    ``ratio`` must exceed 1, so that forms can't run in circles.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    table = (words.join(near, "word", "left")
             .select("word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(fits, -F.col("best.less")).alias("form_n")).checkpoint())
    links = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # each round doubles the number of forms followed
        after = links.alias("a").join(links.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved")).checkpoint()
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            break
    return (table.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_of=words_as_written,
                      min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO) -> DataFrame:
    """Group the spelling variants of the words of all documents, as ``variant_groups`` does.

    ``words_of(doc_id, text)`` lists the words of a text. Null and empty
    texts have none. Repeated rows count again. Null ids are allowed. Very long texts are
    read whole, one at a time. Other columns are ignored. Without words, no row results.
    """
    return variant_groups(vocabulary(docs, id_col, text_col, words_of, min_length, min_count), ratio)


def document_spellings(spark, data_dir: str) -> DataFrame:
    """Spelling variants in the documents, with slips put in so that there are some."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"), words_of=words_with_slips)
