"""Keeping documents that pass a set of quality rules, cheapest and strictest rules first.

A rule looks at the bytes of several texts and says which of them to reject. On a
sample, every rule is timed and its rejections are counted. The cascade then runs the
rules by rejections per second, each over the texts that all earlier ones let pass. The
order changes the cost alone: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.tokens import byte_tokens, mix, ranges, running, slices, span_hash, text_bytes, window_hash, word_tokens
from tabscope.session import ship_package

MIN_WORDS = 50
REPEAT_PERCENT = 50
SAMPLE_ROWS = 4000
_WINDOW = 3
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _bytes_in(b"#*$%&|<>")
_SPACE = _bytes_in(b" \t\n\v\f\r")
_UPPER = _bytes_in(bytes(range(65, 91)))
_LETTER = _bytes_in(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_BULLET = _bytes_in(b"*-")


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks are set in each text."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[offsets])


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its text has an equal one, and whether an earlier one."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_equal, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return any_equal, earlier


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that has a word; lines end at a line feed."""
    size = np.diff(offsets)
    first = offsets[:-1][size > 0]
    start = np.union1d(first, np.setdiff1d(np.flatnonzero(data == 10) + 1, offsets, assume_unique=True))
    end = np.append(start[1:], len(data))[:len(start)]
    end = end - ((end > start) & (data[end - 1] == 10))
    solid = np.append(0, np.cumsum(~_SPACE[data]))
    full = solid[end] > solid[start]
    start, end = start[full], end[full]
    return start, end, np.searchsorted(offsets, start, "right") - 1


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows of each text."""
    n = len(offsets) - 1
    words = word_tokens(data, offsets)
    n_words = np.diff(words.offsets)
    count = np.maximum(0, n_words - _WINDOW + 1)
    start = ranges(words.offsets[:-1], count)
    found, _ = _repeated(window_hash(words.values, _WINDOW)[start], np.repeat(np.arange(n), count))
    covered = np.zeros(len(words.values), bool)
    for step in range(_WINDOW):
        covered[start[found] + step] = True
    begin, end, text = lines(data, offsets)
    _, earlier = _repeated(span_hash(running(byte_tokens(data, offsets).values), begin, end), text)
    return {
        "n_words": n_words,
        "word_chars": per_text(~_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text[earlier], minlength=n),
        "n_repeat_words": per_text(covered, words.offsets),
    }


class Rule(NamedTuple):
    """A named test: given bytes and text offsets, it tells which texts to reject."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    solid = ~_SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    start[first] = solid[first]
    return start


def many_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than one symbol of ``#*$%&|<>`` for ten words."""
    return 10 * per_text(_SYMBOL[data], offsets) > per_text(_word_starts(data, offsets), offsets)


def mostly_capitals(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than half of the letters are capitals A-Z."""
    return 2 * per_text(_UPPER[data], offsets) > per_text(_LETTER[data], offsets)


def few_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Fewer than half of the bytes outside white space belong to letters."""
    return 2 * per_text(_LETTER[data], offsets) < per_text(~_SPACE[data], offsets)


def odd_word_length(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of plain ASCII texts have under 2 or over 15 characters on average."""
    words = per_text(_word_starts(data, offsets), offsets)
    chars = per_text(~_SPACE[data], offsets)
    plain = 10 * per_text(data > 127, offsets) < chars
    return plain & ((chars < 2 * words) | (chars > 15 * words))


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """More than half of the lines repeat an earlier line of the text."""
    begin, end, text = lines(data, offsets)
    _, earlier = _repeated(span_hash(running(byte_tokens(data, offsets).values), begin, end), text)
    n = len(offsets) - 1
    return 2 * np.bincount(text[earlier], minlength=n) > np.bincount(text, minlength=n)


def list_or_teaser(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Over nine tenths of the lines are list items, or over three tenths break off with three dots."""
    begin, end, text = lines(data, offsets)
    n = len(offsets) - 1
    total = np.bincount(text, minlength=n)
    bullets = np.bincount(text[_BULLET[data[begin]]], minlength=n)
    tail = (end - begin >= 3) & (data[end - 1] == 46) & (data[end - 2] == 46) & (data[np.maximum(end - 3, 0)] == 46)
    return (10 * bullets > 9 * total) | (10 * np.bincount(text[tail], minlength=n) > 3 * total)


RULES = (Rule("many_symbols", many_symbols), Rule("mostly_capitals", mostly_capitals), Rule("few_letters", few_letters),
         Rule("odd_word_length", odd_word_length), Rule("repeated_lines", repeated_lines),
         Rule("list_or_teaser", list_or_teaser))


def _measure(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            spent, rejected = [], []
            for rule in rules:
                begin = time.process_time()
                rejected.append(int(rule.rejects(data, offsets).sum()))
                spent.append(time.process_time() - begin)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.name for r in rules]), pa.array(spent, pa.float64()), pa.array(rejected, pa.int64())],
                names=["rule", "seconds", "rejected"])

    return run


def rule_order(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
               sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second over a random sample of about ``sample_rows`` documents.

    Rules that reject nothing come last, the cheapest of them first.
    """
    ship_package(docs.sparkSession)
    share = min(1.0, sample_rows / max(1, docs.count()))
    found = (docs.select(F.col(text_col).cast("string").alias("text")).sample(share, seed=7)
             .mapInArrow(_measure(rules), "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    cost = {r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"]) for r in found}
    return sorted(rules, key=lambda rule: cost.get(rule.name, (0.0, 0.0)))


def passing(column: pa.Array, rules: Sequence[Rule], alive: np.ndarray) -> np.ndarray:
    """Which texts no rule rejects; each rule reads only those that are still ``alive``."""
    alive = alive.copy()
    for rule in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        alive[left] = ~rule.rejects(*text_bytes(column.take(pa.array(left))))
    return alive


def _judge(rules: Sequence[Rule], min_words: int, repeat_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i, j in slices(offsets):
                counts = text_counts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                failed = ((counts["n_words"] < min_words)
                          | (100 * counts["n_repeat_words"] > repeat_percent * counts["n_words"]))
                kept = passing(batch["text"].slice(i, j - i), rules, ~failed)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(i, j - i), *(pa.array(counts[c], pa.int64()) for c in _COUNTS),
                     pa.array(failed), pa.array(kept)], names=["doc_id", *_COUNTS, "base_failed", "kept"])

    return run


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES,
                    min_words: int = MIN_WORDS, repeat_percent: int = REPEAT_PERCENT) -> DataFrame:
    """Count the words, symbols and repeats of each document and tell whether to keep it.

    A document fails the base test when it has fewer than ``min_words`` words or when
    over ``repeat_percent`` % of them lie in three-word windows that its text has twice
    or more. The others are kept unless one of ``rules`` rejects them. Words are runs of
    characters other than space and 0x09-0x0D.

    Every input row gives one row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``. Null and empty texts
    have no words and fail. Repeated rows and null ids are judged like others. A very
    long text is read whole, by itself. Other columns are ignored.
    """
    ordered = rule_order(docs, text_col, rules)
    schema = f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, kept boolean"
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_judge(ordered, min_words, repeat_percent), schema))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of each document under the standard rules."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
