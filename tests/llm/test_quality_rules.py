"""Document counts against plain Python, and the rule cascade against all rules at once."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabscope.llm import quality_rules as q
from tabscope.llm.tokens import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choice(["a", "b", "é", "日", " ", " ", "\n", "#", " ", "\t", "|"]) for _ in range(rng.randint(0, 160)))
            for _ in range(300)]
    return [None, "", " ", "\n", "\n\n", "a", "a\n", "a\na", "a\n\na\n", "a\r\na\r\n", "x x x x", None, *made, ""]


def test_counts_equal_plain_python(spark):
    texts = odd_texts()
    rows = [(i if i % 7 else None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, n_words long")
    got = q.judge_documents(docs).collect()
    want = [(i, *plain_counts(t)) for i, t, _ in rows + rows[:5]]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(want, key=key)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_order_of_rules_never_changes_the_verdict():
    column = pa.array(odd_texts())
    want = ~np.any([rule.rejects(*text_bytes(column)) for rule in q.RULES], axis=0)
    for seed in range(5):
        rules = random.Random(seed).sample(q.RULES, len(q.RULES))
        assert (q.passing(column, rules, np.ones(len(column), bool)) == want).all()


def test_cheap_strict_rules_run_first(spark):
    def slow(data, offsets):
        for _ in range(400):
            np.sort(np.arange(20_000)[::-1])
        return q.many_symbols(data, offsets)

    docs = spark.createDataFrame([(i, "a # b" if i % 2 else "a b") for i in range(400)], "doc_id long, text string")
    never = q.Rule("never", lambda data, offsets: np.zeros(len(offsets) - 1, bool))
    rules = [never, q.Rule("slow", slow), q.Rule("fast", q.many_symbols)]
    assert [r.name for r in q.rule_order(docs, rules=rules)] == ["fast", "slow", "never"]


@pytest.mark.parametrize(("text", "kept"), [
    (" ".join(f"word{i} and" for i in range(60)), True),
    (" ".join(f"слово{i}" for i in range(60)), True),
    (" ".join(f"word{i}###" for i in range(60)), False),
    (" ".join(f"WORD{i}!!" for i in range(60)), False),
    (" ".join(f"{i}.{i}" for i in range(60)), False),
    ("\n".join(f"- point{i} of{i}" for i in range(60)), False),
    ("\n".join(f"how{i} it ended{i}..." for i in range(60)), False),
])
def test_rules(spark, text, kept):
    row = q.judge_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_failed, row.kept) == (False, kept)


def test_labelled_documents(spark, sf):
    """Of the labelled documents that pass the base test, good ones stay and most bad ones go."""
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality").distinct()
    got = q.document_quality(spark, sf).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in got if r.quality == 1]
    bad = [r.kept for r in got if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.2


def test_empty_table(spark):
    assert q.judge_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
