"""Near words against edit distances of all pairs, slips against their rule, and forms worked out by hand."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tabscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_words(seed: int) -> dict[str, int]:
    """Random words over few letters, so that many lie one edit apart."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(500)}
    words |= {"a" * n for n in range(5, 30)} | {"ÿ" * 40, "ÿ" * 41, "alone"}
    return {w: rng.choice([3, 3, 4, 6, 8, 12, 30]) for w in sorted(words)}


@pytest.mark.parametrize("half_words", [spelling.HALF_WORDS, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, half_words):
    monkeypatch.setattr(spelling, "HALF_WORDS", half_words)  # with 5, common halves are split
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 40)
    counts = made_words(half_words)
    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == plain_groups(counts)


def test_chain_of_forms(spark):
    counts = {"abcde": 1, "abcdef": 2, "abcdefg": 4, "abcdefgh": 8, "abcdefghi": 16, "abcdefghij": 32}
    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.root for r in got} == {"abcdefghij"}
    assert {r.word: r.form for r in got}["abcde"] == "abcdef"


def test_documents(spark):
    rng = random.Random(3)
    texts = [(i if i % 9 else None, " ".join(rng.choice(["Straße", "strase", "HOUSES", "house's", "ÉTAGES", "étage", "x", "×÷×÷×", "日本"])
                                             for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows = [(*t, 0) for t in [*texts, (7, None), (8, ""), *texts[:20]]]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word int"),
                                     words_of=spelling.words_with_slips).collect()
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    assert {tuple(r) for r in got} == plain_groups({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="ratio"):
        spelling.variant_groups(spark.createDataFrame([("abcde", 3)], "word string, n long"), ratio=1)
