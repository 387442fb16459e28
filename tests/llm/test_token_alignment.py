"""Alignment of two public vocabularies against a byte-by-byte version."""

from __future__ import annotations

import os
from collections import Counter
from functools import partial
from hashlib import sha256

import pytest

from tabscope.llm import token_alignment as t

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["Hello world, hello words.", "naïve Straße 日本語 🎉🎉", "  two  spaces \n\n\n", "<|endoftext|> <s>", "a", " ", None, "",
         "x" * 3000, "\n" * 6000, "the " * 2000, "tab\there\r\n", "bell\a nul\0 end", "Hello world, hello words."]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    stored = Tokenizer.from_file(BYTE_LEVEL)
    stored.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=PIECES)
    piece_a, piece_b = t.byte_level(BYTE_LEVEL).pieces, t.word_pieces(PIECES).pieces
    done, count = [], Counter()
    for text in texts:
        a = stored.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if b"".join(piece_a[i] for i in a) != b"".join(piece_b[i] for i in b):
            a = b = []
        owner_a = [k for k, i in enumerate(a) for _ in piece_a[i]]
        owner_b = [k for k, i in enumerate(b) for _ in piece_b[i]]
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, now_a, now_b = [], [], []
        for n, (x, y) in enumerate(zip(owner_a, owner_b, strict=True)):
            now_a += [x] if x not in now_a else []
            now_b += [y] if y not in now_b else []
            if n + 1 == len(owner_a) or owner_a[n + 1] != x and owner_b[n + 1] != y:
                groups.append(",".join(str(a[k]) for k in now_a) + "|" + ",".join(str(b[k]) for k in now_b))
                now_a, now_b = [], []
        pairs = [(a[x], b[y]) for x, y in links]
        count.update(pairs)
        done.append((len(a), len(b), len(groups), pairs, ";".join(groups)))
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(n_a, n_b, n_groups, len(pairs), sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs),
             sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, pairs, groups in done]


@pytest.mark.skipif(not os.path.exists(PIECES), reason="needs the vocabularies in TOKENIZER_DIR")
class TestAlignment:
    def align(self, docs):
        return t.align_tokenizers(docs, partial(t.byte_level, BYTE_LEVEL), partial(t.word_pieces, PIECES)).collect()

    def test_equals_byte_by_byte(self, spark):
        rows = [(None if i == 3 else i, text, 5) for i, text in enumerate(TEXTS)]
        docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, n_a int")
        want = plain_alignment(TEXTS + TEXTS[:2])
        got = {(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in self.align(docs)}
        assert got == {(-1 if i == 3 else i, *w) for (i, w) in zip([*range(len(TEXTS)), 0, 1], want, strict=True)}

    def test_counts_span_all_blocks(self, spark, sf):
        """Every partition has blocks of its own, and counts come from all of them."""
        docs = spark.read.parquet(f"{sf}/documents.parquet").where("doc_id < 60").select("doc_id", "text")
        texts = {r.doc_id: r.text for r in docs.collect()}
        want = plain_alignment([texts[i] for i in sorted(texts)])
        assert sorted(map(tuple, self.align(docs.repartition(7)))) == [(i, *w) for i, w in zip(sorted(texts), want, strict=True)]

    def test_empty_table(self, spark):
        assert self.align(spark.createDataFrame([], "doc_id long, text string")) == []
