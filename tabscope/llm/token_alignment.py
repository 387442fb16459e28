"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, a space and the text. For each token of either side a
sorted merge finds the token of the other side that covers its first byte; the union of
both directions is every pair of tokens that overlap. Bytes at which tokens of both sides
end cut the text into groups.

How often two token ids overlap is counted over all documents. A document needs only the
counts of its own pairs, so documents are numbered in blocks with one list of pairs each:
the lists are counted, the counts go back to their blocks, and documents and counts of a
block meet in one task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.session import ship_package
from tabscope.sources.tables import work_dir

_BLOCK_CHARS = 8 << 20
_STEP_CHARS = 1 << 20
_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# the split pattern of byte-level vocabularies
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{5000}")


class Tokenizer(NamedTuple):
    """A function from text to token ids, and the bytes that each id stands for."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@cache
def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary stored as JSON; it gets a space before the text."""
    import tiktoken
    from tokenizers import Tokenizer as Stored

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    names = _byte_names()
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for piece, i in model["vocab"].items():
        pieces[i] = bytes(names[c] for c in piece) if all(c in names for c in piece) else piece.encode()
    stored = Stored.from_file(path)
    stored.encode_special_tokens = True
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    in_order = all(model["vocab"].get(m) == 256 + i for i, m in enumerate(merged))
    ranks = {pieces[i]: i for i in range(256 + len(merged))} if in_order else {}
    fast = tiktoken.Encoding("fast", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def encode(text: str) -> list[int]:
        # both give the same tokens; the faster one can't split very long white space
        if fast is None or _LONG_SPACE.search(text):
            return stored.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    return Tokenizer(encode, pieces)


@cache
def word_pieces(path: str) -> Tokenizer:
    """A sentence-piece model, which puts the space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizer(model.encode, pieces)


class Side(NamedTuple):
    """The tokens of several documents in a row: ids, first bytes, ends, and the document of each."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def _side(tokens: list[list[int]], sizes: np.ndarray) -> Side:
    ids = np.fromiter((i for t in tokens for i in t), np.int64, sum(map(len, tokens)))
    end = np.cumsum(sizes[ids])
    return Side(ids, end - sizes[ids], end, np.repeat(np.arange(len(tokens)), [len(t) for t in tokens]))


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``a`` and ``b`` whose tokens share a byte, in no particular order."""
    if not len(a.ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left = pd.DataFrame({"start": a.start, "doc": a.doc, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"start": b.start, "doc": b.doc, "b": np.arange(len(b.ids))})
    under_a = pd.merge_asof(left, right, on="start", by="doc")
    under_b = pd.merge_asof(right, left, on="start", by="doc")
    other = under_b[a.start[under_b["a"]] < under_b["start"]]  # equal starts are in both directions
    return np.concatenate([under_a["a"], other["a"]]), np.concatenate([under_a["b"], other["b"]])


def _written(a: Side, b: Side, cuts: np.ndarray, docs: int, names: list[list[str]]) -> list[str]:
    """Each document's groups as text: ids joined by commas, ``|`` between the sides, ``;`` between groups."""
    group = np.concatenate([np.searchsorted(cuts, s.end) for s in (a, b)])
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.argsort(2 * group + side, kind="stable")
    key = (2 * group + side)[order]
    last = np.append(key[1:] != key[:-1], True)[:len(key)]
    ids, mark = np.concatenate([a.ids, b.ids])[order], np.where(last, 1 + side[order], 0)
    size = np.bincount(np.concatenate([a.doc, b.doc]), minlength=docs)
    words = [names[m][i] for m, i in zip(mark.tolist(), ids.tolist(), strict=True)]
    ends = np.cumsum(size).tolist()
    return ["".join(words[e - n:e])[:-1] for e, n in zip(ends, size.tolist(), strict=True)]


def _steps(texts: list[str]) -> Iterator[tuple[int, int]]:
    i, held = 0, 0
    for j, text in enumerate(texts):
        if held and held + len(text) > _STEP_CHARS:
            yield i, j
            i, held = j, 0
        held += len(text)
    if i < len(texts):
        yield i, len(texts)


def _step(a: Tokenizer, b: Tokenizer, sizes: list[np.ndarray], names: list[list[str]], texts: list[str]) -> dict:
    """Align some whole texts: their numbers and groups, and the id pairs of all links, document by document."""
    tokens = []
    for text in texts:
        x, y = (a.encode(text), b.encode(text)) if text else ([], [])
        data = b" " + text.encode("utf-8", "replace")
        whole = b"".join(map(a.pieces.__getitem__, x)) == data == b"".join(map(b.pieces.__getitem__, y))
        tokens.append((x, y) if whole else ([], []))
    left, right = (_side([t[s] for t in tokens], sizes[s]) for s in (0, 1))
    at_a, at_b = overlaps(left, right)
    order = np.argsort(left.doc[at_a], kind="stable")
    at_a, at_b = at_a[order], at_b[order]
    cuts, n = np.intersect1d(left.end, right.end, assume_unique=True), len(texts)
    groups = _written(left, right, cuts, n, names)
    return {"n_a": np.bincount(left.doc, minlength=n), "n_b": np.bincount(right.doc, minlength=n),
            "n_groups": np.bincount(left.doc[np.searchsorted(left.end, cuts)], minlength=n),
            "n_links": np.bincount(left.doc[at_a], minlength=n),
            "groups": [sha256(g.encode()).hexdigest() if g else "" for g in groups],
            "pairs": left.ids[at_a] << 32 | right.ids[at_b]}


def _block(block: int, steps: list[dict]) -> Iterator[pa.RecordBatch]:
    """A row for each document, whose links are places in the list of pairs, and a row with that list."""
    pairs, place, times = np.unique(np.concatenate([s["pairs"] for s in steps]), return_inverse=True, return_counts=True)
    numbers = [np.concatenate([s[c] for s in steps]) for c in _COLUMNS]
    ends, n = np.append(0, np.cumsum(numbers[-1])), len(numbers[0])
    # bytes of the same weight stand together, as they compress better
    links = [place[i:j].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
    none = pa.nulls(n, pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), pa.array([i for s in steps for i in s["doc_id"]], pa.int64()),
         *(pa.array(x, pa.int64()) for x in numbers), pa.array([g for s in steps for g in s["groups"]], pa.string()),
         pa.array(links, pa.binary()), none, none], schema=_ARROW)
    yield pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), *(pa.nulls(1, f.type) for f in list(_ARROW)[1:-2]),
         pa.array([pairs], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64()))], schema=_ARROW)


def _align(load_a: Callable[[], Tokenizer], load_b: Callable[[], Tokenizer]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_a(), load_b()
        sizes = [np.array([len(p) for p in x.pieces]) for x in (a, b)]
        names = [[f"{i}{mark}" for i in range(max(map(len, sizes)))] for mark in ",|;"]
        block, held, steps = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            for i, j in _steps(texts):
                steps.append({"doc_id": ids[i:j], **_step(a, b, sizes, names, texts[i:j])})
                held += sum(map(len, texts[i:j]))
                if held >= _BLOCK_CHARS:
                    yield from _block(block, steps)
                    block, held, steps = block + 1, 0, []
        if steps:
            yield from _block(block, steps)

    return run


_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
           "pairs array<long>, times array<long>")
_ARROW = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COLUMNS),
                    ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())),
                    ("times", pa.list_(pa.int64()))])


def _weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each document's links."""
    size = len(counts)
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = np.asarray(counts["place"])
    count[place], best[place] = np.asarray(counts["count"]), np.asarray(counts["best"])
    total, top = [], []
    for links in docs["links"]:
        at = np.frombuffer(links.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        total.append(int(count[at].sum()))
        top.append(int(best[at].sum()))
    return pa.table([docs["doc_id"], *(docs[c] for c in _COLUMNS), pa.array(top, pa.int64()), pa.array(total, pa.int64()),
                     docs["groups_sha256"]], names=["doc_id", *_COLUMNS, "n_best", "count_sum", "groups_sha256"])


def aligned_blocks(docs: DataFrame, load_a: Callable[[], Tokenizer], load_b: Callable[[], Tokenizer],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all documents and store them in blocks: a row for each document, and one for each block's pairs."""
    spark = docs.sparkSession
    ship_package(spark)
    path = work_dir(spark, "aligned")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_align(load_a, load_b), _SCHEMA).write.parquet(path))
    return spark.read.parquet(path)


def link_counts(blocks: DataFrame) -> DataFrame:
    """How many links hold each pair of ids ``a`` and ``b``, and whether no other ``a`` has more with that ``b``."""
    pairs = (blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count"))
             .withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("pair", F.shiftright("pair", 32).alias("a"), "b", "count",
                                        (F.col("count") == F.col("most")).cast("long").alias("best"))


def align_tokenizers(docs: DataFrame, load_a: Callable[[], Tokenizer], load_b: Callable[[], Tokenizer],
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``load_a`` and ``load_b`` give the tokenizers; they run once in each Python worker.
    Two tokens are linked when their bytes overlap. A group ends where tokens of both
    sides end. A pair of ids counts as often as links hold it in all documents.

    Every input row gives one row: ``doc_id``; ``n_a``, ``n_b`` tokens; ``n_groups``;
    ``n_links``; ``n_best``, the links whose pair is the commonest of its ``b`` id;
    ``count_sum``, the counts of all links added up; ``groups_sha256``, the hash of the
    groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that either
    tokenizer doesn't keep byte for byte, have no tokens: all numbers are 0 and the hash
    is empty. Repeated rows count again. A very long text is aligned whole, in a block of
    its own or with its neighbours. Null ids are kept. Other columns are ignored.
    """
    blocks = aligned_blocks(docs, load_a, load_b, id_col, text_col)
    counts = link_counts(blocks).select("pair", "count", "best")
    places = (blocks.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
              .join(counts, "pair").select("of", "place", "count", "best"))
    rows = blocks.where("pairs is null").select("block", "doc_id", *_COLUMNS, "groups_sha256", "links")
    return (rows.groupBy("block").cogroup(places.groupBy("of")).applyInArrow(
        _weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def documents_in_two_vocabularies(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align byte-level and sentence-piece tokens of the documents.

    The vocabularies are in ``tokenizer_dir``, by default the folder that the environment
    variable TOKENIZER_DIR names. Executors need it under the same path.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            partial(byte_level, os.path.join(folder, "byte_bpe_50k.json")),
                            partial(word_pieces, os.path.join(folder, "piece_bpe_32k.model")))
