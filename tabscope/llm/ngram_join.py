"""Joining documents whose sets of word n-grams are similar.

The order of all n-grams is that of their hashes. Documents with equal sets are folded
into one. Sets that agree in the least n-grams of several reshuffled orders form
families; with the number of bands used, a pair at the threshold is missed about once
in ten million. Inside a family every pair is counted exactly: the global order is cut
into fragments, the overlap of each pair is counted in every fragment separately, and
the sums decide. Large families are cut into tiles, so a task holds two tiles at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.graph import components
from tabscope.llm.tokens import mix, ranges, running, slices, span_hash, text_bytes, word_tokens
from tabscope.session import ship_package
from tabscope.sources.tables import checkpoint_root

WORDS = 5
PERCENT = 80
_ROWS_PER_BAND = 4
_MISSED = 1e-7
_TILE = 1024
_FRAGMENT_COLUMNS = 4096


def ngram_sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct n-gram hashes of consecutive texts, and where each text's set begins."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        tokens = word_tokens(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], lower=True)
        have = np.diff(tokens.offsets)
        count = np.where(have >= words, have - words + 1, np.minimum(have, 1))
        start = ranges(tokens.offsets[:-1], count)
        end = np.minimum(start + words, np.repeat(tokens.offsets[1:], count))
        grams = span_hash(running(tokens.values), start, end)
        cuts = np.append(0, np.cumsum(count))
        sets = [np.unique(grams[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def _signatures(words: int, bands: int):
    factors = mix(np.arange(1, bands * _ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, name, keys = [], [], []
            for grams, cuts in ngram_sets(batch["text"], words):
                n = np.diff(cuts)
                full = np.flatnonzero(n)
                band = np.zeros((len(n), bands), np.uint64)
                total = np.zeros(len(n), np.uint64)
                if len(full):
                    head = cuts[:-1][full]
                    total[full] = np.add.reduceat(mix(grams + np.uint64(1)), head)
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(grams * factor, head)
                        band[full, k // _ROWS_PER_BAND] = mix(band[full, k // _ROWS_PER_BAND] + least + np.uint64(k))
                size.append(n)
                name.append(mix(total ^ n.astype(np.uint64)))
                keys.append(band)
            flat = pa.array((np.concatenate(keys) if keys else np.zeros((0, bands), np.uint64)).ravel().view(np.int64))
            rows = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["key"], pa.array(np.concatenate(size) if size else [], pa.int64()),
                 pa.array(np.concatenate(name).view(np.int64) if name else [], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * bands, pa.int32()), flat)],
                names=["doc", "key", "size", "node", "bands"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams[a:b].tobytes() for grams, cuts in ngram_sets(batch["text"], words)
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["root"], batch["tiles"], pa.array(sets, pa.binary())],
                                             names=["node", "root", "tiles", "grams"])

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right.

    Elements that only one side has can't count. The others are taken in sorted order,
    one fragment at a time, and the fragments' counts are added up.
    """
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), [len(x) for x in s])) for s in (left, right)]
    shared = np.intersect1d(np.unique(sides[0][0]), np.unique(sides[1][0]), assume_unique=True)
    total = np.zeros((len(left), len(right)), np.float32)
    placed = []
    for values, owner in sides:
        at = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        hit = np.flatnonzero(shared[at] == values) if len(shared) else np.zeros(0, np.int64)
        hit = hit[np.argsort(at[hit], kind="stable")]
        placed.append((at[hit], owner[hit]))
    for begin in range(0, len(shared), _FRAGMENT_COLUMNS):
        width = min(_FRAGMENT_COLUMNS, len(shared) - begin)
        marks = []
        for (at, owner), n in zip(placed, total.shape, strict=True):
            a, b = np.searchsorted(at, [begin, begin + width])
            marks.append(np.zeros((n, width), np.float32))
            marks[-1][owner[a:b], at[a:b] - begin] = 1
        total += marks[0] @ marks[1].T
    return total


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        node, grams = np.asarray(table["node"]), table["grams"]
        part = np.stack([np.asarray(table[c]) for c in ("root", "first", "second", "tile")], axis=1)
        order = np.lexsort((node, *part.T[::-1]))  # by node last, so that a task run again finds the same links
        part, found = part[order], ([], [])
        groups = np.flatnonzero(np.append(True, (part[1:, :3] != part[:-1, :3]).any(axis=1)))
        for rows in np.split(order, groups[1:]):
            tile, first = np.asarray(table["tile"].take(pa.array(rows))), table["first"][int(rows[0])].as_py()
            left, right = rows[tile == first], rows[tile != first]
            one = table["second"][int(rows[0])].as_py() == first
            right = left if one else right
            if not len(left) or not len(right) or one and len(left) < 2:
                continue
            read = lambda at: [np.frombuffer(grams[int(i)].as_py(), np.uint64) for i in at]
            a = read(left)
            b = a if one else read(right)
            common = overlaps(a, b).astype(np.int64)
            either = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - common
            linked = 100 * common >= percent * either
            # a few links say as much as all: each node with its first partner, then with further groups' roots
            root = np.arange(len(left) + (0 if one else len(right)))
            i, j = np.nonzero(linked)
            j = j if one else j + len(left)
            while True:
                low = np.minimum(root[i], root[j])
                after = root.copy()
                np.minimum.at(after, i, low)
                np.minimum.at(after, j, low)
                after = after[after]
                if (after == root).all():
                    break
                root = after
            both = left if one else np.concatenate([left, right])
            found[0].append(node[both])
            found[1].append(node[both[root]])
        whole = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in found]
        return pa.table({"a": pa.array(whole[0], pa.int64()), "b": pa.array(whole[1], pa.int64())})

    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by similar sets of ``words``-word n-grams.

    Two documents link when their sets' intersection is at least ``percent`` % of their
    union. Words are runs of bytes other than space and 0x09-0x0D, with A-Z as a-z. A
    text with fewer words is one n-gram; one without words (or null) has an empty set
    and links with nothing. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that a document reaches by links, for every input row. Repeated rows
    link like other copies. Null ids link too, but never name a group that has other ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    bands = math.ceil(math.log(_MISSED) / math.log(1 - (percent / 100) ** _ROWS_PER_BAND)) if percent < 100 else 1
    texts = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
             .withColumn("key", F.xxhash64("doc", "text")))
    rows = texts.mapInArrow(_signatures(words, bands), "doc long, key long, size long, node long, bands array<long>").checkpoint()
    sets = rows.where("size > 0").groupBy("node").agg(F.min("doc").alias("least"), F.min(F.struct("key", "bands")).alias("of"))

    keys = sets.select("node", F.explode("of.bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    # each set keeps the link to its least head, and its other heads are linked to that one
    least = F.array_min("heads").alias("b")
    met = keys.join(heads, "band").groupBy("node").agg(F.collect_set("head").alias("heads"))
    families = components(met.select(F.explode(F.array_union("heads", F.array("node"))).alias("a"), least).distinct())
    tiles = families.groupBy("root").agg(F.ceil(F.count("*") / _TILE).cast("int").alias("tiles"))
    members = families.join(tiles, "root").join(sets.select("node", "of.key"), "node")

    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda i: F.struct(F.least(i, "tile").alias("first"), F.greatest(i, "tile").alias("second")))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    links = (texts.select("key", "text").join(members, "key").dropDuplicates(["node"])
             .select("node", "root", "tiles", "text")
             .mapInArrow(_sets(words), "node long, root long, tiles int, grams binary")
             .withColumn("tile", F.pmod("node", "tiles").cast("int")).withColumn("pair", F.explode(pairs))
             .select("node", "root", "tile", "pair.*", "grams")
             .withColumn("bucket", F.pmod(F.xxhash64("root", "first", "second"), F.lit(spread)))
             .groupBy("bucket").applyInArrow(_links(percent), "a long, b long"))

    groups = sets.select("node", "least").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(groups.join(names, "root").select("node", "component_id"), "node", "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """The group of each document under four-word n-grams and a similarity of 85 %."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
