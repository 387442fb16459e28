"""Interleaving sources so that every stretch of the result holds their target weights.

Each source's rows are cut into blocks. The i-th block of a source with weight w may take
a slot from i / w on and must have one by (i + 1) / w; among the blocks released so far,
the one with the earliest deadline goes next. With weights that add up to one, no source is
ever a whole block ahead of or behind its share.

When a source runs out, the others share its slots in proportion: time is then counted in
the blocks that a source of weight one would have got. The schedule needs only the number
of blocks of each source. One task works it out and writes it as it goes; Spark numbers the
rows and places each block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.session import ship_package
from tabscope.sources.tables import work_dir

BLOCK_ROWS = 100
_REST = 0.001
_BATCH = 1 << 16


def schedule(sources: list[tuple[float, int]]) -> Iterator[tuple[int, int]]:
    """For each slot in turn, the place of its source in ``sources`` and the number of its block there.

    ``sources`` has a positive weight and a number of blocks, one at least, for each source.
    """
    ends = sorted((n / w, w) for w, n in sources)
    active = list(accumulate(w for _, w in reversed(ends)))  # the last one holds while no source has run out
    time, gone = 0.0, 0
    coming = [(0.0, k, 0) for k in range(len(sources))]
    ready: list[tuple[float, int, int]] = []
    for _ in range(sum(n for _, n in sources)):
        left = 1.0
        while gone < len(ends) - 1 and (ends[gone][0] - time) * active[-1 - gone] <= left:
            left -= (ends[gone][0] - time) * active[-1 - gone]
            time = ends[gone][0]
            gone += 1
        time += left / active[-1 - gone]
        while coming and (coming[0][0] < time * (1 - 1e-12) or not ready):
            _, k, i = heapq.heappop(coming)
            heapq.heappush(ready, ((i + 1) / sources[k][0], k, i))
        _, k, i = heapq.heappop(ready)
        yield k, i
        if i + 1 < sources[k][1]:
            heapq.heappush(coming, ((i + 1) / sources[k][0], k, i + 1))


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Weights that grow with a power of each source's rows, so large sources don't drown small ones.

    Every source has its own weight; that of null is under None.
    """
    counts = docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    return {r["source"]: r["count"] ** power for r in counts.collect()}


def _slots(names: list[str], sources: list[tuple[float, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = 0
        for batch in batches:
            plan = schedule(sources) if len(batch) else iter(())
            while part := list(islice(plan, _BATCH)):
                places, blocks = zip(*part, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([names[k] for k in places], pa.string()), pa.array(blocks, pa.int64()),
                                                  pa.array(range(slot, slot + len(part)), pa.int64())], names=["source", "block", "mix_slot"])
                slot += len(part)
    return run


def mix_sources(docs: DataFrame, weights: dict[str | None, float], source_col: str = "source",
                id_col: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of ``docs`` in mixed order, with ``mix_slot`` and ``mix_row`` to restore it.

    ``weights`` has positive weights of any number of sources; None stands for null and all
    sources not named (if it is missing, those get a thousandth of the sum). Rows of a source
    are shuffled by a hash of their id and cut into blocks of ``block_rows``; each block fills
    one slot. The weights hold until the first source runs out; the others then go on in
    proportion, so no row is dropped or repeated. Repeated rows are kept as such.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plan = {"" if s is None else f"={s}": w for s, w in ({None: sum(weights.values()) * _REST or 1} | weights).items()}
    source = F.col("row").getField(source_col).cast("string")
    name = F.when(source.isin([s for s in weights if s is not None]), F.concat(F.lit("="), source)).otherwise("").alias("source")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(F.col("row").getField(id_col).cast("string")).alias("order")
    rows = (docs.select(F.struct("*").alias("row")).select("row", name, order)
            .withColumn("part", F.pmod(F.xxhash64("order"), F.lit(parts))))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (docs.select(F.struct(source_col, id_col).alias("row")).select(name, order)
             .groupBy("source", F.pmod(F.xxhash64("order"), F.lit(parts)).alias("part")).count())
    counts = sizes.select("source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    found = sizes.groupBy("source").agg(F.sum("count").alias("n")).orderBy("source").collect()
    path = work_dir(spark, "source-slots")
    (spark.range(0, 1 if found else 0, 1, 1).mapInArrow(_slots([r["source"] for r in found], [(plan[r["source"]], -(-r["n"] // block_rows)) for r in found]),
                                                       "source string, block long, mix_slot long").write.parquet(path))
    slots = spark.read.parquet(path)
    number = F.row_number().over(Window.partitionBy("source", "part").orderBy("order")) - 1
    placed = (rows.withColumn("number", number).join(counts, ["source", "part"])
              .withColumn("number", F.col("number") + F.col("before")).withColumn("block", F.floor(F.col("number") / block_rows)))
    return (placed.join(slots, ["source", "block"]).select("row", "mix_slot", (F.col("number") % block_rows).cast("int").alias("mix_row"))
            .orderBy("mix_slot", "mix_row").select("row.*", "mix_slot", "mix_row"))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """All documents, interleaved so that each source's share follows the root of its size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, tempered_weights(docs))
