"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.sources.tables import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as columns ``node`` and ``root``.

    ``edges`` has long columns ``a`` and ``b``. Each round takes over the smallest root
    of all neighbours and then the root of that root, so even long chains need few
    rounds. The edges and the roots of each round are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    # both directions come from one evaluation, as edges computed twice need not be the same
    pair = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = edges.where("a <> b").select(F.explode(pair).alias("edge")).select("edge.*").distinct().checkpoint()
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        after = roots.join(near, "node").select("node", F.least("root", "near").alias("via"), F.col("root").alias("old"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        after = (after.join(jump, "via").select("node", F.least("via", "far").alias("root"), "old").checkpoint())
        if after.where("root <> old").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")
