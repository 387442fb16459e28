"""Top-k per group and mid-ranks without single-task windows.

A window partitioned only by a few group keys sends every row of a group to
one task; when one group is hot that task holds a third of the data. Both
helpers here first cut the work into salted or range-partitioned pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import col
from tabscope.sources.tables import checkpoint_root

SALT_BUCKETS = 512


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", salt_on: Column | None = None,
                    salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order is expected).

    Stage one keeps the best k rows inside each (group, salt) piece, where the
    salt hashes ``salt_on`` (all columns by default); stage two ranks the at
    most ``k * salt_buckets`` survivors of each group. The result is exact
    because every global top-k row is in the top k of its own piece.
    """
    salt_src = salt_on if salt_on is not None else F.xxhash64(*[col(c) for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(salt_src, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*[col(g) for g in group_cols], F.col("__salt")).orderBy(*order)
    pre = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*[col(g) for g in group_cols]).orderBy(*order)
    return (pre.drop("__r", "__salt")
            .withColumn(rank_name, F.row_number().over(w2))
            .where(F.col(rank_name) <= k))


def value_mid_ranks(counts: DataFrame, value: str, count: str = "count",
                    parts: int | None = None) -> DataFrame:
    """Mid-rank of each distinct value from a table of (value, count).

    The table is range-partitioned on the value; a running sum inside each
    partition plus the broadcast totals of the partitions before it gives the
    number of values below, and ``below + (count + 1) / 2`` is the mid-rank.
    Returns the input columns plus ``below`` and ``mid_rank``.
    """
    spark = counts.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # range bounds are sampled anew each time, so the ranges are fixed before they are used twice
    checkpoint_root(spark)
    ranged = (counts.repartitionByRange(parts, col(value))
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    totals = ranged.groupBy("__part").agg(F.sum(col(count)).alias("__total"))
    w_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(w_parts), F.lit(0)))
    w_in = (Window.partitionBy("__part").orderBy(col(value))
            .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local", F.coalesce(F.sum(col(count)).over(w_in), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
    below = (F.col("__local") + F.col("__offset")).cast("double")
    return (out.withColumn("below", below)
            .withColumn("mid_rank", F.col("below") + (col(count).cast("double") + 1.0) / 2.0)
            .drop("__part", "__local", "__offset"))
