"""Business metrics from the metric glossary, made executable.

Callers name the columns; an optional ``by`` gives per-group rows plus an
overall row (label NULL) from one rollup. Where a glossary entry's formula and
example disagree, the formula is the default and the example's variant is
returned alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col


def _is_cancel(invoice: str) -> Column:
    return col(invoice).cast("string").startswith("C")


def _revenue(qty: str, price: str) -> Column:
    return col(qty).cast("double") * col(price).cast("double")


def average_order_value(df: DataFrame, qty: str, price: str, invoice: str) -> DataFrame:
    """Revenue (sum of qty * price, cancellations included) per distinct invoice."""
    out = df.agg(F.sum(_revenue(qty, price)).alias("revenue"),
                 F.count_distinct(col(invoice)).alias("invoices"))
    return out.withColumn("aov", F.try_divide(F.col("revenue"), F.col("invoices").cast("double")))


def cancellation_rate(df: DataFrame, invoice: str) -> DataFrame:
    """Share of invoices (formula) and of lines (example) whose number starts with C."""
    c = _is_cancel(invoice)
    out = df.agg(F.count_distinct(F.when(c, col(invoice))).alias("ci"),
                 F.count_distinct(col(invoice)).alias("ai"),
                 F.count_if(c).alias("cl"), F.count(F.lit(1)).alias("al"))
    return out.select(
        F.try_divide(100.0 * F.col("ci"), F.col("ai").cast("double")).alias("invoice_rate_pct"),
        F.try_divide(100.0 * F.col("cl"), F.col("al").cast("double")).alias("line_rate_pct"))


def repeat_customer_ratio(df: DataFrame, customer: str, invoice: str) -> DataFrame:
    """Percentage of known customers with more than one distinct invoice.

    Two-level aggregation: distinct (customer, invoice) pairs are combined
    map-side, so a customer holding a large share of rows is no hot spot.
    """
    per = (df.where(col(customer).isNotNull())
           .groupBy(col(customer).alias("__c")).agg(F.count_distinct(col(invoice)).alias("__i")))
    out = per.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("__i") >= 2).alias("repeaters"))
    return out.withColumn("ratio_pct", F.try_divide(100.0 * F.col("repeaters"),
                                                    F.col("customers").cast("double")))


def _rollup(df: DataFrame, by: str | None, label: str, aggs: list[Column]) -> DataFrame:
    if by is None:
        return df.agg(*aggs)
    return df.rollup(col(by).alias(label)).agg(*aggs)


def profit_margin(df: DataFrame, profit: str, sales: str, by: str | None = None) -> DataFrame:
    """100 * sum(profit) / sum(sales), per group and overall; NULL when sales sum to 0."""
    out = _rollup(df, by, by or "all", [F.sum(col(sales)).alias("sales"),
                                        F.sum(col(profit)).alias("profit")])
    return out.withColumn("margin_pct", F.when(F.col("sales") != 0,
                                               100.0 * F.col("profit") / F.col("sales")))


def discount_ratio(df: DataFrame, discount: str, by: str | None = None) -> DataFrame:
    """100 * unweighted mean discount, per group and overall."""
    return _rollup(df, by, by or "all", [(100.0 * F.avg(col(discount))).alias("discount_pct")])


def high_value_orders(df: DataFrame, order: str, sales: str, minimum: float = 1000.0) -> DataFrame:
    """Orders whose summed sales reach ``minimum``, with their line counts."""
    return (df.groupBy(col(order).alias(order))
            .agg(F.sum(col(sales)).alias("total"), F.count(F.lit(1)).alias("lines"))
            .where(F.col("total") >= F.lit(minimum)))


def return_on_sales(df: DataFrame, profit: str, sales: str, by: str | None = None) -> DataFrame:
    """sum(profit) / sum(sales), per group and overall; NULL when sales sum to 0."""
    out = _rollup(df, by, by or "all", [F.sum(col(sales)).alias("__s"), F.sum(col(profit)).alias("__p")])
    return out.withColumn("ros", F.when(F.col("__s") != 0, F.col("__p") / F.col("__s"))).drop("__s", "__p")


def _not_extra(extras: str, kinds: list[str]) -> Column:
    # a NULL extras type is a legal ball
    return ~F.coalesce(col(extras).isin(*kinds), F.lit(False))


def strike_rate(df: DataFrame, batter: str, runs: str, extras: str) -> DataFrame:
    """Per batter: 100 * runs / balls faced that are not wides."""
    out = df.groupBy(col(batter).alias(batter)).agg(
        F.sum(col(runs)).cast("bigint").alias("runs"),
        F.count_if(_not_extra(extras, ["wides"])).alias("balls"))
    return out.withColumn("strike_rate", F.when(F.col("balls") > 0,
                                                100.0 * F.col("runs") / F.col("balls")))


def economy_rate(df: DataFrame, bowler: str, runs: str, extras: str) -> DataFrame:
    """Per bowler: 6 * all runs conceded / balls that are neither wides nor no-balls."""
    out = df.groupBy(col(bowler).alias(bowler)).agg(
        F.sum(col(runs)).cast("bigint").alias("runs"),
        F.count_if(_not_extra(extras, ["wides", "noballs"])).alias("balls"))
    return out.withColumn("economy", F.when(F.col("balls") > 0, 6.0 * F.col("runs") / F.col("balls")))


def dot_ball_percentage(df: DataFrame, runs: str, extras: str) -> DataFrame:
    """Balls with no run: share of legal balls (formula) and of all rows (example)."""
    out = df.agg(F.count_if(col(runs) == 0).alias("dots"),
                 F.count_if(_not_extra(extras, ["wides", "noballs"])).alias("legal"),
                 F.count(F.lit(1)).alias("__rows"))
    return out.select("dots", "legal",
                      F.when(F.col("legal") > 0, 100.0 * F.col("dots") / F.col("legal")).alias("dot_pct"),
                      F.when(F.col("__rows") > 0, 100.0 * F.col("dots") / F.col("__rows")).alias("dot_pct_all"))
