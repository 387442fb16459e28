"""Column roles and quoting.

Operators pick their columns by type: integer and floating columns are
numeric, everything else is categorical. Names may hold spaces or dots, so
every name is quoted before it becomes an expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
TASK_ROWS = 250_000


def q(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name."""
    return F.col(q(name))


def is_numeric(dtype: T.DataType) -> bool:
    """Integer or floating type (decimals are treated as numbers too)."""
    return isinstance(dtype, NUMERIC_TYPES + (T.DecimalType,))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer, floating and decimal columns in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of string columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def categorical_columns(df: DataFrame) -> list[str]:
    """Names of every non-numeric column in schema order."""
    return [f.name for f in df.schema.fields if not is_numeric(f.dataType)]


def simple_type(dtype: T.DataType) -> str:
    """Spark's simple type name (``bigint``, ``string``, ``timestamp_ntz``)."""
    return dtype.simpleString()


def as_double(name: str) -> Column:
    """A numeric column as double with NaN turned into NULL."""
    c = col(name).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def as_text(name: str) -> Column:
    """A column rendered as Spark's default string form."""
    return col(name).cast("string")


def stack_as_text(df: DataFrame, names: list[str], key: str = "column_name",
                  value: str = "value") -> DataFrame:
    """Long form (column name, value as text) of the given columns, nulls kept."""
    pairs = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', CAST({q(n)} AS STRING)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS ({q(key)}, {q(value)})")


def stack_as_double(df: DataFrame, names: list[str], key: str = "column_name",
                    value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Long form (column name, value as double) of numeric columns, NaN as NULL."""
    pairs = ", ".join(
        f"'{n.replace(chr(39), chr(39) * 2)}', CAST({q(n)} AS DOUBLE)" for n in names)
    kept = [q(k) for k in (keep or [])]
    out = df.selectExpr(*kept, f"stack({len(names)}, {pairs}) AS ({q(key)}, {q(value)})")
    return out.withColumn(value, F.nanvl(F.col(value), F.lit(None).cast("double")))


# an aggregate is cut into passes of at most this many buffer fields: one pass
# for ordinary tables, several for very wide ones (Spark stops generating code
# above spark.sql.codegen.maxFields, and compiling huge aggregates is slow)
MAX_AGG_FIELDS = 400


def agg_fields(exprs: list[tuple[Column, int]], df: DataFrame) -> dict:
    """Evaluate aliased aggregate expressions, each with its buffer width, in as few
    passes as keep every pass under ``MAX_AGG_FIELDS``; returns {alias: value}."""
    out: dict = {}
    chunk: list[Column] = []
    width = 0
    for e, w in exprs:
        if chunk and width + w > MAX_AGG_FIELDS:
            out.update(df.agg(*chunk).first().asDict())
            chunk, width = [], 0
        chunk.append(e)
        width += w
    if chunk:
        out.update(df.agg(*chunk).first().asDict())
    return out


def spread(df: DataFrame, rows: int, by: list[str]) -> DataFrame:
    """Deal the ``rows`` rows of a large table by the columns ``by`` to tasks of about ``TASK_ROWS``.

    Rows that are equal in ``by`` stay together. A table that gives each core fewer rows is
    left as it is.
    """
    if rows <= TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(-(-rows // TASK_ROWS), *[col(c) for c in by])
