"""Read-only SQL over a dataset bound as the view ``data``.

The guard checks the text before anything runs: after trimming white space and
a final semicolon it must start with SELECT or WITH, and it may not contain a
write or administration keyword as a whole word. String literals and comments
are blanked before the keyword check, so ``WHERE action = 'update'`` is
allowed. The guard is a convenience, not a security boundary: a SELECT can
still call any function Spark offers.

Each accepted request runs as its own Spark query; only the first ``max_rows``
rows are collected (the ordered take runs on the executors) and the full row
count is a separate aggregate.
"""

from __future__ import annotations

import logging
import re
import time

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# keywords that write or administer and are refused anywhere in a request
FORBIDDEN_WORDS = ["DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "TRUNCATE", "ATTACH", "DETACH",
                   "COPY", "CREATE", "EXEC", "PRAGMA"]

_LITERALS = re.compile(r"'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\"|--[^\n]*|/\*.*?\*/", re.S)
_FORBIDDEN = re.compile(r"\b(" + "|".join(FORBIDDEN_WORDS) + r")\b", re.I)
_START = re.compile(r"^(SELECT|WITH)\b", re.I)


def check_sql(text: str | None) -> str | None:
    """None when the request is read-only, else the reason it is refused."""
    if text is None:
        return "empty query"
    body = text.strip()
    if body.endswith(";"):
        body = body[:-1].rstrip()
    if not _START.match(body):
        return "only SELECT or WITH queries are allowed"
    hit = _FORBIDDEN.search(_LITERALS.sub(" ", body))
    if hit:
        return f"forbidden keyword: {hit.group(1).upper()}"
    return None


def run_sql(data: DataFrame, text: str, max_rows: int = 100) -> dict:
    """Run one request over ``data``: ok, error, total_rows, first_rows (JSON), elapsed_ms."""
    started = time.perf_counter()
    reason = check_sql(text)
    if reason:
        return {"ok": False, "error": reason, "total_rows": None, "first_rows": None,
                "elapsed_ms": (time.perf_counter() - started) * 1000}
    body = text.strip().rstrip(";")
    try:
        result = data.sparkSession.sql(_bind(body), data=data)
        first = [r[0] for r in result.limit(max_rows).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()]
        total = result.count()
        return {"ok": True, "error": None, "total_rows": total, "first_rows": first,
                "elapsed_ms": (time.perf_counter() - started) * 1000}
    except Exception as err:
        return {"ok": False, "error": str(err).strip().splitlines()[0] or type(err).__name__,
                "total_rows": None, "first_rows": None,
                "elapsed_ms": (time.perf_counter() - started) * 1000}


def _bind(body: str) -> str:
    """Name the bound DataFrame ``data`` around the request, whose text stays as it is."""
    return "WITH data AS (SELECT * FROM {data}) (" + body.replace("{", "{{").replace("}", "}}") + "\n)"


def guarded_sql(data: DataFrame, requests: DataFrame, max_rows: int = 100) -> DataFrame:
    """Run every (request_id, sql_text) request; one result row per request."""
    out = []
    for r in requests.select("request_id", "sql_text").collect():
        res = run_sql(data, r["sql_text"], max_rows)
        out.append((r["request_id"], res["ok"], res["error"], res["total_rows"], res["first_rows"],
                    res["elapsed_ms"]))
    return data.sparkSession.createDataFrame(
        out, "request_id int, ok boolean, error string, total_rows bigint, first_rows array<string>, "
             "elapsed_ms double")


def result_tables(data: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Keep the full result of every (request_id, sql_text) request as a table under ``folder``.

    Returns the register of these tables, which is stored in ``folder`` too: one row for each
    column of each result with ``request_id``, ``position``, ``column_name``, ``total_rows``,
    ``filled`` (values that are not null) and ``path``. The stored columns are named by their
    position, so a request may give a column any name, or the same name twice. Requests that
    are not read-only are refused before they run, and those that Spark can't run are left
    out; neither has a row.
    """
    spark, register = data.sparkSession, []
    for request in requests.select("request_id", "sql_text").collect():
        if check_sql(request["sql_text"]):
            continue
        path = f"{folder}/result-{request['request_id']}"
        try:
            result = spark.sql(_bind(request["sql_text"].strip().rstrip(";")), data=data)
            names = result.columns
            result.toDF(*[f"c{i + 1}" for i in range(len(names))]).write.parquet(path)
        except PySparkException as error:
            _log.warning("request %s failed: %s", request["request_id"], error)
            continue
        stored = spark.read.parquet(path)
        total, *filled = stored.agg(F.count("*"), *[F.count(c) for c in stored.columns]).first()
        register += [(request["request_id"], i + 1, name, total, n, path) for i, (name, n) in enumerate(zip(names, filled, strict=True))]
    schema = "request_id int, position int, column_name string, total_rows long, filled long, path string"
    spark.createDataFrame(register, schema).write.parquet(f"{folder}/register")
    return spark.read.parquet(f"{folder}/register")


__all__ = ["check_sql", "run_sql", "guarded_sql", "result_tables"]
