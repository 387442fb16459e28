"""File sources, guarded SQL, audit appends and streaming jobs on small built inputs."""

from __future__ import annotations

import json
import os
import random
import zipfile
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.operators import governance, sqlguard
from tabscope.sources.tables import work_dir
from tabscope.streaming import jobs


def _folder(spark, label):
    path = work_dir(spark, label)
    os.makedirs(path)
    return path


def _workbook(path, header, rows):
    cells = []
    for r, values in enumerate([header] + rows, start=1):
        cs = []
        for c, v in enumerate(values):
            ref = chr(65 + c) + str(r)
            if v is None:
                continue
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                    '<sheet name="a" sheetId="1" r:id="rId7"/><sheet name="b" sheetId="2" r:id="rId8"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/decoy.xml"/>'
                    f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/data.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/worksheets/data.xml", f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/decoy.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c>'
                    '</row></sheetData></worksheet>')


def test_sql_guard(spark):
    assert sqlguard.check_sql("select 1;") is None
    assert sqlguard.check_sql("  WITH a AS (SELECT 1) SELECT * FROM a") is None
    assert sqlguard.check_sql("SELECT * FROM data WHERE action = 'update'") is None
    assert sqlguard.check_sql("DROP TABLE data") is not None
    assert sqlguard.check_sql("select 1; delete from data") is not None
    assert sqlguard.check_sql("EXPLAIN SELECT 1") is not None
    data = spark.createDataFrame([(i % 3, float(i)) for i in range(250)], "k int, v double")
    req = spark.createDataFrame([(1, "SELECT k, SUM(v) AS s FROM data GROUP BY k ORDER BY k"),
                                 (2, "SELECT * FROM data"), (3, "SELECT nope FROM data"),
                                 (4, "update data set k = 1")], "request_id int, sql_text string")
    out = {r["request_id"]: r for r in sqlguard.guarded_sql(data, req).collect()}
    assert out[1]["ok"] and out[1]["total_rows"] == 3 and json.loads(out[1]["first_rows"][0])["k"] == 0
    assert out[2]["total_rows"] == 250 and len(out[2]["first_rows"]) == 100
    assert not out[3]["ok"] and out[3]["error"]
    assert not out[4]["ok"] and out[4]["total_rows"] is None


def test_sql_names_and_order_stay_as_written(spark):
    data = spark.createDataFrame([(1, None), (3, "{x}"), (2, "y")], "k int, s string")
    rows = lambda text: [json.loads(r) for r in sqlguard.run_sql(data, text)["first_rows"]]
    assert rows("SELECT k AS data FROM DATA ORDER BY k DESC; ") == [{"data": 3}, {"data": 2}, {"data": 1}]
    assert rows("WITH top AS (SELECT * FROM data) SELECT data.s FROM top AS data WHERE s = '{x}' OR s IS NULL ORDER BY k -- all") == [{"s": None}, {"s": "{x}"}]


def _audit_rows():
    return [(1, "s", None, "hello", None, None, None, None, None, None, None, datetime(2025, 1, 1)),
            (2, "s", "u", "my ssn is 123-45-6789", "ok", True, "PII_SENSITIVE", "r", False, 5,
             Decimal("0.100000"), datetime(2025, 1, 2)),
            (2, "s", "u", "my ssn is 123-45-6789", "ok", True, "PII_SENSITIVE", "r", False, 5,
             Decimal("0.100000"), datetime(2025, 1, 2))]


def test_audit_append_is_idempotent_per_batch(spark):
    events = spark.createDataFrame(_audit_rows(), governance.AUDIT_SCHEMA)
    table = work_dir(spark, "audit")
    governance.append_audit(events, table, "batch-1")
    governance.append_audit(events, table, "batch-1")
    once = governance.read_audit(spark, table).collect()
    assert len(once) == 3
    governance.append_audit(events.limit(1), table, "batch-2")
    both = governance.read_audit(spark, table)
    assert both.count() == 4
    first = both.where("id = 1").first()
    assert first["hitl_triggered"] is False and first["approved"] is True and first["latency_ms"] == 0
    assert first["cost_usd"] == Decimal("0")


def test_scan_sensitive_counts(spark):
    # made-up identifiers and credentials for the test
    rows = [(1, "card 1234 5678 9012 3456 and 1234-5678-9012-3456", "PASSWORD = 'x1' mail a@b.io"),
            (2, None, "id 123-45-6789 or 123456789"), (3, "plain", None)]
    df = spark.createDataFrame(rows, "id long, user_message string, agent_response string")
    got = {r["id"]: tuple(r)[1:] for r in
           governance.scan_sensitive(df, ["id"], ["user_message", "agent_response"]).collect()}
    assert got == {1: (0, 2, 1, 1, True), 2: (1, 0, 0, 0, True), 3: (0, 0, 0, 0, False)}


def test_classify_risk_first_match_wins(spark):
    # made-up requests for the test
    rows = [(1, "what is 123-45-6789", "df.drop(columns=['a'], inplace=True)", 10, 2),
            (2, "clean", "os.remove('x')", 10, 2),
            (3, "grid", "GridSearchCV(model)", 10, 2),
            (4, "plot", "sns.pairplot(df)", 2_000_000, 2),
            (5, "Is this CAUSAL?", "df.mean()", 1, 1),
            (6, "plain", "gridsearchcv(model)", 1, 1)]
    df = spark.createDataFrame(rows, "run_id long, question string, code string, r long, c int")
    risk = governance.classify_risk(df, "question", "code", rows="r", cols="c")
    got = {r[0]: r[1] for r in df.select("run_id", risk).collect()}
    assert got == {1: "PII_SENSITIVE", 2: "CODE_DESTRUCTIVE", 3: "COMPUTE_INTENSIVE",
                   4: "COMPUTE_INTENSIVE", 5: "COUNTER_INTUITIVE", 6: None}


def test_audit_stream_survives_restart(spark):
    source = _folder(spark, "audit-src")
    schema = governance.AUDIT_SCHEMA
    rows = _audit_rows() + [(3, "t", None, "late", None, None, None, None, None, None, None,
                             datetime(2024, 12, 31))]
    for i, chunk in enumerate([rows[:2], rows[2:3], rows[3:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(source)
    table, ckpt = work_dir(spark, "audit-tbl"), work_dir(spark, "audit-ckpt")
    stream = jobs.audit_stream(spark, source, schema)
    q = jobs.start(stream, table, ckpt, available_now=False, processing_time="100 milliseconds")
    q.processAllAvailable()
    q.stop()
    jobs.drain(jobs.audit_stream(spark, source, schema), table, ckpt)
    out = spark.read.schema(schema).parquet(table)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3]


def test_screening_stream_matches_batch(spark):
    source = _folder(spark, "runs-src")
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("question", T.StringType()),
                           T.StructField("code", T.StringType()), T.StructField("dataset_rows", T.LongType()),
                           T.StructField("dataset_cols", T.IntegerType()),
                           T.StructField("started_at", T.TimestampNTZType())])
    rows = [(i, "is it causal" if i % 4 == 0 else "q", "os.remove(p)" if i % 5 == 0 else "x = 1", 10, 2,
             datetime(2025, 1, 1 + i % 20)) for i in range(60)]
    for k in range(3):
        spark.createDataFrame(rows[k * 20:(k + 1) * 20], schema).coalesce(1).write.mode("append").parquet(source)
    table, ckpt = work_dir(spark, "runs-tbl"), work_dir(spark, "runs-ckpt")
    jobs.drain(jobs.screening_stream(spark, source, schema), table, ckpt)
    jobs.drain(jobs.screening_stream(spark, source, schema), table, ckpt)
    got = {r["run_id"]: r["risk"] for r in spark.read.parquet(table).collect()}
    batch = spark.createDataFrame(rows, schema)
    risk = governance.classify_risk(batch, "question", "code", rows="dataset_rows", cols="dataset_cols")
    want = {r[0]: r[1] for r in batch.select("run_id", risk.alias("risk")).where(F.col("risk").isNotNull()).collect()}
    assert got == want


def test_risk_counts_survive_failures_and_late_runs(spark):
    """Runs in random order, a restart, and a failure after a micro-batch was written."""
    source = _folder(spark, "count-src")
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("task_type", T.StringType()),
                           T.StructField("question", T.StringType()), T.StructField("code", T.StringType()),
                           T.StructField("dataset_rows", T.LongType()), T.StructField("dataset_cols", T.IntegerType()),
                           T.StructField("started_at", T.TimestampNTZType())])
    # made-up runs for the test
    rows = [(i, ["plot", "Plot", None][i % 3], "is it causal" if i % 4 == 0 else None, "os.remove(p)" if i % 5 == 0 else "x = 1",
             10, 2, datetime(2025, 1, 1 + i % 6, 23, 59)) for i in range(240)]
    random.Random(2).shuffle(rows)
    add = lambda part: spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
    table, ckpt = work_dir(spark, "count-tbl"), work_dir(spark, "count-ckpt")
    counts = lambda: jobs.risk_counts_stream(spark, source, schema)
    add(rows[:60])
    add(rows[60:90])
    jobs.drain_changes(counts(), table, ckpt)

    def write_then_fail(changed, batch):
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(table)
        raise RuntimeError("lost after writing")

    add(rows[90:200])
    query = (counts().writeStream.foreachBatch(write_then_fail).option("checkpointLocation", ckpt).outputMode("update")
             .trigger(availableNow=True).start())
    with pytest.raises(Exception, match="lost after writing"):
        query.awaitTermination()
    add(rows[200:])
    jobs.drain_changes(counts(), table, ckpt)

    batch = spark.createDataFrame(rows, schema)
    risk = governance.classify_risk(batch, "question", "code", rows="dataset_rows", cols="dataset_cols")
    want = (batch.select(F.to_date("started_at").alias("day"), "task_type", risk.alias("risk")).where("risk is not null")
            .groupBy("day", "task_type", "risk").count().collect())
    got = jobs.latest_changes(spark, table, ["day", "task_type", "risk"]).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == {tuple(r) for r in want}


@pytest.mark.parametrize(("truth", "accepted", "tolerance", "response", "rule"), [
    ("1,250.5", [], None, "about $1,250.54 in all", "number"),
    ("1,250.5", [], None, "about 1250.9", None),
    ("100000", [], 5.0, "it is 99,950", "number"),
    ("100000", [], 5.0, "it is 99,949", None),
    ("-3", [], None, "it is -3", None),  # a sign counts only before a decimal point
    ("-3", [], None, "it is -3.0", "number"),
    ("7", ["seven"], None, "SEVEN items", "acceptable"),
    ("7", ["seven"], None, "it is 7.04", "number"),
    ("7\n", [], None, "it is 7.04", None),
    ('{"a": "east", "b": 1.50}', [], None, "East 1.50", "object"),
    ('{"a": "east", "b": 1.50}', [], None, "East 1.4", None),
    ('{"a": "East"}', [], None, "East", None),  # values keep their case, responses don't
    ('{"a": true, "b": null}', None, None, "true or null", "object"),
    ("{}", None, None, "anything", "object"),
    ('{"a": 1', None, None, 'has {"a": 1', "text"),
    ("North West", None, None, "the NORTH west", "text"),
    ("1,2 and 3", None, None, "1,2 and 3", None),  # the truth keeps its comma
    ("North", [None, ""], None, "x", "acceptable"),
    ("North", [], None, None, None),
    (None, [], None, "x", None),
])
def test_typed_grading(spark, truth, accepted, tolerance, response, rule):
    # made-up question and response for the test
    questions = spark.createDataFrame([("q", truth, accepted, tolerance)],
                                      "id string, ground_truth string, acceptable_strings array<string>, tolerance_pct double")
    answers = spark.createDataFrame([(1, "q", response), (2, "unknown", response)], "answer_id long, question_id string, response string")
    got = {r.answer_id: (r.passed, r.rule) for r in governance.grade_typed_answers(answers, questions).collect()}
    assert got == {1: (rule is not None, rule), 2: (False, None)}


def test_recent_audit_with_many_copies_of_the_newest_event(spark):
    rows = [(1000, "copy")] * 700 + [(i, f"e{i}") for i in range(1, 60)] + [(None, "no id")]
    log = spark.createDataFrame(rows, "id long, user_message string")
    got = [r["id"] for r in governance.recent_audit(log, limit=25).collect()]
    assert got == [1000] + list(range(59, 35, -1))


def test_apply_pandas_per_batch_and_per_group(spark):
    from tabscope.operators.udf import apply_pandas
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(30)], "g int, v double")

    def doubled(pdf):
        return pdf.assign(v=pdf.v * 2)

    def total(pdf):
        import pandas as pd
        return pd.DataFrame({"g": [int(pdf.g.iloc[0])], "s": [float(pdf.v.sum())]})

    assert sorted(r.v for r in apply_pandas(df, doubled, "g int, v double").collect()) == \
        [2.0 * i for i in range(30)]
    got = {r.g: r.s for r in apply_pandas(df, total, "g int, s double", by=["g"]).collect()}
    assert got == {k: float(sum(i for i in range(30) if i % 3 == k)) for k in range(3)}


def test_export_report_writes_every_table(spark):
    from tabscope.operators import profile
    from tabscope.sources import report
    df = spark.createDataFrame([(i, float(i) * 1.5, "x" if i % 2 else None) for i in range(250)],
                               "id long, amount double, tag string")
    folder = work_dir(spark, "report")
    out = {r.table_name: r.rows for r in report.export_report(
        df, folder, {"rows": 250}, "line one\nline two", profile.numeric_summary(df), ["id"]).collect()}
    assert out == {"kpis": 1, "narrative": 2, "statistics": 2, "sample": 100}
    sample = spark.read.parquet(os.path.join(folder, "sample"))
    assert sorted(r.id for r in sample.collect()) == list(range(100))
