"""Request screening, audit-log and evaluation jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import governance
from tabscope.sources.tables import load, work_dir


def screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk class of every code run (first matching rule)."""
    runs = load(spark, data_dir, "code_runs")
    risk = governance.classify_risk(runs, "question", "code", rows="dataset_rows", cols="dataset_cols")
    return runs.select("run_id", risk.alias("risk"))


def scan_sensitive_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitive-pattern counts in audit messages and responses."""
    log = load(spark, data_dir, "audit_log")
    return governance.scan_sensitive(log, ["id"], ["user_message", "agent_response"])


def recent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 newest audit events."""
    log = load(spark, data_dir, "audit_log")
    return governance.recent_audit(log).select("id", "session_id", "user_message", "hitl_trigger_type",
                                               "approved", "latency_ms", "created_at")


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit log as one batch to a fresh audit table and return the table."""
    table = work_dir(spark, "audit-table")
    source = os.path.join(data_dir, "audit_log.parquet")
    governance.append_audit(load(spark, data_dir, "audit_log"), table, batch_id=source)
    return governance.read_audit(spark, table)


def grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail of every evaluation response."""
    return governance.grade_answers(load(spark, data_dir, "eval_answers"),
                                    load(spark, data_dir, "eval_questions"))


def eval_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, accuracy, latency and iterations per evaluation run and overall."""
    answers = load(spark, data_dir, "eval_answers")
    graded = governance.grade_answers(answers, load(spark, data_dir, "eval_questions"))
    runs = answers.join(graded.select("answer_id", "passed"), "answer_id")
    card = governance.run_scorecard(runs, "run_id", "success", "latency_ms", passed="passed",
                                    iterations="iterations")
    return card.select("run_id", F.col("requests").alias("questions"), "success_pct", "accuracy_pct",
                       "latency_mean_ms", "latency_p50_ms", "latency_p90_ms", "latency_p95_ms",
                       "latency_p99_ms", "mean_iterations")


def request_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, success, latency and throughput per task type and overall."""
    runs = load(spark, data_dir, "code_runs")
    card = governance.run_scorecard(runs, "task_type", "success", "latency_ms", started="started_at")
    return card.select("task_type", "requests", "success_pct", "latency_mean_ms", "latency_p50_ms",
                       "latency_p90_ms", "latency_p95_ms", "latency_p99_ms", "per_second")


# Expected-result SQL (DuckDB dialect) for the jobs above.

_SSN = r"\b\d{3}-\d{2}-\d{4}\b"
_CARD = r"\b(?:\d{4}[ -]?){3}\d{4}\b"
_CRED = r"(?i)\b(password|passwd|secret_key|api_key|access_token)\s*=\s*['\"][^'\"]+['\"]"
_EMAIL = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"


def _count(column: str, pattern: str) -> str:
    escaped = pattern.replace("'", "''")
    return f"COALESCE(len(regexp_extract_all({column}, '{escaped}')), 0)"


SCAN_SENSITIVE_TEXT_SQL = f"""
SELECT id,
       CAST({_count('user_message', _SSN)} + {_count('agent_response', _SSN)} AS INTEGER) AS ssn_count,
       CAST({_count('user_message', _CARD)} + {_count('agent_response', _CARD)} AS INTEGER) AS card_count,
       CAST({_count('user_message', _CRED)} + {_count('agent_response', _CRED)} AS INTEGER) AS credential_count,
       CAST({_count('user_message', _EMAIL)} + {_count('agent_response', _EMAIL)} AS INTEGER) AS email_count,
       ({_count('user_message', _SSN)} + {_count('agent_response', _SSN)} + {_count('user_message', _CARD)}
        + {_count('agent_response', _CARD)} + {_count('user_message', _CRED)}
        + {_count('agent_response', _CRED)}) > 0 AS has_sensitive
FROM audit_log
"""


def _any(column: str, patterns: list[str], flags: str = "") -> str:
    return " OR ".join(f"regexp_matches({column}, '{flags}{p.replace(chr(39), chr(39) * 2)}')" for p in patterns)


_TEXT = "COALESCE(question, '') || chr(10) || COALESCE(code, '')"

SCREEN_REQUESTS_SQL = f"""
SELECT run_id,
  CASE
    WHEN {_any(_TEXT, [_SSN, _CARD, _CRED])} THEN 'PII_SENSITIVE'
    WHEN {_any("COALESCE(code, '')", governance.DESTRUCTIVE_PATTERNS, "(?i)")} THEN 'CODE_DESTRUCTIVE'
    WHEN {_any("COALESCE(code, '')", governance.COMPUTE_PATTERNS)}
      OR (CAST(dataset_rows AS DOUBLE) * dataset_cols > 2000000 AND contains(code, 'sns.pairplot'))
      THEN 'COMPUTE_INTENSIVE'
    WHEN contains(lower(question), 'simpson''s paradox') OR contains(lower(question), 'causal')
      THEN 'COUNTER_INTUITIVE'
  END AS risk
FROM code_runs
"""

RECENT_AUDIT_SQL = """
SELECT DISTINCT id, session_id, user_message, hitl_trigger_type, approved, latency_ms, created_at
FROM audit_log ORDER BY id DESC LIMIT 25
"""

GRADE_ANSWERS_SQL = """
WITH g AS (
  SELECT a.answer_id, a.run_id, a.question_id, q.id AS qid, a.response,
         lower(replace(replace(a.response, ',', ''), '$', '')) AS resp, q.ground_truth, q.acceptable_strings
  FROM eval_answers a LEFT JOIN eval_questions q ON a.question_id = q.id
), m AS (
  SELECT answer_id, run_id, question_id,
    CASE WHEN qid IS NULL OR response IS NULL THEN NULL
         WHEN len(list_filter(COALESCE(acceptable_strings, []),
                  lambda s: contains(resp, lower(replace(replace(s, ',', ''), '$', ''))))) > 0 THEN 'acceptable'
         WHEN contains(resp, lower(ground_truth)) THEN 'truth' END AS matched
  FROM g
)
SELECT answer_id, run_id, question_id, matched IS NOT NULL AS passed, matched FROM m
"""

_GRADED = GRADE_ANSWERS_SQL.strip()

EVAL_SCORECARD_SQL = f"""
WITH graded AS ({_GRADED}),
runs AS (SELECT a.*, g.passed FROM eval_answers a JOIN graded g USING (answer_id)),
both_levels AS (SELECT run_id AS grp, * EXCLUDE (run_id) FROM runs
                UNION ALL SELECT NULL AS grp, * EXCLUDE (run_id) FROM runs)
SELECT grp AS run_id, COUNT(*) AS questions,
       100.0 * AVG(CASE WHEN success THEN 1 ELSE 0 END) AS success_pct,
       100.0 * AVG(CASE WHEN passed THEN 1 ELSE 0 END) AS accuracy_pct,
       AVG(latency_ms) AS latency_mean_ms, quantile_cont(latency_ms, 0.5) AS latency_p50_ms,
       quantile_cont(latency_ms, 0.9) AS latency_p90_ms, quantile_cont(latency_ms, 0.95) AS latency_p95_ms,
       quantile_cont(latency_ms, 0.99) AS latency_p99_ms, AVG(iterations) AS mean_iterations
FROM both_levels GROUP BY GROUPING SETS ((grp))
"""

REQUEST_SCORECARD_SQL = """
WITH both_levels AS (SELECT task_type AS grp, * EXCLUDE (task_type) FROM code_runs
                     UNION ALL SELECT NULL AS grp, * EXCLUDE (task_type) FROM code_runs)
SELECT grp AS task_type, COUNT(*) AS requests,
       100.0 * AVG(CASE WHEN success THEN 1 ELSE 0 END) AS success_pct,
       AVG(latency_ms) AS latency_mean_ms, quantile_cont(latency_ms, 0.5) AS latency_p50_ms,
       quantile_cont(latency_ms, 0.9) AS latency_p90_ms, quantile_cont(latency_ms, 0.95) AS latency_p95_ms,
       quantile_cont(latency_ms, 0.99) AS latency_p99_ms,
       CASE WHEN epoch_us(MAX(started_at)) - epoch_us(MIN(started_at)) > 0
            THEN COUNT(*) / ((epoch_us(MAX(started_at)) - epoch_us(MIN(started_at))) / 1e6) END AS per_second
FROM both_levels GROUP BY grp
"""

AUDIT_APPEND_SQL = """
SELECT id, session_id, user_id, user_message, agent_response, COALESCE(hitl_triggered, FALSE) AS hitl_triggered,
       hitl_trigger_type, hitl_risk_reason, COALESCE(approved, TRUE) AS approved,
       COALESCE(latency_ms, 0) AS latency_ms, COALESCE(cost_usd, 0)::DECIMAL(8, 6) AS cost_usd, created_at
FROM audit_log
"""
