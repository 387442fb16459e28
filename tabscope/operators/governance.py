"""Screening, audit and scoring of request logs.

Patterns run as Java regular expressions inside Spark (``rlike``,
``regexp_count``); the ``(?U)`` flag gives Unicode-aware ``\\d``, ``\\w`` and
``\\b`` and ``(?d)`` makes ``.`` stop only at ``\\n``, so matches agree with
common scripting-language regex engines. Everything is row-wise or a grouped
aggregate, so the screening functions also accept streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.columns import col
from tabscope.functions.quantiles import quantile_table
from tabscope.functions.text import count_matches

# sensitive-data patterns: US social-security number, 16-digit card number,
# quoted credential assignment, e-mail address
SSN_PATTERN = r"\b\d{3}-\d{2}-\d{4}\b"
CARD_PATTERN = r"\b(?:\d{4}[ -]?){3}\d{4}\b"
CREDENTIAL_PATTERN = r"\b(password|passwd|secret_key|api_key|access_token)\s*=\s*['\"][^'\"]+['\"]"
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"

# code patterns that delete or overwrite data (matched in any case)
DESTRUCTIVE_PATTERNS = [
    r"\.drop\(.*inplace\s*=\s*True",
    r"\bos\.remove\b",
    r"\bshutil\.rmtree\b",
    r"\bos\.unlink\b",
    r"\bto_csv\(.*mode\s*=\s*['\"]w['\"]",
    r"\bDELETE\s+FROM\b",
    r"\bDROP\s+TABLE\b",
    r"\bTRUNCATE\b",
]

# code patterns that are expensive to run (matched case-sensitively)
COMPUTE_PATTERNS = [
    r"\.merge\(.*how\s*=\s*['\"]cross['\"]",
    r"GridSearchCV\(",
    r"RandomizedSearchCV\(",
    r"for\s+\w+\s+in\s+.*:\s*\n\s+for\s+\w+\s+in\s+.*:\s*\n\s+for\s+\w+",
]

# phrases in a question that call for a careful, counter-intuitive answer
COUNTER_INTUITIVE_PHRASES = ["simpson's paradox", "causal"]

PAIRPLOT_CELLS = 2_000_000

_FLAGS = "(?dU)"
_FLAGS_ANY_CASE = "(?idU)"


def _rx(pattern: str, any_case: bool = False) -> str:
    return (_FLAGS_ANY_CASE if any_case else _FLAGS) + pattern


def scan_sensitive(df: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """Per row: matches of each sensitive pattern summed over the text columns, and
    ``has_sensitive`` when an identity number, card number or credential occurs
    (an e-mail address alone does not count)."""
    def total(pattern: str, any_case: bool = False) -> Column:
        parts = [count_matches(col(t), _rx(pattern, any_case)) for t in texts]
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out.cast("int")

    out = df.select(*[col(k) for k in keys],
                    total(SSN_PATTERN).alias("ssn_count"),
                    total(CARD_PATTERN).alias("card_count"),
                    total(CREDENTIAL_PATTERN, any_case=True).alias("credential_count"),
                    total(EMAIL_PATTERN).alias("email_count"))
    return out.withColumn("has_sensitive", (F.col("ssn_count") + F.col("card_count")
                                            + F.col("credential_count")) > 0)


def classify_risk(df: DataFrame, question: str, code: str, rows: str | None = None,
                  cols: str | None = None) -> Column:
    """Risk label of a request, first match wins: PII_SENSITIVE, CODE_DESTRUCTIVE,
    COMPUTE_INTENSIVE, COUNTER_INTUITIVE, else NULL."""
    q = F.coalesce(col(question), F.lit(""))
    c = F.coalesce(col(code), F.lit(""))
    text = F.concat(q, F.lit("\n"), c)
    pii = (text.rlike(_rx(SSN_PATTERN)) | text.rlike(_rx(CARD_PATTERN))
           | text.rlike(_rx(CREDENTIAL_PATTERN, any_case=True)))
    destructive = F.lit(False)
    for p in DESTRUCTIVE_PATTERNS:
        destructive = destructive | c.rlike(_rx(p, any_case=True))
    heavy = F.lit(False)
    for p in COMPUTE_PATTERNS:
        heavy = heavy | c.rlike(_rx(p))
    if rows and cols:
        cells = col(rows).cast("double") * col(cols).cast("double")
        heavy = heavy | ((cells > F.lit(PAIRPLOT_CELLS)) & c.contains("sns.pairplot"))
    lowered = F.lower(q)
    counter = F.lit(False)
    for phrase in COUNTER_INTUITIVE_PHRASES:
        counter = counter | lowered.contains(phrase)
    return (F.when(pii, "PII_SENSITIVE").when(destructive, "CODE_DESTRUCTIVE")
            .when(heavy, "COMPUTE_INTENSIVE").when(counter, "COUNTER_INTUITIVE"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("user_message", T.StringType()),
    T.StructField("agent_response", T.StringType()), T.StructField("hitl_triggered", T.BooleanType()),
    T.StructField("hitl_trigger_type", T.StringType()), T.StructField("hitl_risk_reason", T.StringType()),
    T.StructField("approved", T.BooleanType()), T.StructField("latency_ms", T.IntegerType()),
    T.StructField("cost_usd", T.DecimalType(8, 6)), T.StructField("created_at", T.TimestampNTZType()),
])


def audit_defaults(events: DataFrame) -> DataFrame:
    """Events in the audit schema with defaults filled: not triggered, approved,
    zero latency and zero cost where missing."""
    cols = []
    for f in AUDIT_SCHEMA.fields:
        c = col(f.name).cast(f.dataType) if f.name in events.columns else F.lit(None).cast(f.dataType)
        default = {"hitl_triggered": F.lit(False), "approved": F.lit(True), "latency_ms": F.lit(0),
                   "cost_usd": F.lit(0).cast(T.DecimalType(8, 6))}.get(f.name)
        cols.append((F.coalesce(c, default) if default is not None else c).alias(f.name))
    return events.select(*cols)


def append_audit(events: DataFrame, table_path: str, batch_id: str) -> None:
    """Append one batch to the audit table, idempotently.

    Each batch lands in its own ``batch_id`` partition written with dynamic
    partition overwrite: rerunning a batch (after a success or a failure
    midway) replaces exactly its own rows, and Spark's commit protocol never
    exposes a half-written batch.
    """
    rows = audit_defaults(events).withColumn("batch_id", F.lit(batch_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table_path))


def read_audit(spark, table_path: str) -> DataFrame:
    """The audit table with its declared schema."""
    schema = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("batch_id", T.StringType())])
    return spark.read.schema(schema).parquet(table_path).drop("batch_id")


def recent_audit(log: DataFrame, limit: int = 25) -> DataFrame:
    """The ``limit`` distinct events with the largest ids, newest first.

    Copies of an event share its id. The newest ids are found first, from that column
    alone; only their rows are then de-duplicated and ordered.
    """
    newest = log.select(F.col("id").alias("__id")).distinct().orderBy(F.col("__id").desc_nulls_last()).limit(limit)
    rows = log.join(F.broadcast(newest), F.col("id").eqNullSafe(F.col("__id")), "left_semi")
    return rows.dropDuplicates(["id"]).orderBy(F.col("id").desc_nulls_last()).limit(limit)


def _normalize(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"[,$]", ""))


def grade_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Pass/fail of each response by substring rules.

    The response is lower-cased with ',' and '$' removed. It passes when it
    contains any accepted string normalised the same way (an empty one matches
    anything), else when it contains the lower-cased truth. A missing response
    or an unknown question fails. ``matched`` names the rule that passed.
    """
    q = questions.select(F.col("id").alias("__qid"), "ground_truth", "acceptable_strings")
    joined = answers.join(q, F.col("question_id") == F.col("__qid"), "left")
    resp = _normalize(F.col("response"))
    acc = F.exists(F.coalesce(F.col("acceptable_strings"), F.array().cast("array<string>")),
                   lambda s: F.instr(resp, _normalize(s)) > 0)
    truth = F.instr(resp, F.lower(F.col("ground_truth"))) > 0
    known = F.col("__qid").isNotNull() & F.col("response").isNotNull()
    matched = (F.when(~known, F.lit(None).cast("string"))
               .when(F.coalesce(acc, F.lit(False)), "acceptable")
               .when(F.coalesce(truth, F.lit(False)), "truth"))
    return joined.select("answer_id", "run_id", "question_id", matched.isNotNull().alias("passed"),
                         matched.alias("matched"))


NUMBER_TRUTH = r"^[-+]?\d+(\.\d+)?\z"
NUMBER_IN_TEXT = r"([-+]?\d*\.\d+|\d+)"
LEAST_TOLERANCE = 0.05


def grade_typed_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Pass/fail of each response by a rule that fits the type of the truth.

    The response is lower-cased with ',' and '$' removed. An accepted string in it always
    passes. Otherwise a truth that is a number passes when the response has a number within
    ``tolerance_pct`` hundredths of a percent (1 by default), or 0.05 if that is more; a JSON
    object when the response has the text of each of its values; any other truth when the
    response has it in lower case. A missing response, truth or question fails. ``rule``
    names the rule that passed.
    """
    truth = F.col("ground_truth")
    number = F.regexp_replace(truth, r"[,$]", "")
    is_object = F.startswith(F.ltrim(truth), F.lit("{")) & F.try_parse_json(truth).isNotNull()
    typed = questions.select(
        F.col("id").alias("__qid"), "acceptable_strings", truth.alias("__truth"),
        F.when(number.rlike(NUMBER_TRUTH), number.cast("double")).alias("__number"),
        F.when(is_object, F.map_values(F.from_json(truth, "map<string,string>"))).alias("__values"),
        F.coalesce(F.col("tolerance_pct"), F.lit(1.0)).alias("__tolerance"))
    joined = answers.join(typed, F.col("question_id") == F.col("__qid"), "left")
    response = _normalize(F.col("response"))
    accepted = F.exists("acceptable_strings", lambda s: F.contains(response, _normalize(s)))
    allowed = F.greatest(0.0001 * F.col("__number") * F.col("__tolerance"), F.lit(LEAST_TOLERANCE))
    close = F.exists(F.regexp_extract_all(response, F.lit(NUMBER_IN_TEXT), F.lit(1)),
                     lambda found: F.abs(found.cast("double") - F.col("__number")) <= allowed)
    complete = F.forall("__values", lambda value: F.contains(response, F.coalesce(value, F.lit("null"))))
    rule = (F.when(accepted, "acceptable")
            .when(F.col("__number").isNotNull(), F.when(close, "number"))
            .when(F.col("__values").isNotNull(), F.when(complete, "object"))
            .when(F.contains(response, F.lower("__truth")), "text"))
    return joined.select("answer_id", "question_id", rule.isNotNull().alias("passed"), rule.alias("rule"))


def run_scorecard(runs: DataFrame, by: str, success: str, latency: str, passed: str | None = None,
                  iterations: str | None = None, started: str | None = None) -> DataFrame:
    """Per group and overall: counts, success %, accuracy %, throughput and latency statistics."""
    keyed = runs.select(col(by).cast("string").alias("__g"), F.lit(False).alias("__all"), "*")
    overall = runs.select(F.lit(None).cast("string").alias("__g"), F.lit(True).alias("__all"), "*")
    both = keyed.unionByName(overall)
    lat = F.nanvl(col(latency).cast("double"), F.lit(None).cast("double"))
    aggs = [F.count(F.lit(1)).alias("requests"),
            (100.0 * F.avg(F.coalesce(col(success), F.lit(False)).cast("int"))).alias("success_pct"),
            F.avg(lat).alias("latency_mean_ms")]
    if passed:
        aggs.append((100.0 * F.avg(F.coalesce(col(passed), F.lit(False)).cast("int"))).alias("accuracy_pct"))
    if iterations:
        aggs.append(F.avg(col(iterations)).alias("mean_iterations"))
    if started:
        span = F.expr(f"timestampdiff(MICROSECOND, min(`{started}`), max(`{started}`))") / 1e6
        aggs.append(span.alias("__span"))
    stats = both.groupBy("__g", "__all").agg(*aggs)
    pct = quantile_table(both.select("__g", "__all", lat.alias("__v")), ["__g", "__all"], "__v",
                         [0.5, 0.9, 0.95, 0.99])
    pct = pct.select(F.col("__g").alias("__pg"), F.col("__all").alias("__pa"), "quantiles")
    cond = stats["__g"].eqNullSafe(pct["__pg"]) & (stats["__all"] == pct["__pa"])
    out = stats.join(pct, cond, "left").drop("__pg", "__pa")
    for i, p in enumerate(["p50", "p90", "p95", "p99"]):
        out = out.withColumn(f"latency_{p}_ms", F.col("quantiles")[i])
    if started:
        out = out.withColumn("per_second", F.when(F.col("__span") > 0, F.col("requests") / F.col("__span")))
    return out.withColumnRenamed("__g", by).drop("quantiles", "n", "__span", "__all")
