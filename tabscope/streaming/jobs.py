"""Checkpointed Structured Streaming jobs over arriving Parquet files.

Each job reads new files of a folder in arrival order (``maxFilesPerTrigger``
sets the micro-batch size), transforms them with the same row-wise operators
as the batch jobs, and appends to a Parquet table through the file sink. The
file sink commits each micro-batch in its metadata log and the checkpoint
records source offsets and state, so a query stopped after any micro-batch
and restarted from its checkpoint neither loses nor repeats rows.

``drain`` runs a query with the ``availableNow`` trigger: it processes every
file present at start, in as many micro-batches as needed, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabscope.operators import automl, governance


def read_files(spark: SparkSession, source: str, schema: T.StructType,
               files_per_batch: int = 1) -> DataFrame:
    """Stream of the Parquet files arriving in ``source``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def start(df: DataFrame, table: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to the Parquet table ``table`` with its checkpoint."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    return w.start(table)


def drain(df: DataFrame, table: str, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = start(df, table, checkpoint)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def audit_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Audit events with defaults filled, each id kept once across all micro-batches.

    Rows sharing an id are copies, so the first one seen is kept. There is no
    watermark: late rows are kept whatever their delay, so the set of seen ids
    is streaming state held in the checkpoint (use the RocksDB state store
    provider for very large logs).
    """
    events = read_files(spark, source, schema)
    return governance.audit_defaults(events).dropDuplicates(["id"])


def screening_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Code runs labelled with their risk class, flagged runs only (stateless)."""
    runs = read_files(spark, source, schema)
    risk = governance.classify_risk(runs, "question", "code", rows="dataset_rows", cols="dataset_cols")
    return runs.select("run_id", risk.alias("risk"), "started_at").where(F.col("risk").isNotNull())


def risk_counts_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Flagged code runs counted by day of start, task type and risk class.

    There is no watermark: a run counts on its own day however late it arrives. The
    state holds one number for each day, task type and class.
    """
    runs = read_files(spark, source, schema)
    risk = governance.classify_risk(runs, "question", "code", rows="dataset_rows", cols="dataset_cols")
    flagged = runs.select(F.to_date("started_at").alias("day"), "task_type", risk.alias("risk")).where("risk is not null")
    return flagged.groupBy("day", "task_type", "risk").agg(F.count("*").alias("runs"))


def drain_changes(df: DataFrame, table: str, checkpoint: str) -> None:
    """Add the changed rows of a streaming aggregate to ``table``, marked with their micro-batch.

    A micro-batch that runs again after a failure adds the same rows again, which
    ``latest_changes`` doesn't mind.
    """
    def add(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(table)

    query = (df.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).outputMode("update")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_changes(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current row of each key of a table written by ``drain_changes``: that of the last micro-batch."""
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.select(*keys, "last.*")


def scoring_stream(spark: SparkSession, source: str, schema: T.StructType, model_path: str,
                   key: str) -> DataFrame:
    """Predicted class and class-1 probability of arriving rows from a saved model.

    The model and its encoding are loaded once, when the query is defined.
    """
    model, encoding, meta = automl.load_model(spark, model_path)
    rows = read_files(spark, source, schema)
    scored = automl.score(model, encoding, rows)
    labels = F.array(*[F.lit(v) for v in meta["labels"]])
    return scored.select(col_name(key), F.element_at(labels, (F.col("prediction") + 1).cast("int"))
                         .cast("int").alias("predicted"),
                         automl.class_probability(scored, 1).alias("probability"))


def col_name(name: str):
    return F.col("`" + name.replace("`", "``") + "`")
