"""Automatic tree-ensemble models: task detection, feature choice, imputation,
category bucketing, one-hot encoding, a seeded split, MLlib forests and boosted
trees, held-out metrics, importances and saved models for later scoring.

Encodings are fitted with a few Spark aggregates on the training rows only
(medians, value counts), kept as a small :class:`Encoding`, and applied as
plain column expressions, so the same encoding works on batch and streaming
DataFrames. The vocabulary per column is bounded (all levels of a column with
at most 50, else the top ten plus ``Other``), so the feature vector is too.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, is_numeric, spread
from tabscope.functions.quantiles import column_quantiles
from tabscope.functions.ranking import top_k_per_group

# name fragments that mark identifier-like columns, in the order they are tested
EXCLUDED_NAME_PARTS = ["id", "name", "ticket", "cabin", "url", "description", "uuid", "image"]
WIDE_LEVELS = 50
TOP_LEVELS = 10


def detect_task(df: DataFrame, target: str) -> dict:
    """labelled rows, distinct values, 'classification' or 'regression', and whether >= 10 rows."""
    r = df.agg(F.count(col(target)).alias("n"), F.count_distinct(col(target)).alias("d")).first()
    numeric = is_numeric(df.schema[target].dataType)
    task = "classification" if (not numeric or r["d"] <= 10) else "regression"
    return {"target": target, "labelled_rows": r["n"], "distinct_values": r["d"], "task": task,
            "enough": r["n"] >= 10}


def feature_choice(df: DataFrame, target: str) -> list[tuple[str, bool, str | None]]:
    """(column, kept, first matching excluded fragment) for every column but the target."""
    out = []
    for c in df.columns:
        if c == target:
            continue
        low = c.lower()
        reason = next((p for p in EXCLUDED_NAME_PARTS if p in low), None)
        out.append((c, reason is None, reason))
    return out


def select_features(df: DataFrame, target: str) -> list[str]:
    """Default features: columns other than the target without an identifier-like name."""
    return [c for c, kept, _ in feature_choice(df, target) if kept]


@dataclass
class Encoding:
    """Fitted imputation and one-hot layout of a feature table."""

    numeric: list[str]
    fills: dict[str, float]
    categorical: list[str]
    keep: dict[str, list[str] | None] = field(default_factory=dict)
    null_to: dict[str, str] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    def names(self) -> list[str]:
        """Encoded feature names: numerics, then ``column_level`` indicators."""
        return list(self.numeric) + [f"{c}_{v}" for c in self.categorical for v in self.levels[c]]

    def bucket(self, c: str) -> Column:
        """The level a value of categorical column ``c`` becomes."""
        v = col(c).cast("string")
        keep = self.keep.get(c)
        if keep is not None:
            return F.when(v.isin(*keep), v).otherwise(F.lit("Other"))
        return F.coalesce(v, F.lit(self.null_to[c]))

    def expressions(self) -> list[Column]:
        """One double expression per encoded feature."""
        exprs = [F.coalesce(as_double(c), F.lit(float(self.fills[c]))) for c in self.numeric]
        for c in self.categorical:
            b = self.bucket(c)
            exprs += [(b == F.lit(v)).cast("double") for v in self.levels[c]]
        return exprs

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Append the encoded feature vector (works on streaming DataFrames too)."""
        return df.withColumn(output, array_to_vector(F.array(*self.expressions())))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> Encoding:
        return Encoding(**json.loads(text))


def impute_values(df: DataFrame, names: list[str]) -> dict[str, float]:
    """Median of each numeric column's non-null values, 0.0 for an all-null column."""
    meds = column_quantiles(df, names, [0.5])
    return {n: (meds[n][0] if meds[n] is not None else 0.0) for n in names}


def _level_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """Long-form (ci, v, n): rows per value (null included) of each text column."""
    casts = ", ".join(f"{i}, CAST({col_sql(n)} AS STRING)" for i, n in enumerate(names))
    return (df.selectExpr(f"stack({len(names)}, {casts}) AS (ci, v)")
            .groupBy("ci", "v").agg(F.count(F.lit(1)).alias("n")))


def bucket_levels(df: DataFrame, names: list[str]) -> tuple[dict, dict, dict]:
    """Per text column: the kept top levels of a wide column (None for narrow ones),
    the null replacement of a narrow column, and the resulting sorted level list.

    Only the 51 commonest values per column reach the driver (salted top-k),
    which is enough to tell wide from narrow and to list a narrow column fully.
    """
    if not names:
        return {}, {}, {}
    counts = _level_counts(df, names).persist()
    shape = {r["ci"]: r for r in counts.groupBy("ci").agg(
        F.count("v").alias("distinct"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls")).collect()}
    top = top_k_per_group(counts.where(F.col("v").isNotNull()), ["ci"],
                          [F.col("n").desc(), F.col("v").asc()], WIDE_LEVELS + 1,
                          salt_on=F.xxhash64("v"))
    ranked: dict[int, list] = {}
    for r in top.collect():
        ranked.setdefault(r["ci"], []).append((r["rank"], r["v"]))
    counts.unpersist()
    keep, null_to, levels = {}, {}, {}
    for i, n in enumerate(names):
        r = shape.get(i)
        values = [v for _, v in sorted(ranked.get(i, []))]
        if r is None or r["distinct"] == 0:
            keep[n], null_to[n], levels[n] = None, "Unknown", ["Unknown"]
        elif r["distinct"] > WIDE_LEVELS:
            keep[n] = values[:TOP_LEVELS]
            levels[n] = sorted(set(keep[n]) | {"Other"})
        else:
            keep[n] = None
            null_to[n] = values[0]
            levels[n] = sorted(values)
    return keep, null_to, levels


def col_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fit_encoding(df: DataFrame, features: list[str]) -> Encoding:
    """Fit imputation values and level lists on ``df`` (the training rows)."""
    numeric = [f for f in features if is_numeric(df.schema[f].dataType)]
    categorical = [f for f in features if f not in numeric]
    fills = impute_values(df, numeric)
    keep, null_to, levels = bucket_levels(df, categorical)
    return Encoding(numeric, fills, categorical, keep, null_to, levels)


def bucket_table(df: DataFrame, names: list[str]) -> DataFrame:
    """(column, value, bucket, rows) for every value of every text column, null included."""
    keep, null_to, _levels = bucket_levels(df, names)
    counts = _level_counts(df, names)
    bucket = None
    for i, n in enumerate(names):
        v = F.col("v")
        b = (F.when(v.isin(*keep[n]), v).otherwise(F.lit("Other")) if keep[n] is not None
             else F.coalesce(v, F.lit(null_to[n])))
        bucket = F.when(F.col("ci") == i, b) if bucket is None else bucket.when(F.col("ci") == i, b)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("ci") + 1).cast("int"))
    return counts.select(name.alias("column_name"), F.col("v").alias("value"), bucket.alias("bucket"),
                         F.col("n").alias("rows"))


def split_flags(df: DataFrame, key_cols: list[str], test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Append ``is_test``: rows whose seeded hash of ``key_cols`` falls in the lowest
    ``test_size`` share of all possible hashes. A row keeps its side whatever other rows
    there are, so the share of a small table is only near ``test_size``."""
    h = F.xxhash64(*[col(k) for k in key_cols], F.lit(seed))
    return df.withColumn("is_test", h.cast("double") < F.lit((test_size - 0.5) * 2.0 ** 64))


def classification_metrics(pred: DataFrame, actual: str = "label", predicted: str = "prediction") -> dict:
    """Accuracy, support-weighted F1 (0 where undefined) and the sorted class labels."""
    cells = (pred.select(col(actual).cast("string").alias("a"), col(predicted).cast("string").alias("p"))
             .groupBy("a", "p").count().collect())
    n = sum(r["count"] for r in cells)
    classes = sorted({r["a"] for r in cells} | {r["p"] for r in cells}, key=lambda v: (v is None, v))
    correct = sum(r["count"] for r in cells if r["a"] == r["p"])
    f1w = 0.0
    for c in classes:
        tp = sum(r["count"] for r in cells if r["a"] == c and r["p"] == c)
        support = sum(r["count"] for r in cells if r["a"] == c)
        predicted_c = sum(r["count"] for r in cells if r["p"] == c)
        prec = tp / predicted_c if predicted_c else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec > 0 else 0.0
        f1w += (support / n) * f1 if n else 0.0
    return {"n": n, "accuracy": correct / n if n else 0.0, "f1_weighted": f1w,
            "classes": [c for c in classes if c is not None]}


def regression_metrics(pred: DataFrame, actual: str = "label", predicted: str = "prediction") -> dict:
    """R squared floored at 0 (0 when the actuals are constant), RMSE and MAE, from one aggregate."""
    a, p = as_double(actual), as_double(predicted)
    r = pred.agg(F.count(a).alias("n"), F.avg(a).alias("m"), F.var_pop(a).alias("v"),
                 F.avg(F.pow(a - p, 2)).alias("mse"), F.avg(F.abs(a - p)).alias("mae")).first()
    n = r["n"] or 0
    if not n:
        return {"n": 0, "r2": 0.0, "rmse": None, "mae": None}
    sstot = (r["v"] or 0.0) * n
    ssres = r["mse"] * n
    r2 = max(0.0, 1.0 - ssres / sstot) if sstot > 0 else 0.0
    return {"n": n, "r2": r2, "rmse": r["mse"] ** 0.5, "mae": r["mae"]}


# forest training settings that change speed, not the model: node ids are cached
# between levels, and more nodes are split per pass over the data
TREE_SPEED = {"cacheNodeIds": True, "maxMemoryInMB": 1024}


def make_estimator(task: str, model_type: str, seed: int = 42):
    """The MLlib estimator for a task and model type."""
    if model_type == "random_forest":
        if task == "classification":
            return RandomForestClassifier(numTrees=60, maxDepth=10, featureSubsetStrategy="sqrt", seed=seed,
                                          **TREE_SPEED)
        return RandomForestRegressor(numTrees=60, maxDepth=10, featureSubsetStrategy="all", seed=seed,
                                     **TREE_SPEED)
    if model_type == "gradient_boosting":
        if task == "classification":
            return GBTClassifier(maxIter=60, maxDepth=5, stepSize=0.1, seed=seed)
        return GBTRegressor(maxIter=60, maxDepth=5, stepSize=0.1, seed=seed)
    raise ValueError(f"unknown model type {model_type!r}")


@dataclass
class FittedModel:
    """A trained model with its encoding, label vocabulary and test predictions."""

    task: str
    model_type: str
    encoding: Encoding
    model: object
    labels: list[str] | None
    train_rows: int
    test_rows: int
    predictions: DataFrame
    metrics: dict

    def importances(self, k: int = 10) -> list[tuple[int, str, float, float]]:
        """Top-k impurity importances (rank, feature, fraction, percent)."""
        imp = _importances(self.model)
        names = self.encoding.names()
        ranked = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:k]
        return [(r + 1, names[i], float(imp[i]), 100.0 * float(imp[i])) for r, i in enumerate(ranked)]


def _importances(model) -> list[float]:
    if hasattr(model, "featureImportances"):
        return list(model.featureImportances.toArray())
    subs = [m.featureImportances.toArray() for m in model.models]
    total = [sum(v) / len(subs) for v in zip(*subs)]
    s = sum(total)
    return [v / s for v in total] if s > 0 else total


def train(df: DataFrame, target: str, features: list[str] | None = None, key: list[str] | None = None,
          model_type: str = "random_forest", test_size: float = 0.2, seed: int = 42) -> FittedModel:
    """Detect the task, split, fit the encoding on the training rows, train and score the test rows.

    ``key`` (default: all columns) seeds the split hash. Classification labels
    are the sorted target values as text; more than two classes with boosting
    use one-vs-rest.
    """
    labelled = df.where(col(target).isNotNull())
    info = detect_task(labelled, target)
    if not info["enough"]:
        raise ValueError(f"need at least 10 labelled rows of {target!r}")
    task = info["task"]
    feats = features if features is not None else select_features(df, target)
    # every pass of the training reads the stored rows, a partition in each task
    split = spread(split_flags(labelled, key or labelled.columns, test_size, seed), info["labelled_rows"],
                   key or labelled.columns).persist()
    train_df = split.where(~F.col("is_test"))
    enc = fit_encoding(train_df, feats)
    labels = None
    if task == "classification":
        labels = sorted(r[0] for r in labelled.select(col(target).cast("string")).distinct().collect())
        lab = F.array_position(F.array(*[F.lit(v) for v in labels]), col(target).cast("string")) - 1
        label_expr = lab.cast("double")
    else:
        label_expr = as_double(target)
    prepared = enc.transform(split.withColumn("label", label_expr)).persist()
    train_set = prepared.where(~F.col("is_test"))
    est = make_estimator(task, model_type, seed)
    if task == "classification" and model_type == "gradient_boosting" and len(labels) > 2:
        est = OneVsRest(classifier=est, parallelism=len(labels))
    model = est.fit(train_set)
    pred = model.transform(prepared.where(F.col("is_test")))
    counts = split.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if("is_test").alias("te")).first()
    metrics = (classification_metrics(pred) if task == "classification" else regression_metrics(pred))
    return FittedModel(task, model_type, enc, model, labels, counts["tr"], counts["te"], pred, metrics)


def class_probability(pred: DataFrame, index: int = 1) -> Column:
    """Probability of the class at ``index`` from a probability vector column."""
    return vector_to_array("probability")[index]


def save_model(fitted: FittedModel, path: str) -> None:
    """Save the MLlib model and its encoding under ``path`` (overwriting)."""
    spark = SparkSession.getActiveSession()
    fitted.model.write().overwrite().save(f"{path}/model")
    meta = json.dumps({"task": fitted.task, "model_type": fitted.model_type, "labels": fitted.labels,
                       "encoding": fitted.encoding.to_json(), "class": type(fitted.model).__name__})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[object, Encoding, dict]:
    """Load a model saved by :func:`save_model`: (model, encoding, metadata)."""
    from pyspark.ml import classification, regression
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    cls = getattr(classification, meta["class"], None) or getattr(regression, meta["class"])
    model = cls.load(f"{path}/model")
    return model, Encoding.from_json(meta["encoding"]), meta


def score(model, encoding: Encoding, df: DataFrame) -> DataFrame:
    """Apply a saved model to a batch or streaming DataFrame."""
    return model.transform(encoding.transform(df))


__all__ = ["detect_task", "feature_choice", "select_features", "Encoding", "fit_encoding", "bucket_table",
           "split_flags", "classification_metrics", "regression_metrics", "train", "save_model",
           "load_model", "score"]
