"""Automatic modelling jobs: survival classification, profit regression and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.columns import numeric_columns
from tabscope.operators import automl
from tabscope.sources.tables import load, work_dir

SURVIVAL_TARGET = "Survived"
PROFIT_TARGET = "profit"


def detect_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task and label counts for candidate passenger targets."""
    df = load(spark, data_dir, "passengers")
    rows = []
    for t in ["Survived", "Pclass", "Age", "Fare", "Sex", "Embarked"]:
        i = automl.detect_task(df, t)
        rows.append((t, i["labelled_rows"], i["distinct_values"], i["task"], i["enough"]))
    return spark.createDataFrame(rows, "target string, labelled_rows bigint, distinct_values bigint, "
                                       "task string, enough boolean")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feature choice for predicting store-order profit."""
    df = load(spark, data_dir, "store_orders")
    return spark.createDataFrame(automl.feature_choice(df, PROFIT_TARGET),
                                 "column_name string, kept boolean, reason string")


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill values of the numeric passenger features and the cells they fill."""
    df = load(spark, data_dir, "passengers")
    names = [c for c in numeric_columns(df) if c not in ("PassengerId", "Survived")]
    fills = automl.impute_values(df, names)
    nulls = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in names]).first()
    return spark.createDataFrame([(n, float(fills[n]), nulls[n]) for n in names],
                                 "column_name string, fill_value double, filled bigint")


def bucket_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level each store-order text value becomes in a model."""
    df = load(spark, data_dir, "store_orders")
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return automl.bucket_table(df, names)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature vector of every passenger."""
    df = load(spark, data_dir, "passengers")
    enc = automl.fit_encoding(df, ["Pclass", "Age", "SibSp", "Parch", "Fare", "Sex", "Embarked"])
    names = enc.names()
    return df.select("PassengerId", F.array(*enc.expressions()).alias("features"),
                     F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled passengers."""
    df = load(spark, data_dir, "passengers").where(F.col(SURVIVAL_TARGET).isNotNull())
    return automl.split_flags(df, ["PassengerId"]).select("PassengerId", "is_test")


def _survival_model(spark: SparkSession, data_dir: str) -> automl.FittedModel:
    df = load(spark, data_dir, "passengers")
    return automl.train(df, SURVIVAL_TARGET, key=["PassengerId"], model_type="random_forest")


def _label_value(fitted: automl.FittedModel) -> F.Column:
    labels = F.array(*[F.lit(v) for v in fitted.labels])
    return F.element_at(labels, (F.col("prediction") + 1).cast("int"))


def rf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest survival predictions for the held-out passengers."""
    fitted = _survival_model(spark, data_dir)
    return fitted.predictions.select(
        "PassengerId", F.col(SURVIVAL_TARGET).cast("int").alias("actual"),
        _label_value(fitted).cast("int").alias("predicted"),
        automl.class_probability(fitted.predictions, 1).alias("probability"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important encoded features of the survival forest."""
    fitted = _survival_model(spark, data_dir)
    return spark.createDataFrame(fitted.importances(10),
                                 "rank int, feature string, importance double, percent double")


def save_findings(fitted: automl.FittedModel, path: str) -> None:
    """Write the ten most important features and five actual and predicted test values under ``path``."""
    spark = fitted.predictions.sparkSession
    (spark.createDataFrame(fitted.importances(10), "rank int, feature string, importance double, percent double")
     .write.parquet(f"{path}/importances"))
    value = (lambda c: F.element_at(F.array(*[F.lit(v) for v in fitted.labels]), (F.col(c) + 1).cast("int"))
             ) if fitted.labels else (lambda c: F.col(c).cast("string"))
    (fitted.predictions.select(value("label").alias("actual"), value("prediction").alias("predicted")).limit(5)
     .write.parquet(f"{path}/examples"))


def _profit_model(spark: SparkSession, data_dir: str, model_type: str) -> automl.FittedModel:
    df = load(spark, data_dir, "store_orders")
    return automl.train(df, PROFIT_TARGET, key=["row_id"], model_type=model_type)


def rf_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest profit predictions for the held-out order lines."""
    fitted = _profit_model(spark, data_dir, "random_forest")
    return fitted.predictions.select("row_id", F.col(PROFIT_TARGET).alias("actual"),
                                     F.col("prediction").alias("predicted"))


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree passenger-class predictions for the held-out passengers."""
    df = load(spark, data_dir, "passengers")
    fitted = automl.train(df, "Pclass", key=["PassengerId"], model_type="gradient_boosting")
    return fitted.predictions.select("PassengerId", F.col("Pclass").cast("int").alias("actual"),
                                     _label_value(fitted).cast("int").alias("predicted"))


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree transaction-amount predictions for the held-out transactions."""
    df = load(spark, data_dir, "shop_txns")
    fitted = automl.train(df, "total_amount", model_type="gradient_boosting")
    return fitted.predictions.select("transaction_id", F.col("total_amount").alias("actual"),
                                     F.col("prediction").alias("predicted"))


def train_survival_model(spark: SparkSession, data_dir: str, path: str) -> automl.FittedModel:
    """Train the survival forest and save it, with its encoding, under ``path``."""
    fitted = _survival_model(spark, data_dir)
    automl.save_model(fitted, path)
    return fitted


def auto_model_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic survival classifier: split sizes, feature count and held-out quality.

    The fitted model is saved under the work folder for streaming scoring, with its most
    important features and some test values.
    """
    path = work_dir(spark, "survival-model")
    fitted = train_survival_model(spark, data_dir, path)
    save_findings(fitted, path)
    m = fitted.metrics
    return spark.createDataFrame(
        [(fitted.task, fitted.model_type, fitted.train_rows, fitted.test_rows,
          len(fitted.encoding.names()), m["accuracy"], m["f1_weighted"])],
        "task string, model_type string, train_rows bigint, test_rows bigint, n_features int, "
        "accuracy double, f1_weighted double")


def auto_model_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic profit regressor (gradient boosting): split sizes, feature count and quality."""
    fitted = _profit_model(spark, data_dir, "gradient_boosting")
    path = work_dir(spark, "profit-model")
    automl.save_model(fitted, path)
    save_findings(fitted, path)
    m = fitted.metrics
    return spark.createDataFrame(
        [(fitted.task, fitted.model_type, fitted.train_rows, fitted.test_rows,
          len(fitted.encoding.names()), m["r2"], m["rmse"], m["mae"])],
        "task string, model_type string, train_rows bigint, test_rows bigint, n_features int, "
        "r2 double, rmse double, mae double")


def classification_report(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row of accuracy, weighted F1 and class labels for a prediction table."""
    m = automl.classification_metrics(pred, actual, predicted)
    return pred.sparkSession.createDataFrame(
        [(m["n"], m["accuracy"], m["f1_weighted"], m["classes"])],
        "n bigint, accuracy double, f1_weighted double, classes array<string>")


def regression_report(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row of R squared (floored at 0), RMSE and MAE for a prediction table."""
    m = automl.regression_metrics(pred, actual, predicted)
    return pred.sparkSession.createDataFrame([(m["n"], m["r2"], m["rmse"], m["mae"])],
                                             "n bigint, r2 double, rmse double, mae double")


# Expected-result SQL (DuckDB dialect) for the jobs above whose result SQL can state.

_CANDIDATES = [("Survived", True), ("Pclass", True), ("Age", True), ("Fare", True), ("Sex", False),
               ("Embarked", False)]

DETECT_TASK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS target, COUNT("{c}") AS labelled_rows, COUNT(DISTINCT "{c}") AS distinct_values,
       CASE WHEN {'COUNT(DISTINCT "' + c + '") <= 10' if numeric else 'TRUE'} THEN 'classification'
            ELSE 'regression' END AS task,
       COUNT("{c}") >= 10 AS enough FROM passengers""" for c, numeric in _CANDIDATES)

IMPUTE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COALESCE(quantile_cont("{c}", 0.5), 0.0) AS fill_value,
       COUNT(*) FILTER (WHERE "{c}" IS NULL) AS filled FROM passengers"""
    for c in ["Pclass", "Age", "SibSp", "Parch", "Fare"])

_ORDER_TEXT = ["order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
               "region", "product_id", "category", "sub_category", "product_name"]

BUCKET_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, "{c}" AS value,
       CASE WHEN (SELECT COUNT(DISTINCT "{c}") FROM store_orders) > 50 THEN
              CASE WHEN "{c}" IN (SELECT v FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM store_orders
                                                  WHERE "{c}" IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 10))
                   THEN "{c}" ELSE 'Other' END
            ELSE COALESCE("{c}", (SELECT v FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM store_orders
                                                 WHERE "{c}" IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)),
                          'Unknown') END AS bucket,
       COUNT(*) AS rows
FROM store_orders GROUP BY "{c}\"""" for c in _ORDER_TEXT)
