"""Jobs over scored customers (``feature_rows``): features, imputation,
splits, model training, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import ml
from opslake.session import run_folder
from opslake.sources.files import write_table
from opslake.sources.tables import read_table

SEED = 42
TEST_SHARE = 0.2


def rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_rows")


def customer_features(spark: SparkSession, base: str) -> DataFrame:
    return ml.customer_features(rows(spark, base)).select(
        "row_id", "bmi", "risk_category", "price_volatility", "special_char_count")


def impute_income_median(spark: SparkSession, base: str) -> DataFrame:
    r = rows(spark, base)
    m = ml.approx_medians(r, ["income"], rel_error=0.001)["income"]
    return r.select("row_id",
                    F.coalesce(F.col("income"), F.lit(m)).alias("income_filled"),
                    F.col("income").isNull().alias("imputed"))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return rows(spark, base).select(
        "row_id", ml.split_flag(F.col("row_id"), SEED, TEST_SHARE).alias("split"))


def _split(spark: SparkSession, base: str):
    data = ml.prepared(rows(spark, base)).withColumn(
        "split", ml.split_flag(F.col("row_id"), SEED, TEST_SHARE))
    train = ml.cache(data.filter(F.col("split") == "train"))
    test = data.filter(F.col("split") == "test")
    return train, test


def _fit_and_score(spark: SparkSession, base: str, kind: str, save_as: str):
    train, test = _split(spark, base)
    model = ml.fit(train, kind, SEED)
    model.write().overwrite().save(f"{run_folder(spark, save_as)}")
    scored = ml.positive_probability(model.transform(test), "prob")
    return model, scored, train


def fit_logistic_model(spark: SparkSession, base: str) -> DataFrame:
    _, scored, _ = _fit_and_score(spark, base, "logistic", "logistic_model")
    return scored.select("row_id", "label", F.col("prob").alias("probability"),
                         F.when(F.col("prob") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def fit_forest_model(spark: SparkSession, base: str) -> DataFrame:
    _, scored, _ = _fit_and_score(spark, base, "forest", "forest_model")
    return scored.select("row_id", "label", F.col("prob").alias("probability"),
                         F.when(F.col("prob") > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def forest_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    model, _, _ = _fit_and_score(spark, base, "forest", "forest_model")
    imp = ml.feature_importance(model, ml.FEATURES)
    df = spark.createDataFrame(imp, "idx INT, feature STRING, importance DOUBLE")
    return df.withColumn("text", F.format_string("%s: %.4f", F.col("feature"), F.col("importance")))


def score_customers(spark: SparkSession, base: str) -> DataFrame:
    """Train both models on the cached 80% split, save them, report each
    model's test AUC, and score the test rows with the 0.4/0.6 ensemble."""
    train, test = _split(spark, base)
    lr = ml.fit(train, "logistic", SEED)
    rf = ml.fit(train, "forest", SEED)
    folder = run_folder(spark, "customer_models")
    lr.write().overwrite().save(f"{folder}/logistic")
    rf.write().overwrite().save(f"{folder}/forest")
    a = ml.positive_probability(lr.transform(test), "lr_prob").select("row_id", "label", "lr_prob")
    b = ml.positive_probability(rf.transform(test), "rf_prob").select("row_id", "rf_prob")
    from opslake.functions.features import ensemble
    out = a.join(b, "row_id").withColumn("ensemble_prob",
                                         ensemble(F.col("lr_prob"), F.col("rf_prob")))
    out = out.withColumn("prediction", F.when(F.col("ensemble_prob") > 0.5, 1.0).otherwise(0.0))
    write_table(out, f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    report = spark.createDataFrame(
        [(m, ml.auc(scores, c, "label")) for m, c in
         (("logistic", "lr_prob"), ("forest", "rf_prob"), ("ensemble", "ensemble_prob"))],
        "model STRING, test_auc DOUBLE")
    write_table(report, f"{folder}/test_auc")
    train.unpersist()
    return scores.select("row_id", "label", "lr_prob", "rf_prob", "ensemble_prob", "prediction")


def score_auc(spark: SparkSession, base: str) -> DataFrame:
    r = rows(spark, base).filter(F.col("f1").isNotNull())
    c = r.agg(F.count_if(F.col("label") == 1.0).alias("p"),
              F.count_if(F.col("label") == 0.0).alias("n")).first()
    value = ml.auc(r, "f1", "label")
    return spark.createDataFrame([(int(c["p"]), int(c["n"]), value)],
                                 "positives BIGINT, negatives BIGINT, auc DOUBLE")
