"""Feature engineering, splitting, model training and evaluation with
Spark ML.  Features are native expressions; medians come from one
``percentile_approx`` aggregate (a handful of numbers reach the driver);
training sets are cached because fitting makes several passes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import features as FX

FEATURES = ["f1", "f2", "f3", "bmi", "risk_category_idx", "special_char_count",
            "price_volatility", "income"]


def customer_features(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        FX.bmi(F.col("weight"), F.col("height")).alias("bmi"),
        FX.risk_category(F.col("age"), F.col("income"), F.col("credit_score")).alias("risk_category"),
        FX.volatility(F.col("price_history")).alias("price_volatility"),
        FX.special_char_count(F.col("description")).alias("special_char_count"))


def approx_medians(df: DataFrame, cols: list[str], rel_error: float = 0.001) -> dict[str, float]:
    acc = int(1 / rel_error)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(c)
                   for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill NULLs (and NaN) of each column with its median."""
    out = df
    for c, m in medians.items():
        v = F.col(c).cast("double")
        out = out.withColumn(c, F.when(v.isNull() | F.isnan(v), F.lit(m)).otherwise(v))
    return out


def split_flag(key: Column, seed: int, test_share: float) -> Column:
    """'train' or 'test' from a seeded hash of the key: independent of file
    layout and partitioning, and the same on every run."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < 1.0 - test_share, "train").otherwise("test")


def prepared(rows: DataFrame) -> DataFrame:
    """Engineered, indexed and imputed feature columns (not yet assembled)."""
    feats = customer_features(rows)
    idx = StringIndexer(inputCol="risk_category", outputCol="risk_category_idx",
                        stringOrderType="frequencyDesc", handleInvalid="keep").fit(feats)
    feats = idx.transform(feats)
    med = approx_medians(feats, FEATURES)
    return impute(feats, med)


def feature_pipeline() -> list:
    return [VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False,
                           withStd=True)]


def fit(train: DataFrame, kind: str, seed: int = 42) -> PipelineModel:
    if kind == "logistic":
        est = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                 regParam=0.01)
    elif kind == "forest":
        est = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50,
                                     maxDepth=10, seed=seed)
    else:
        raise ValueError(kind)
    return Pipeline(stages=[*feature_pipeline(), est]).fit(train)


def positive_probability(scored: DataFrame, name: str) -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability")[1])


def auc(df: DataFrame, score: str, label: str) -> float | None:
    """Exact area under the ROC curve (``numBins=0``: no down-sampling);
    tied scores count one half, as in the rank-sum form."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    clean = df.select(F.col(score).cast("double").alias(score),
                      F.col(label).cast("double").alias(label)).filter(F.col(score).isNotNull())
    counts = clean.agg(F.count_if(F.col(label) == 1.0).alias("p"),
                       F.count_if(F.col(label) == 0.0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    return float(ev.evaluate(clean))


def feature_importance(model: PipelineModel, names: list[str]) -> list[tuple[int, str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return [(i, names[i] if i < len(names) else f"feature_{i}", float(v))
            for i, v in enumerate(imp)]


def cache(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
