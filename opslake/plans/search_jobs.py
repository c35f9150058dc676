"""Jobs over documents, embeddings, labels and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import search as S
from opslake.session import run_folder
from opslake.sources.files import write_table
from opslake.sources.tables import read_table


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return S.word_count(documents(spark, base))


def build_postings(spark: SparkSession, base: str) -> str:
    """Build and store the postings table; returns its path."""
    folder = run_folder(spark, "postings")
    write_table(S.postings(documents(spark, base)), folder)
    return folder


def keyword_search(spark: SparkSession, base: str, terms: tuple[str, ...] = ("the", "und"),
                   k: int = 10) -> DataFrame:
    path = build_postings(spark, base)
    post = spark.read.parquet(path)
    n_docs = documents(spark, base).count()
    return S.search(post, n_docs, list(terms), k, "any")


def search_facets(spark: SparkSession, base: str, term: str = "de") -> DataFrame:
    d = documents(spark, base)
    hits = d.filter(F.array_contains(S.tokens("text"), term))
    return S.facets(hits, ["lang", "source"])


def vector_knn(spark: SparkSession, base: str) -> DataFrame:
    return S.knn(read_table(spark, base, "embeddings"), 5)


def chat_training_records(spark: SparkSession, base: str) -> DataFrame:
    return S.chat_records(read_table(spark, base, "conversations"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    return S.duplicate_texts(documents(spark, base))


def document_sample(spark: SparkSession, base: str) -> DataFrame:
    return S.seeded_sample(documents(spark, base).select("doc_id", "lang"), "doc_id", 50, 42)


def text_quality_features(docs: DataFrame) -> DataFrame:
    """Document statistics that separate junk from prose, as native
    expressions: shares of upper-case letters and punctuation, the share of
    distinct lines, and the log length."""
    t = F.coalesce(F.col("text"), F.lit(""))
    n = F.greatest(F.length(t), F.lit(1))

    def share(pattern: str):
        return F.regexp_count(t, F.lit(pattern)) / n

    lines = F.split(t, "\n")
    return docs.select(
        "*", share(r"\p{Lu}").alias("upper_share"), share(r"\p{P}").alias("punct_share"),
        (F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))).alias("line_share"),
        F.log1p(F.length(t).cast("double")).alias("log_chars"))


def text_quality_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train a quality classifier on labelled documents (80% by seeded hash
    of doc_id) and predict the held-out 20%.  Features: TF-IDF of the
    lower-cased words plus document statistics."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from opslake.operators.ml import split_flag
    d = documents(spark, base).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lab = read_table(spark, base, "labels").select("doc_id", "quality").filter(
        F.col("quality").isNotNull())
    data = text_quality_features(d.join(lab, "doc_id")).withColumn(
        "split", split_flag(F.col("doc_id"), 42, 0.2)).withColumn(
        "label", F.col("quality").cast("double"))
    train = data.filter(F.col("split") == "train").cache()
    test = data.filter(F.col("split") == "test")
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "upper_share", "punct_share", "line_share",
                                   "log_chars"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)])
    model = pipe.fit(train)
    model.write().overwrite().save(run_folder(spark, "quality_model"))
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", F.col("quality").cast("int"), "probability",
                         F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def text_overlap_scores(spark: SparkSession, base: str) -> DataFrame:
    """Generated texts scored against their references, each and all together."""
    texts = read_table(spark, base, "search_texts").where(F.col("kind") == "candidate").dropDuplicates(["text_id"])
    return S.text_and_corpus_scores(texts.select(F.col("text_id").alias("pair_id"), "reference", F.col("text").alias("candidate")))
