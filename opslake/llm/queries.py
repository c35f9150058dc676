"""Jobs on the corpus tables of a folder, each with one result table.

Every job applies its operator to the whole table and reports the result in a
compact form: checksums of texts and lists in place of the texts and lists
themselves, which the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import (embedding_dedup, language_id, line_dedup, nearest_neighbours, packing, personal_data,
                         sentence_pieces, simhash_dedup, substring_dedup, token_counts, toxicity)
from opslake.llm import vector_codes as compression
from opslake.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fold number that depends on the document's id only; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "spans")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that an earlier line repeats or nearly repeats."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc.doc_id", F.col("lines").alias("n_lines"), F.col("removed").alias("n_removed"),
        _sha256(F.col("doc.text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the well-known forms, and all positions."""
    found = personal_data.find(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into few training sequences of 1,024."""
    return packing.pack(packing.token_pieces(read_table(spark, folder, "documents")))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"),
                        _sha256(F.col("text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours.search(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold(3) != 1))
    return language_id.identify(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the first of each is kept."""
    found = embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and the checksum of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = sentence_pieces.encode(read_table(spark, folder, "documents"), model)
    return sentence_pieces.decode(ids, model).select("doc_id", "ids", _sha256(F.col("text")).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-part code of every embedding, with its error and that of its label's embeddings."""
    found, codebooks = compression.compress(read_table(spark, folder, "embeddings"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether they are more than 2,048, and how many characters these cover."""
    found = token_counts.count_tokens(read_table(spark, folder, "documents"), 2048)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fits")
