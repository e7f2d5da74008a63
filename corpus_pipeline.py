"""Turns raw documents into an encoded training corpus, one written stage after another.

Each stage takes (spark, docs, data folder) and returns the documents that it keeps, with the
columns of ``documents``; the last adds the token ids. ``run`` writes every stage's result to the
cluster's shared checkpoint folder and reads it again as the next one's input, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.llm import decontamination, language_id, near_duplicates, quality, sentencepiece_codec
from dendrospark.llm.jobs import default_model, documents_of
from dendrospark.session import cut_lineage


def whole_rows(docs: DataFrame) -> DataFrame:
    """The texts with their whole rows as ``doc_id``, so that each row gets the result of its own text; ids can be null or occur again."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without letters, or between two languages."""
    found = language_id.identify(whole_rows(docs), language_id.train(documents_of(spark, sf_dir)))
    return found.where("lang_pred != 'und' and not ambiguous").select("doc_id.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble the ones labelled as low quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = quality.score(whole_rows(docs), quality.train(documents_of(spark, sf_dir), labels))
    return found.where("score >= 0.3").select("doc_id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: of those with the smallest id, the first; null ids come last."""
    rows = cut_lineage(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_key")))
    found = near_duplicates.groups(rows.select(F.col("row_key").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = found.join(rows.select("row_key", "document.doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select("document.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; a document of nothing else goes."""
    phrases = decontamination.phrases_of(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    kept = decontamination.remove(docs, phrases).where(F.trim("text") != "")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.load(default_model()))


STAGES = [
    ("language identification", keep_known_language),
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus of a data folder's documents."""
    docs = documents_of(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
