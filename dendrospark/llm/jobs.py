"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.llm import decontamination, language_id, licences, near_duplicates, nearest_vectors, quality, repeated_passages
from dendrospark.llm import sentencepiece_codec, shards, toxicity
from dendrospark.llm.learning import held_out


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    documents = documents_of(spark, data_dir)
    out = held_out(F.col("doc_id"), 4, 2)
    found = language_id.identify(documents, language_id.train(documents.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the four fifths of the labels that are not held out."""
    documents = documents_of(spark, data_dir)
    out = held_out(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~out).select("doc_id", F.col("quality").alias("label"))
    found = quality.score(documents, quality.train(documents, labels))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the three quarters of the labels that are not held out."""
    documents = documents_of(spark, data_dir)
    out = held_out(F.col("doc_id"), 4, 2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score(documents, toxicity.train(documents, labels))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: 80 % of five-word shingles in common."""
    return near_duplicates.groups(documents_of(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 13 words that an earlier one has too, and a digest of the others."""
    kept = repeated_passages.remove_repeats(documents_of(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document lie in passages of benchmark items, and which items those are."""
    phrases = decontamination.phrases_of(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = decontamination.find(documents_of(spark, data_dir), phrases)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece model, and whether they decode to exactly its text."""
    vocabulary = sentencepiece_codec.load(default_model())
    encoded = sentencepiece_codec.encode(documents_of(spark, data_dir).select("doc_id", "text"), vocabulary)
    decoded = sentencepiece_codec.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of at most 64 MB of text that every document goes to."""
    return shards.assign(documents_of(spark, data_dir)).select("doc_id", "shard", "depth", "n_bytes", "shard_bytes")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, among all of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def licence_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that mentions licensing, with its licence family."""
    return licences.find(documents_of(spark, data_dir), licences.train(spark))
