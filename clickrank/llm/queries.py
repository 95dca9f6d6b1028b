"""Corpus jobs over the tables of one folder.

Each job is a function ``(spark, tables_dir)`` that applies an operator with
its production settings to a whole table. Where a job's purpose is a check of
real outputs (token ids, kept texts), it returns their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import (
    byte_bpe, decontamination, exact_dedup, fingerprints, language_id, language_model, quality,
    repeated_spans, resampling, sharding, shingle_join, toxicity,
)
from clickrank.llm.corpus import fold, read_table, stored
from clickrank.session import fresh_path

#: Shards that a corpus is divided into for training.
TRAINING_SHARDS = tuple(f"train-{k:03d}" for k in range(64))


def multilingual_encoder(folder: str | None = None) -> byte_bpe.BytePairEncoder:
    """The encoder for many languages in a folder of tokenizers, by default the
    one that the environment variable TOKENIZER_DIR names."""
    return byte_bpe.BytePairEncoder.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, from its text and its page. A fifth of the labels, chosen
    by document id, is held out from training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    held_out = fold("doc_id", 5) == 0
    pages = quality.page_view(read_table(spark, tables_dir, "pages"))
    features = quality.add_content_view(docs).join(pages, "doc_id", "left").select(
        "doc_id", "content_view", quality.metadata_view().alias("metadata_view"))
    features = stored(features, "quality-features")
    model = quality.train(features, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(features.withColumn("held_out", held_out), model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when strings of 50 bytes that an earlier document has are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.arrays_zip("starts", "ends")
    return repeated_spans.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, x: total + x["ends"] - x["starts"]), F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(F.col("starts").isNotNull(), F.size("starts")), F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which one stays: the
    documents are loaded into a new digest index."""
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digest-index"))
    return exact_dedup.label_copies(read_table(spark, tables_dir, "documents"), index)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document. A fifth of them, chosen by
    their ids, is held out from training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.place(docs, TRAINING_SHARDS).select("doc_id", "slot", "shard")


def token_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    encoder = multilingual_encoder(tokenizers)
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), encoder)
    counted = encoded.select("doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"),
                             byte_bpe.ids_digest().alias("ids_sha256"))
    return byte_bpe.decode_documents(counted, encoder).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document contains, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.array_distinct("leaks.item_id").alias("item_ids"), "leaks")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document. A seventh of them, chosen by their
    ids, is held out from counting and training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model, counts = language_model.train(docs.where(~held_out))
    scored = language_model.score_texts(docs.withColumn("held_out", held_out), model, counts)
    return scored.withColumn("train_tokens", F.lit(model.total).cast("bigint")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document. A fifth of the labels, chosen by document
    id, is held out from training to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    lexicon = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out), lexicon)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_terms")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    found = fingerprints.near_copies(read_table(spark, tables_dir, "documents"), words=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they resemble the benchmark's texts."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
