"""The operators of this package applied to the tables of a source folder.

Each function takes (spark, source folder) and works on whole tables: the
``documents`` with their ``labels`` and the ``benchmark`` to keep out of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.llm import (contamination, language_model, lines, mixing, pages, phrases, quality, repeats, sentences, sharding,
                             similar, token_counts, whitening)

SHARDS = 16
VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source, f"{name}.parquet"))


def benchmark_hits(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document lies in ten-word windows of benchmark items."""
    found = contamination.find_contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"), size=10)
    items = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """The documents resampled so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, source, "documents"), temperature=0.7)


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document, its place in the shard, and its shard after one more is added."""
    sized = _table(spark, source, "documents").select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(sized, sharding.shard_tree(SHARDS))
    grown = sharding.assign_shards(placed, sharding.shard_tree(SHARDS + 1), name="grown_shard")
    return (sharding.number_slots(grown, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Surface features of every document and whether the quality rules keep it."""
    return (quality.judge(_table(spark, source, "documents"), _table(spark, source, "labels"))
            .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "failed_rules"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return (similar.similar_groups(_table(spark, source, "documents"), shingle=3, percent=90)
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id"))


def texts_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return (sentences.remove_repeated_passages(_table(spark, source, "documents"))
            .select(F.col("id").alias("doc_id"), "n_sentences", F.size("removed").cast("long").alias("n_removed"), "text"))


def texts_without_common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one."""
    return (lines.remove_common_lines(_table(spark, source, "documents"))
            .select(F.col("id").alias("doc_id"), "n_lines", F.size("removed").cast("long").alias("n_removed"), "text"))


def document_tokens(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document; the vocabulary file defaults to one in the folder TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not vocabulary and not folder:
        raise ValueError("pass a vocabulary file, or name the folder of vocabularies in TOKENIZER_DIR")
    path = vocabulary or os.path.join(folder, VOCABULARY)
    return (token_counts.count_tokens(_table(spark, source, "documents"), path)
            .withColumnRenamed("id", "doc_id"))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of every document under a bigram model of six sevenths of them."""
    documents = _table(spark, source, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    scored = language_model.score(documents, model)
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score", "perplexity")


def texts_without_repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = repeats.remove_repeated_strings(_table(spark, source, "documents"), length=400)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return (pages.extract_main_text(_table(spark, source, "pages"))
            .select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every usable embedding on the eight main directions of all, each scaled to variance 1."""
    return whitening.whiten(_table(spark, source, "embeddings"), components=8).withColumnRenamed("id", "vec_id")


def common_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.best_phrases(_table(spark, source, "documents"), min_count=30, top=2000)
