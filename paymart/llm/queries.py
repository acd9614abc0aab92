"""Each operator applied to its whole table; functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    decontaminate,
    embedding_dedup,
    language_codes,
    mixing,
    page_diff,
    quality_net,
    repetition,
    simhash,
    substring_dedup,
    token_shards,
    warc,
)
from paymart.llm.samples import crc_fold

VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and which documents to keep."""
    return repetition.repetition_quality(table(spark, data_dir, "documents"))


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards in training order; returns the index of sequences."""
    return token_shards.write_training_order(table(spark, data_dir, "documents"), vocabulary_path())[1]


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids, by checksum, is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    net = quality_net.fit_quality(docs, labels.filter(crc_fold("doc_id", 4) != 2), "doc_id", "text", "quality")
    scores = quality_net.quality_scores(docs, net)
    return scores.select("doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids, by checksum, is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = language_codes.fit_languages(docs.filter(crc_fold("doc_id", 5) != 0), "doc_id", "text", "lang")
    found = language_codes.identify_language(docs, model)
    return found.select("doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives, as read back from them."""
    folder, _ = warc.write_archives(table(spark, data_dir, "pages"))
    number = lambda name: F.col(name).cast("long")
    return warc.read_archives(spark, folder).select(
        number("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_diff.extract_articles(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the closest match."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = decontaminate.benchmark_matches(docs, items)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("item_ids"), F.max("similarity").alias("similarity"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many copies, and so words, of every document the mix of sources takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that occur more than once."""
    return substring_dedup.remove_repeated_strings(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, and which vector of each group to keep."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
