"""From raw documents to token shards: language, near copies, benchmark leaks, mix and training order.

Every stage is a function of (spark, docs, data_dir). All but the last return
documents with the columns they had; the last returns the index of the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import decontaminate, language_codes, mixing, simhash, token_shards
from paymart.llm.queries import table, vocabulary_path
from paymart.llm.storage import stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, empty and letterless texts, and those unlike every language that the labelled documents show."""
    model = language_codes.fit_languages(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_codes.identify_language(rows, model, id_col="row")
    return found.filter("fits").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    surplus = simhash.near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_matches(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source meets its share of words."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def write_token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token shards in training order."""
    return token_shards.write_training_order(docs, vocabulary_path())[1]


STAGES = [
    ("language", keep_identified_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has stored."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
