"""The whole way from documents to token shards, and what classifiers may learn from. All made-up texts are built here."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paymart.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, letters, size):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(size))


@pytest.fixture()
def corpus(spark, scratch):
    """Two languages, a copy of every tenth document, two documents with a benchmark item, and some without text."""
    rng = random.Random(13)
    texts = [_prose(rng, "abcdefg" if i % 2 else "hijklmn", 80) for i in range(200)]
    texts += [texts[i].upper() if i % 20 else texts[i] + " ab" for i in range(0, 200, 10)]
    item = _prose(rng, "abcdefg", 20)
    texts[7] = f"{texts[7]} {item} {texts[9]}"
    words = item.split()
    words[4] = "changed"
    texts[11] = f"{texts[11]} {' '.join(words)}"
    rows = [(i, t, ("one", "two")[i % 2] if i < 200 else None, f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(300, None, None, None, 0), (301, "", "one", "s1", 0), (302, "12 34", None, "s0", 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents_and_drop_the_others(spark, corpus):
    docs, kept = queries.table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus)
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = [r.doc_id for r in docs.collect()]
    assert sorted(kept["language"]) == list(range(220))
    assert sorted(kept["near copies"]) == list(range(200))
    assert sorted(kept["benchmark leaks"]) == [i for i in range(200) if i not in (7, 11)]
    assert set(kept["mix"]) <= set(kept["benchmark leaks"]) and len(kept["mix"]) > len(set(kept["mix"]))


def test_pipeline_runs_from_documents_to_the_index_of_shards(spark, corpus):
    index = corpus_pipeline.run(spark, corpus).collect()
    held = {doc for r in index for doc in r.doc_ids}
    assert sorted(r.slot for r in index) == list(range(len(index)))
    assert len(held) > 100 and not held & {7, 11, 200, 219, 300, 301, 302}


def test_held_out_documents_teach_nothing(spark, sf_small, scratch):
    """Predictions stay the same when every held-out language and label is wrong."""
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    fold = lambda n: F.crc32(F.col("doc_id").cast("string").cast("binary")) % n
    docs.withColumn("lang", F.when(fold(5) == 0, "wrong").otherwise(F.col("lang"))).write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("quality", F.when(fold(4) == 2, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{scratch}/labels.parquet")
    for query, folds, held in ((queries.document_languages, 5, 0), (queries.document_quality_scores, 4, 2)):
        found = {r.doc_id: r for r in query(spark, sf_small).collect()}
        assert found == {r.doc_id: r for r in query(spark, scratch).collect()}
        assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == held) for i, r in found.items())
        assert len(found) == docs.count()
