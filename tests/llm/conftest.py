"""Fixtures for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, id string"


@pytest.fixture()
def documents(spark):
    """Builds documents from texts; the extra columns clash with names that operators use inside."""

    def build(texts, sources=None, langs=None):
        rows = [
            (i, text, langs[i] if langs else None, sources[i] if sources else None, None, "x") for i, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
