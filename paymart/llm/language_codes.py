"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed byte n-grams tells the languages that have the bit from those that do
not. A text takes the language whose codeword has the least loss against the
classifiers' margins, so that single wrong bits are outvoted. When the second
best codeword is nearly as good, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.samples import labelled_sample
from paymart.llm.text_arrays import slices, text_bytes, text_parts

UNDETERMINED = "und"
PER_LANGUAGE = 1000
BUCKETS = 1 << 14
SMOOTHING = 0.5
SHARPNESS = 8.0
LEAST_GAP = 0.05
#: Texts are judged in slices of this many bytes, as each byte needs a margin for every bit of a codeword.
PREDICT_BYTES = 1 << 20
#: Texts with more loss fit no codeword. Texts of known languages stay near 0.02 at most, random letters start near 0.1.
MOST_LOSS = 0.1


@dataclass
class LanguageModel:
    """``codes`` has a row of +1 and -1 per language, ``weights`` a row of bit margins per n-gram bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(count: int, seed: int = 11) -> np.ndarray:
    """Distinct two-way splits of ``count`` languages as columns: all of them up to six, else well-spread ones."""
    if count < 2:
        return np.ones((count, 1), np.float32)
    if count <= 6:
        bits = np.arange(1, 1 << (count - 1))
        return np.where((bits >> np.arange(count)[:, None]) & 1, 1, -1).astype(np.float32)
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(count)))
    tries = [np.where(rng.random((count, width)) < 0.5, -1, 1) for _ in range(50)]
    tries = [c for c in tries if (np.abs(c.sum(0)) < count).all()] or tries
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(count))).astype(np.float32)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the byte trigram at each position of the texts, and each text's offset.

    Texts are joined with two blanks in between, which also mark their edges.
    """
    data, offsets = text_bytes(texts)
    count = len(offsets) - 1
    padded = np.full(len(data) + 2 * count + 2, 32, np.uint32)
    text = np.repeat(np.arange(count), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * text + 2] = data
    code = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(18), offsets + 2 * np.arange(count + 1)


def fit_languages(
    rows: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Fit the bit classifiers on about ``per_language`` labelled texts of each language.

    Each bit's classifier weighs an n-gram by the log of its frequency ratio
    between the two sides, with every language counting alike within its side.
    """
    table = labelled_sample(
        rows.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")),
        "id", "lang", per_language,
    ).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    place = {name: i for i, name in enumerate(languages)}
    for batch in slices(table.to_batches(), "text"):
        grams, offsets = _ngrams(batch.column("text"))
        known = np.array([place[name] for name in batch.column("lang").to_pylist()])
        known = np.append(np.repeat(known, np.diff(offsets)), known[-1])
        grams = np.append(grams, grams[-1:]) if len(grams) < len(known) else grams[: len(known)]
        counts += np.bincount(known * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
    codes = codewords(len(languages))
    share = counts / counts.sum(1, keepdims=True)
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    side = lambda member: (member.T @ share) / np.maximum(member.sum(0), 1)[:, None]
    weights = np.log((side(ones) + 1e-9) / (side(zeros) + 1e-9)).T if len(languages) > 1 else np.ones((BUCKETS, 1))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language by logistic loss, its probability, its lead in mean loss over the second, and its own mean loss."""
    loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * model.codes[None]).mean(2)
    order = np.sort(loss, axis=1)
    chance = np.exp(-model.codes.shape[1] * (loss - order[:, :1]))
    gap = order[:, 1] - order[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
    return loss.argmin(1), 1 / chance.sum(1), gap, order[:, 0]


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (0 to 1),
    ``ambiguous`` and ``fits``: whether the text is like any language the model knows, which
    a model of a single language cannot deny. Null texts and texts without a letter are ``und`` with score
    0 and do not fit, as is everything when the model saw no language. Repeated rows are
    each predicted alike. Only the id and text columns are read; the id may be of any
    type, also a struct that carries a whole row along.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(text_col)).alias("text"),
    )
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        labels = pa.array([*known.languages, UNDETERMINED])
        for batch in slices(batches, "text", PREDICT_BYTES):
            texts = batch.column("text")
            best, score = np.full(len(texts), len(known.languages)), np.zeros(len(texts))
            gap, loss = np.full((2, len(texts)), np.inf)
            lettered = np.flatnonzero(pa.compute.is_valid(texts).to_numpy(zero_copy_only=False))
            if known.languages and len(lettered):
                total, size = 0.0, 0
                for part, _ in text_parts(texts):
                    grams, offsets = _ngrams(part)
                    total = total + np.add.reduceat(known.weights[grams], offsets[:-1], axis=0)
                    size = size + np.diff(offsets)
                margins = total / size[:, None]
                best[lettered], score[lettered], gap[lettered], loss[lettered] = decode(known, margins[lettered])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), labels.take(pa.array(best)), pa.array(score), pa.array(gap < LEAST_GAP), pa.array(loss <= MOST_LOSS)],
                names=["id", "lang_pred", "score", "ambiguous", "fits"],
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean, fits boolean"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
