"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

A text is cut into regions of ``REGION`` bytes. In each region, learned filters
look at overlapping chunks of ``WIDTH`` bytes, ``STRIDE`` apart, that together
cover every byte; the last chunks reach into the next region. The strongest
response of each filter is kept per region. The mean and the maximum of these over
all regions are combined into one probability, so that length does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.samples import labelled_sample
from paymart.llm.text_arrays import slices, text_bytes

WIDTH, STRIDE, REGION, FILTERS = 12, 4, 256, 32
PER_LABEL = 1500
EPOCHS = 8
THRESHOLD = 0.7
_REACH = REGION + WIDTH - STRIDE
_BLOCK = 96


def _byte_features() -> np.ndarray:
    """Per byte value: its eight bits, and whether it is a letter of either case, digit, blank, mark or beyond ASCII."""
    value = np.arange(256)
    kinds = [bytes([v]) for v in value]
    columns = [2 * ((value >> bit) & 1) - 1 for bit in range(8)]
    columns += [[test(k) for k in kinds] for test in (bytes.islower, bytes.isupper, bytes.isdigit, bytes.isspace)]
    columns += [[33 <= v < 127 and not k.isalnum() for v, k in zip(value, kinds)], value >= 128]
    features = np.array(columns, np.float32).T.copy()
    features[0] = 0
    return features


_BYTES = _byte_features()


@dataclass
class QualityNet:
    filters: np.ndarray
    offset: np.ndarray
    average: np.ndarray
    peak: np.ndarray
    bias: float


def _regions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every region, zero beyond the end of its text, and the first region of each text."""
    data, offsets = text_bytes(texts)
    count = np.maximum(1, -(-np.diff(offsets) // REGION))
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(offsets[:-1] - first[:-1] * REGION, count) + np.arange(first[-1]) * REGION
    place = start[:, None] + np.arange(_REACH)
    inside = place < np.repeat(offsets[1:], count)[:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.where(inside, place, len(data))], 0), first


def _chunks(regions: np.ndarray) -> np.ndarray:
    """The features of each region's chunks, one row per chunk."""
    wide = _BYTES[regions].reshape(len(regions), -1)
    size, step = WIDTH * _BYTES.shape[1], STRIDE * _BYTES.shape[1]
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(wide, size, axis=1)[:, ::step]).reshape(-1, size)


def _responses(net: QualityNet, regions: np.ndarray) -> np.ndarray:
    parts = [
        (_chunks(regions[i : i + _BLOCK]) @ net.filters).reshape(-1, REGION // STRIDE, FILTERS).max(1)
        for i in range(0, len(regions), _BLOCK)
    ]
    return np.maximum(np.concatenate(parts) + net.offset, 0)


def score_texts(net: QualityNet, texts: pa.Array) -> np.ndarray:
    """The probability that each text is good."""
    regions, first = _regions(texts)
    best = _responses(net, regions)
    mean = np.add.reduceat(best, first[:-1], axis=0) / np.diff(first)[:, None]
    total = mean @ net.average + np.maximum.reduceat(best, first[:-1], axis=0) @ net.peak + net.bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30).astype(np.float64)))


def train(texts: pa.Array, good: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> QualityNet:
    """Fit by gradient descent with momentum and step sizes per weight; only winning chunks pass gradients on."""
    rng = np.random.default_rng(seed)
    size = WIDTH * _BYTES.shape[1]
    values = [
        rng.normal(0, size**-0.5, (size, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    regions, first = _regions(texts)
    speed, scale, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = rng.permutation(len(good))
        for chosen in np.array_split(order, max(1, len(order) // 24)):
            step += 1
            slope = _gradient(values, regions, first, chosen, good, weight)
            rate = 0.004 * (1 - epoch / epochs) + 0.0004
            for value, g, v, s in zip(values, slope, speed, scale):
                v += 0.1 * (g - v)
                s += 0.01 * (g * g - s)
                value -= rate * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return QualityNet(*values[:4], float(values[4][0]))


def _gradient(values, regions, first, chosen, good, weight) -> list[np.ndarray]:
    """Slopes of the weighted logistic loss over the chosen texts."""
    filters, offset, average, peak, bias = values
    slope = [np.zeros_like(v) for v in values]
    for text in chosen:
        own = regions[first[text] : first[text + 1]]
        for_best, rows = [], []
        for i in range(0, len(own), _BLOCK):
            chunks = _chunks(own[i : i + _BLOCK])
            out = (chunks @ filters).reshape(-1, REGION // STRIDE, FILTERS)
            winner = out.argmax(1)
            for_best.append(np.take_along_axis(out, winner[:, None], 1)[:, 0])
            rows.append(chunks[winner + np.arange(len(winner))[:, None] * (REGION // STRIDE)])
        best = np.maximum(np.concatenate(for_best) + offset, 0)
        chance = 1 / (1 + np.exp(-np.clip(best.mean(0) @ average + best.max(0) @ peak + bias[0], -30, 30)))
        error = np.float32((chance - good[text]) * weight[text] / len(chosen))
        slope[2] += error * best.mean(0)
        slope[3] += error * best.max(0)
        slope[4] += error
        back = np.repeat(error * average[None] / len(best), len(best), 0)
        back[best.argmax(0), np.arange(FILTERS)] += error * peak
        back *= best > 0
        slope[1] += back.sum(0)
        slope[0] += np.einsum("rf,rfk->kf", back, np.concatenate(rows), optimize=True)
    return slope


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = PER_LABEL) -> QualityNet:
    """Train on about ``per_label`` texts of each label (1 good, 0 bad), weighted to the labels' true shares."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    labels = labels.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    counts = {r[0]: r[1] for r in labels.groupBy("label").count().collect() if r[0] is not None}
    chosen = labelled_sample(labels, "id", "label", per_label)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").toArrow()
    if not rows.num_rows:
        zero = np.zeros(FILTERS, np.float32)
        return QualityNet(np.zeros((WIDTH * _BYTES.shape[1], FILTERS), np.float32), zero, zero, zero, 0.0)
    rows = rows.sort_by([("id", "ascending")])
    good = rows["label"].to_numpy()
    share = np.array([counts[x] / (good == x).sum() for x in good])
    return train(pa.concat_arrays(rows["text"].chunks), good, share / share.mean())


def quality_scores(docs: DataFrame, net: QualityNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` from 0 to 1, and ``predicted`` (1 from ``THRESHOLD`` on).

    Null and empty texts get the score of a text without content. Only the id
    and text columns are read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(net))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = QualityNet(**shared.value)
        for batch in slices(batches, "text"):
            found = score_texts(known, batch.column("text"))
            passed = pa.array((found >= THRESHOLD).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found), passed], names=["id", "score", "predicted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
