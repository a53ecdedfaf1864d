"""Score documents for quality with random-indexing word vectors and a small neural network.

Every token owns a fixed sparse random index vector. A token's word vector is the
sum of the index vectors of its neighbours over the training texts, kept in a
table of hashed slots whose size does not depend on the vocabulary. A document is
the mean of its tokens' vectors; a network with one hidden layer scores it, and a
temperature fitted on rows that the network has not seen calibrates the score.

Tokens are runs of letters and digits and runs of other signs, so ``good***`` is
``good`` and ``***``; upper-case words add a token of their own kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import byte_codes, in_parts, words_of
from tessera.session import ship_package

_WORD = {b for b in range(256) if b >= 128 or chr(b).isalnum()}
_SPACE = {b for b in range(33)} | {127}
LETTERS = byte_codes(set(range(256)) - _WORD, fold_case=True)
SIGNS = byte_codes(_WORD | _SPACE, fold_case=False)
CAPITALS = byte_codes(set(range(256)) - set(range(ord("A"), ord("Z") + 1)), fold_case=False)
#: Texts are turned into tokens about this many bytes at a time, since tokens take many times the room of their text.
_PART_BYTES = 2 << 20


class QualityParams(NamedTuple):
    """``training_rows`` bounds the labelled documents that the model is fitted on."""

    training_rows: int = 4_000
    slots: int = 1 << 14
    dimensions: int = 16
    hidden: int = 24
    epochs: int = 60
    learning_rate: float = 0.01
    seed: int = 11


class QualityModel(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of pooled features."""
        return _sigmoid(_logits(self.layers, (features - self.mean) / self.scale) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logits(layers, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]


def index_vectors(params: QualityParams) -> np.ndarray:
    """The random index vector of each slot: four entries of +1 or -1, the rest 0."""
    rng = np.random.default_rng(params.seed)
    out = np.zeros((params.slots, params.dimensions), np.float32)
    for _ in range(4):
        out[np.arange(params.slots), rng.integers(0, params.dimensions, params.slots)] = rng.choice([-1, 1], params.slots)
    return out


def _tokens(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all tokens in text order, each text's bounds in them, and its shape features."""
    words, signs, capitals = (words_of(texts, codes) for codes in (LETTERS, SIGNS, CAPITALS))
    at = np.concatenate([words.starts, signs.starts])
    order = np.argsort(at, kind="stable")
    tokens = (np.concatenate([words.hashes, signs.hashes])[order] % np.uint64(slots)).astype(np.int64)
    bounds = words.bounds + signs.bounds
    size = np.maximum(np.diff(bounds), 1)
    big = np.concatenate([[0], np.cumsum(capitals.ends - capitals.starts)])[capitals.bounds]
    small = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds]
    same = np.zeros(len(tokens) + 1, np.int64)
    np.cumsum(tokens[1:] == tokens[:-1], out=same[2:]) if len(tokens) > 1 else None
    shape = [
        np.diff(signs.bounds) / size,
        np.diff(big) / np.maximum(np.diff(small), 1),
        (same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]) / size,
        np.log1p(np.diff(bounds)),
    ]
    return tokens, bounds, np.stack(shape, axis=1)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of whole texts: the mean word vector, its length, and shares of signs, capitals and repeats.

    A null or empty text has zeros everywhere.
    """
    tokens, bounds, shape = _tokens(texts, len(vectors))
    out = np.zeros((len(bounds) - 1, vectors.shape[1]))
    first = 0
    while first < len(out):  # whole texts, about 100,000 tokens at a time
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 100_000, side="right")) - 1)
        filled = np.flatnonzero(np.diff(bounds[first : last + 1])) + first
        if len(filled):
            own = tokens[bounds[first] : bounds[last]]
            out[filled] = np.add.reduceat(vectors[own], bounds[filled] - bounds[first], axis=0)
        first = last
    out /= np.maximum(np.diff(bounds), 1)[:, None]
    return np.column_stack([out, np.sqrt((out**2).sum(axis=1)), shape])


def word_vectors(texts: list[pa.Array], params: QualityParams) -> np.ndarray:
    """Sum over ``texts`` of the index vectors of each token's two neighbours on either side, at unit length."""
    index = index_vectors(params)
    out = np.zeros((params.slots, params.dimensions))
    for part in texts:
        tokens, bounds, _ = _tokens(part, params.slots)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for distance in (1, 2):
            near = text[distance:] == text[:-distance]
            left, right = tokens[:-distance][near], tokens[distance:][near]
            pairs, times = np.unique(np.concatenate([left * params.slots + right, right * params.slots + left]), return_counts=True)
            owner = pairs // params.slots
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
            if len(firsts):
                out[owner[firsts]] += np.add.reduceat(index[pairs % params.slots] * times[:, None], firsts, axis=0)
    return (out / np.maximum(np.sqrt((out**2).sum(axis=1, keepdims=True)), 1e-9)).astype(np.float32)


def fit(labelled: DataFrame, params: QualityParams = QualityParams()) -> QualityModel:
    """Fit on ``labelled`` (doc_id, text, label 0/1), of which at most ``params.training_rows`` are taken by hashed id.

    Rows without id or label are left out. With no usable row of either kind the
    model gives every text the share of good rows, or 0.5.
    """
    usable = labelled.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = usable.orderBy(F.xxhash64("doc_id"), "label", "text").limit(params.training_rows)
    table = sample.select("text", "label").toArrow().combine_chunks()
    texts = [part.column(0) for part in in_parts(table.to_batches(), 0, _PART_BYTES)]
    labels = table["label"].to_numpy().astype(float)
    vectors = word_vectors(texts, params)
    features = np.concatenate([pooled(t, vectors) for t in texts]) if texts else np.zeros((0, params.dimensions + 5))
    mean = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
    scale = (features.std(axis=0) if len(features) else np.zeros(features.shape[1])) + 1e-6
    calibration = np.arange(len(labels)) % 5 == 4
    x = (features - mean) / scale
    layers = _train(x[~calibration], labels[~calibration], params)
    return QualityModel(vectors, mean, scale, layers, _temperature(_logits(layers, x[calibration]), labels[calibration]))


def _train(x: np.ndarray, y: np.ndarray, params: QualityParams):
    """Weights of the two layers, by Adam on the cross-entropy."""
    rng = np.random.default_rng(params.seed)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    layers = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], params.hidden)), np.zeros(params.hidden),
        np.zeros(params.hidden), np.array([np.log(share / (1 - share))]),
    ]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(params.epochs if 0 < y.sum() < len(y) else 0):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[batch] @ w1 + b1, 0)
            error = (_sigmoid(hidden @ w2 + b2[0]) - y[batch]) / len(batch)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [x[batch].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                layers[k] = layers[k] - params.learning_rate * move
    return tuple(layers)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives held-back rows the highest likelihood."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.25, 8, 60)
    chance = np.clip(_sigmoid(logits[None, :] / options[:, None]), 1e-12, 1 - 1e-12)
    return float(options[np.argmax((labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).sum(axis=1))])


def with_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``documents`` with the score of each whole ``text`` added; every row and column stays."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is set by the parameters alone

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.record_batch([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
            parts = [shared.value.scores(pooled(part.column(0), shared.value.vectors)) for part in in_parts([batch], 0, _PART_BYTES)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn(name, score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame, rows: int = QualityParams().training_rows) -> DataFrame:
    """Training rows: texts with a quality label, without those held out and ids whose labels disagree.

    At most ``rows`` labels are taken, by hashed id, before any text is read.
    """
    agreed = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("_other"))
        .where("label = _other")
    )
    chosen = agreed.drop("_other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
