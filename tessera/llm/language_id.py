"""Tell the language of a text: first its family, then the language among its relatives.

Texts are described by how often each group of two or three neighbouring letters
occurs, with case folded and everything but letters taken as a space. Linear
support vector machines decide: one for each family against all others, and within
a family one for each pair of languages. As they have no constant term, what a
whole text scores is the mean score of its letter groups, so texts of any length are
read in one pass and a task keeps one number per text and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_parts, text_buffer
from tessera.session import ship_package

#: Families of closely related languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "da", "no", "sv", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "ro", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
}
_SLICE = 1 << 18
_SPACE = 32
#: Bytes as letters see them: all ASCII signs but letters are spaces.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256))
#: Letter groups that hold nothing but spaces or cross the end of a text count for nothing.
_IGNORED = 0


class LanguageParams(NamedTuple):
    """``training_rows`` bounds the labelled documents that the machines are fitted on, shared by all languages."""

    training_rows: int = 4_000
    slots: int = 1 << 12
    steps: int = 300
    strictness: float = 1e-4


class LanguageModel(NamedTuple):
    """``weights[slot]`` holds the weight of each machine: families first, then pairs of related languages."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def _slots(texts: pa.Array, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all letter groups of ``texts`` and the texts they belong to, some at a time."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    for first in range(0, len(data), _SLICE):
        codes = data[first : first + _SLICE + 2].astype(np.uint32)
        size = min(_SLICE, len(data) - first)
        codes = np.concatenate([codes, np.full(size + 2 - len(codes), _SPACE, np.uint32)])
        text = np.searchsorted(offsets, np.arange(first, first + size), side="right") - 1
        left = offsets[text + 1] - np.arange(first, first + size)  # bytes up to the end of the text
        two = codes[:-2] << np.uint32(8) | codes[1:-1]
        three = two << np.uint32(8) | codes[2:]
        for group, length in ((two, 2), (three, 3)):
            slot = 1 + ((group * np.uint32(2_654_435_761)) >> np.uint32(8)) % np.uint32(slots - 1)
            blank = group == (0x2020 if length == 2 else 0x202020)
            yield np.where(blank | (left < length), _IGNORED, slot).astype(np.int64), text


def _sums(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For every text the mean over its letter groups of ``weights[slot]``; zeros for a text without any."""
    totals = np.zeros((len(texts), weights.shape[1] + 1))
    counted = np.column_stack([weights, np.ones(len(weights), weights.dtype)])
    counted[_IGNORED] = 0
    for slots, text in _slots(texts, len(weights)):
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        totals[text[starts]] += np.add.reduceat(counted[slots], starts, axis=0)
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)


def _frequencies(documents: DataFrame, params: LanguageParams) -> tuple[np.ndarray, np.ndarray]:
    """The language and the letter-group frequencies of every training document, counted in the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1, 2 << 20):
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for slots, text in _slots(part.column(1), params.slots):
                found.append(np.unique((text * params.slots + slots)[slots != _IGNORED], return_counts=True))
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            times = np.bincount(place, np.concatenate([n for _, n in found]), len(keys))
            text = keys // params.slots
            shares = times / np.maximum(np.bincount(text, times, part.num_rows), 1)[text]
            bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
            slots = pa.ListArray.from_arrays(bounds, pa.array(keys % params.slots, pa.int32()))
            yield pa.record_batch([part.column(0), slots, pa.ListArray.from_arrays(bounds, pa.array(shares, pa.float32()))], ["lang", "slots", "shares"])

    table = documents.select("lang", "text").mapInArrow(count, "lang string, slots array<int>, shares array<float>").toArrow()
    out = np.zeros((table.num_rows, params.slots), np.float32)
    for i, (slots, shares) in enumerate(zip(table["slots"], table["shares"])):
        out[i, slots.values.to_numpy()] = shares.values.to_numpy()
    lettered = out.any(axis=1)
    return np.array(table["lang"].to_pylist(), object)[lettered], out[lettered]


def _machine(x: np.ndarray, sign: np.ndarray, params: LanguageParams) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by accelerated gradient steps.

    Rows of either sign weigh the same in total, however many there are.
    """
    share = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(np.float32)
    sign = sign.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    length = np.float32(1 / (2 * (share @ (x * x).sum(axis=1)) + params.strictness))
    for step in range(params.steps):
        short = np.maximum(1 - sign * (x @ ahead), 0)
        moved = ahead - length * (np.float32(params.strictness) * ahead - 2 * ((share * sign * short) @ x))
        w, ahead = moved, moved + np.float32(step / (step + 3)) * (moved - w)
    return w


def fit(labelled: DataFrame, params: LanguageParams = LanguageParams(), families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit the machines on ``labelled`` (lang, text); rows without language or letters are left out."""
    ship_package(labelled.sparkSession)
    langs, x = _frequencies(labelled.where(F.col("lang").isNotNull()), params)
    known = sorted(set(langs))
    named = {lang: family for family, members in families.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for lang in known:
        groups.setdefault(named.get(lang, f"only {lang}"), []).append(lang)
    scale = 1 / max(float(np.sqrt((x * x).sum(axis=1)).mean()) if len(x) else 1.0, 1e-9)
    x *= scale
    machines = [_machine(x, np.where(np.isin(langs, members), 1, -1), params) for members in groups.values()]
    pairs = [pair for members in groups.values() for pair in combinations(members, 2)]
    for a, b in pairs:
        rows = np.isin(langs, (a, b))
        machines.append(_machine(x[rows], np.where(langs[rows] == a, 1, -1), params))
    weights = np.stack(machines, axis=1) * scale if machines else np.zeros((params.slots, 0), np.float32)
    return LanguageModel(list(groups.values()), pairs, weights.astype(np.float32))


def decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row of ``margins`` and how sure it is, from 0 to 1.

    The family with the largest margin wins, then the language that wins most pairs within it, with
    ties to the larger sum of margins. The least clear of these decisions sets the score.
    """
    count = len(model.families)
    best = margins[:, :count].argmax(axis=1)
    rest = np.where(np.arange(count) == best[:, None], -np.inf, margins[:, :count])
    sure = margins[np.arange(len(margins)), best] - rest.max(axis=1) if count > 1 else np.full(len(margins), np.inf)
    langs = np.empty(len(margins), object)
    for number, members in enumerate(model.families):
        rows = np.flatnonzero(best == number)
        wins = np.zeros((len(rows), len(members)))
        closest = np.full((len(rows), len(members)), np.inf)
        for k, (a, b) in enumerate(model.pairs, count):
            if a in members:
                margin = margins[rows, k]
                for lang, toward in ((members.index(a), margin), (members.index(b), -margin)):
                    wins[:, lang] += (toward > 0) + 1e-3 * np.tanh(toward)
                    closest[:, lang] = np.minimum(closest[:, lang], 2 * toward)
        winner = wins.argmax(axis=1)
        langs[rows] = np.array(members, object)[winner]
        sure[rows] = np.minimum(sure[rows], closest[np.arange(len(rows)), winner])
    return langs, 1 / (1 + np.exp(-np.clip(sure, -30, 30)))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` for each whole ``text``; every row stays.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # slots x machines, whatever the data

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [pa.array([], pa.string())], [pa.array([], pa.float64())]
            for part in in_parts([pa.record_batch([texts], ["text"])], 0):
                lang, score = decide(shared.value, _sums(part.column(0), shared.value.weights))
                langs.append(pa.array(lang, pa.string()))
                scores.append(pa.array(score, pa.float64()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(langs), pa.concat_arrays(scores)], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.families))
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    found = documents.withColumn("_predicted", predict("text") if model.families else F.lit(None).cast("struct<lang:string,score:double>"))
    return found.select(
        *kept, F.when(lettered, F.col("_predicted.lang")).otherwise("und").alias("lang_pred"),
        F.when(lettered, F.col("_predicted.score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_documents(documents: DataFrame, rows: int = LanguageParams().training_rows) -> DataFrame:
    """``(lang, text)`` of documents to learn from, without those held out, at most ``rows`` in all.

    Every language gets the same share, taken by hashed id before any text is read.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang")
    langs = usable.select("lang").distinct().count()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= max(rows // max(langs, 1), 1)).drop("_rank")
    return documents.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("lang", "text")
