"""Find the phrases of each language whose words belong together.

The counts of all phrases are kept as sorted streams, after the way large n-gram
models are estimated. A scan of the texts yields one window of words for each word,
counted within each task. In prefix order, windows that start alike lie next to each
other: summed up they give the counts of the phrases that are one word shorter.
Candidates then meet the counts of their parts in merge joins of two sorted streams:
ordered by their first words for the left part, by their last words for the right
part, and by the phrases inside them for the longer phrases that contain a shorter
one. No table of counts is ever held in memory or sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.groups import stored
from tessera.llm.words import byte_codes, in_parts, mixed, text_buffer, words_of
from tessera.session import ship_package

#: Phrases don't reach over these signs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_codes({*b" \t", *BREAKS}, fold_case=True)
_PART_BYTES = 6 << 20


def _counted(langs: pa.Array, texts: pa.Array, max_words: int) -> Iterator[pa.RecordBatch]:
    """``(lang, window, n)`` for the phrases of some texts.

    Windows hold ``max_words`` words, with a tab before the last one, or one less at the end of a
    piece. Phrases of up to ``max_words - 2`` words are counted apart, and all words as an empty window.
    """
    words = words_of(texts, _WORDS)
    count = len(words.hashes)
    if not count:
        return
    sizes = words.ends - words.starts
    inside = np.frombuffer(words.data.tobytes().translate(_WORDS), np.uint8) != 0
    letters = np.frombuffer(words.data.tobytes().lower(), np.uint8)[inside]  # bytes.lower() changes A-Z alone
    spelled = pa.StringArray.from_buffers(count, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.py_buffer(letters))
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    breaks = np.flatnonzero(np.isin(words.data, np.frombuffer(BREAKS, np.uint8)))
    piece = np.searchsorted(breaks, words.starts)
    joined = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])  # with the word before
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy()[text].astype(np.uint64)
    yield _batch(coded.dictionary, [pa.array([""] * len(coded.dictionary))], np.bincount(lang.astype(np.int64), minlength=len(coded.dictionary)), False)

    fingerprint, reach = mixed(lang + np.uint64(1)), np.ones(count, np.int64)

    def phrases(length: int, full: bool = False) -> pa.RecordBatch:
        """The different phrases of ``length`` words whose first words reach no further yet."""
        at = np.flatnonzero(reach == length)
        _, first, times = np.unique(fingerprint[at], return_index=True, return_counts=True)
        at = at[first]
        return _batch(coded.dictionary.take(pa.array(lang[at])), [spelled.take(pa.array(at + i)) for i in range(length)], times, full)

    for length in range(1, max_words + 1):
        if length > 1:
            reach[: count - length + 1][(reach[: count - length + 1] == length - 1) & joined[length - 2 :]] = length
        at = np.flatnonzero(reach == length)
        fingerprint[at] = mixed(fingerprint[at] * np.uint64(3) + words.hashes[at + length - 1])
        if length <= max_words - 2:
            yield phrases(length)
    yield phrases(max_words - 1)
    yield phrases(max_words, full=True)


def _batch(langs: pa.Array, words: list[pa.Array], times: np.ndarray, full: bool) -> pa.RecordBatch:
    phrase = words[0] if len(words) == 1 else pc.binary_join_element_wise(*words[: len(words) - full], " ")
    if full:
        phrase = pc.binary_join_element_wise(phrase, words[-1], "\t")
    return pa.record_batch([langs, phrase, pa.array(times, pa.int64())], ["lang", "window", "n"])


def phrase_counts(documents: DataFrame, max_words: int = 3, least: int = 10) -> DataFrame:
    """How often the phrases of up to ``max_words`` (2 or more) words occur in each language.

    Returns ``(lang, phrase, words, f)`` for phrases that occur ``least`` times or more, and a row
    with an empty phrase and 0 words for all words of the language.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1, _PART_BYTES):
            yield from _counted(part.column(0), part.column(1), max_words)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    head = F.substring_index("window", "\t", 1)
    windows = texts.mapInArrow(count, "lang string, window string, n bigint").repartition("lang", head).withColumn("head", head)
    # All windows that start alike are in one task, so neither step below shuffles again.
    summed = windows.groupBy("lang", "head", "window").agg(F.sum("n").alias("f"))
    alike = Window.partitionBy("lang", "head").orderBy("window")
    total = F.sum("f").over(alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = summed.withColumn("all", total).withColumn("row", F.row_number().over(alike))
    longest = F.when(F.col("window") != F.col("head"), F.struct(F.translate("window", "\t", " ").alias("phrase"), F.col("f")))
    whole = F.when(F.col("row") == 1, F.struct(F.col("head").alias("phrase"), F.col("all").alias("f")))
    found = heads.select("lang", F.inline(F.filter(F.array(longest, whole), lambda p: (p["f"] >= least) | (p["phrase"] == ""))))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stored(found.select("lang", "phrase", size.alias("words"), "f"), "counts")


def collocations(documents: DataFrame, top: int = 2_000, max_words: int = 3, least: int = 10, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    Candidates are phrases of 2 to ``max_words`` words that occur ``least`` times or more.
    A phrase that occurs ``a`` times and whose parts occur ``l`` and ``r`` times scores
    ``floor(1000000 * a * a / (l * r))`` at its weakest cut. It is dropped if a longer
    candidate around it accounts for ``covered`` percent of its occurrences or more.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, where ``n`` counts the words of the
    language. Equal scores are ordered by ``a``, then by phrase. Texts without language
    count as ``und``; null and empty texts have no words, and extra columns are ignored.
    """
    counts = phrase_counts(documents, max_words, least)
    candidates = counts.where("words >= 2").withColumnRenamed("f", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)"))

    def stream(phrase: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(count)).hint("merge")

    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    known = cuts.join(stream("head", "l"), ["lang", "head"]).join(stream("tail", "r"), ["lang", "tail"])
    known = known.withColumn("top", 1_000_000 * exact["a"] * exact["a"]).withColumn("bottom", exact["l"] * exact["r"])
    weakest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    scored = known.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Whatever a much longer phrase covers, the phrase of one more word covers too, so only those are compared.
    inner = cuts.where("words > 2 and k = words - 1").select("lang", F.col("head").alias("phrase"), "a").unionByName(
        cuts.where("words > 2 and k = 1").select("lang", F.col("tail").alias("phrase"), "a")
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
