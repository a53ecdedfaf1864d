"""Fingerprints of words and shingles agree with plain string splitting."""

import re

import numpy as np
import pyarrow as pa

from tessera.llm.words import FOLDED, SPACED, runs_of, shingles_of, words_of

TEXTS = ["one two", None, "", "two", "  a\tb\x0bc \n", "x" * 1_200_000 + " two", "Zwei ZWEI zwei, été-Été 1a", "a b c d e f"]


def same_partition(hashes, words):
    assert len(hashes) == len(words)
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


def test_words_match_splitting():
    whole = words_of(pa.array(TEXTS), SPACED)
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert list(np.diff(whole.bounds)) == [len(p) for p in plain]
    same_partition(whole.hashes.tolist(), [w for p in plain for w in p])
    data = whole.data.tobytes()
    assert [data[a:b].decode() for a, b in zip(whole.starts, whole.ends)] == [w for p in plain for w in p]


def test_folded_words_match_pattern():
    fold = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    plain = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t)) for t in TEXTS]
    same_partition(words_of(pa.array(TEXTS).slice(0), FOLDED).hashes.tolist(), [w for p in plain for w in p])


def test_sliced_and_empty_arrays():
    whole, part = words_of(pa.array(TEXTS)), words_of(pa.array(TEXTS).slice(3, 2))
    assert part.hashes.tolist() == whole.hashes[whole.bounds[3] : whole.bounds[5]].tolist()
    assert len(words_of(pa.array([], pa.string())).hashes) == 0


def test_shingles_stay_inside_texts():
    texts = ["a b c d e f", "a b c", "b c d e f", "a b c", "", "c d e f g"]
    hashes, bounds = shingles_of(words_of(pa.array(texts)), 5)
    plain = [[tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] if (w := t.split()) else [] for t in texts]
    assert np.diff(bounds).tolist() == [len(p) for p in plain]
    same_partition(hashes.tolist(), [s for p in plain for s in p])


def test_runs_depend_on_order():
    h = words_of(pa.array(["a b c d a c b d a b c d"])).hashes
    four = runs_of(h, 4)
    assert four[0] == four[8] and len(set(four.tolist())) == len(four) - 1
