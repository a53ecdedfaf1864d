"""Find secrets in texts: known patterns, and strings that pass for random by a battery of tests.

Known patterns are assigned passwords and keys, access key ids and long hex runs.
Other long strings are tested under the encoding that their characters suggest:

* chi-squared: are all signs of the alphabet used equally often?
* runs: do signs of the lower and upper half of the alphabet alternate as often as by chance?
* serial correlation: is a sign independent of the one before it?

A string that fails any of them is not random. For the rest, a p-value says how
often written language would repeat its signs so little. Short strings reach no
small p-value, and a limit for each length class (Benjamini-Hochberg over all
strings of the corpus) keeps the expected share of false finds below a bound.

Everything is a DataFrame expression; the only shuffle is of a small histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs are matched whole, so asking for their least length here finds the same ones as filtering by it later.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "mixed letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Chance that two letters of written language are equal.
LANGUAGE_REPEATS = 0.065
_BINS = 400
SPAN = "struct<start:int,kind:int,end:int,value:string>"
_BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` needs it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """The numbers of the blocks of ``items``, from 0; an empty array has one block."""
    return F.sequence(F.lit(0), ((F.size(items) - 1) / _BLOCK).cast("int"))


def _block(items: Column, number: Column) -> Column:
    return F.slice(items, number * _BLOCK + 1, F.lit(_BLOCK))


def _scan(items: Column, kind: str, step) -> Column:
    """Array of the values of type ``kind`` that ``step`` keeps while it goes through ``items`` once.

    ``step(state, item)`` gives the next state, an int that starts at 0, whether to keep a value, and the value.
    Adding to an array copies it, so values are gathered by block: the cost of a
    long array grows little faster than its length, not with its square.
    """
    none = lambda of: F.coalesce(F.lit(None).cast(of), F.array().cast(of))

    def one(done: Column, item: Column) -> Column:
        state, keep, value = step(done["state"], item)
        return F.struct(state.alias("state"), F.when(keep, F.array_append(done["kept"], value)).otherwise(done["kept"]).alias("kept"))

    def whole(own: Column) -> Column:
        def block(done: Column, number: Column) -> Column:
            start = F.struct(done["state"].alias("state"), none(f"array<{kind}>").alias("kept"))
            return F.aggregate(_block(own, number), start, one, lambda now: F.struct(
                now["state"].alias("state"), F.array_append(done["kept"], now["kept"]).alias("kept")
            ))

        start = F.struct(F.lit(0).alias("state"), none(f"array<array<{kind}>>").alias("kept"))
        return F.aggregate(_blocks(own), start, block, lambda done: F.flatten(done["kept"]))

    return _bound(items, whole)


def _located(text: Column, pattern: str, kind: int, group: int = 0, at_least: int = 0) -> Column:
    """Array of (start, kind, end, value) of all matches whose ``group`` has ``at_least`` characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value")
    )

    def place(at: Column, part: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return end, F.length(part["value"]) >= at_least, span

    empty = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), _scan(parts, SPAN, place)).otherwise(empty)


def _normal_cdf(z: Column) -> Column:
    """The normal distribution function by its logistic approximation, which is monotone in the tails."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _tested(value: Column, alphabet: str) -> Column:
    """P-value of ``value`` against written language if it passes as random over ``alphabet``, else null."""
    k = len(alphabet)
    n = F.length(value).cast("double")
    signs = F.filter(F.split(value, ""), lambda c: c != "")
    counts = F.transform(F.array_distinct(signs), lambda c: n - F.length(F.replace(value, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)

    # One walk over the signs' places in the alphabet, counted from its middle, compares each with the one before.
    places = F.transform(signs, lambda c: F.instr(F.lit(alphabet), c) - F.lit((k + 1) / 2))
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("products"))
    walked = F.aggregate(places, start, lambda w, x: F.struct(
        x.alias("last"), (w["changes"] + F.when(w["last"] * x < 0, 1.0).otherwise(0.0)).alias("changes"),
        (w["products"] + w["last"] * x).alias("products"),
    ))

    def judged(found: Column) -> Column:
        squares, changes, products = found["squares"], found["walked"]["changes"], found["walked"]["products"]
        uniformity = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
        equal_pairs = (squares - n) / 2
        expected = n * (n - 1) / 2 * max(LANGUAGE_REPEATS, 2 / k)
        p = _normal_cdf((equal_pairs + 0.5 - expected) / F.sqrt(expected))
        return F.when((uniformity < 4) & (F.abs(runs) < 3.5) & (F.abs(serial) < 3.5), p)

    return _bound(F.struct(squares.alias("squares"), walked.alias("walked")), judged)


def p_value(value: Column) -> Column:
    """How likely written language would look as random as ``value``; 1 if it fails a test or is a plain number."""
    bare = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    result = (
        F.when(value.rlike("^[0-9]*$") | (F.length(bare) < 16), F.lit(1.0))
        .when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), _tested(F.lower(value), ALPHABETS["hex"]))
        .when(value.rlike("^([A-Z]+|[a-z]+)=*$"), _tested(F.upper(bare), ALPHABETS["letters"]))
        .when(value.rlike("^([A-Z2-7]+|[a-z2-7]+)=*$"), _tested(F.upper(bare), ALPHABETS["base32"]))
        .when(value.rlike("^([A-Z0-9]+|[a-z0-9]+)=*$"), _tested(F.upper(bare), ALPHABETS["alphanumeric"]))
        .when(value.rlike("^[A-Za-z]+=*$"), _tested(bare, ALPHABETS["mixed letters"]))
        .when(value.rlike("^[A-Za-z0-9]+=*$"), _tested(bare, ALPHABETS["base62"]))
        .otherwise(_tested(F.replace(bare, F.lit("="), F.lit("+")), ALPHABETS["base64"]))
    )
    return F.coalesce(result, F.lit(1.0))


def _bin(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * 10), F.lit(_BINS)).cast("int")


def _length_class(value: Column) -> Column:
    return F.floor(F.log2(F.length(value)) * 2).cast("int")


def discovery_limits(documents: DataFrame, false_share: float = 0.01) -> dict[int, int]:
    """For each length class the lowest p-value bin that counts as a find, over all strings of ``documents``.

    Within a class, the strings at or beyond the limit hold at most
    ``false_share`` of ordinary ones in expectation. A class without finds is left out.
    """
    text = F.coalesce("text", F.lit(""))
    strings = documents.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value"))
    bins = strings.select(_length_class(F.col("value")).alias("size"), _bin(p_value(F.col("value"))).alias("bin"))
    counts = bins.groupBy("size", "bin").agg(F.count("*").alias("n"))  # at most 60 classes of 401 bins
    beyond = Window.partitionBy("size").orderBy(F.desc("bin"))
    ranked = counts.withColumn("rank", F.sum("n").over(beyond)).withColumn("all", F.sum("n").over(Window.partitionBy("size")))
    found = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) <= false_share * F.col("rank") / F.col("all"))
    return {r["size"]: r["bin"] for r in found.groupBy("size").agg(F.min("bin").alias("bin")).collect()}


def with_secrets(documents: DataFrame, false_share: float = 0.01, name: str = "secrets") -> DataFrame:
    """``documents`` with a column ``name``, an array of (start, kind, end, value) sorted by start, then kind.

    ``kind`` is a place in ``KINDS``; positions count code points and ``end`` is
    exclusive. A random string inside a known pattern is not listed again. Null
    and empty texts have an empty array; every row and other column stays.
    """
    limits = discovery_limits(documents, false_share)
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        _located(text, ASSIGN, 0, group=2, at_least=12), _located(text, ACCESS, 1), _located(text, HEX, 2)
    )
    found = documents.withColumn(name, known)
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair])
        strings = _located(text, CANDIDATE, 3)

        def uncovered(reach: Column, s: Column) -> tuple[Column, Column, Column]:
            known = s["kind"] < 3
            return F.when(known, F.greatest(reach, s["end"])).otherwise(reach), known | (s["end"] > reach), s

        # Sorted by start, then kind: a string comes after every known pattern that could hold it.
        spans = F.when(F.size(strings) > 0, _scan(F.array_sort(F.concat(name, strings)), SPAN, uncovered)).otherwise(F.col(name))
        random = lambda s: F.coalesce(_bin(p_value(s["value"])) >= F.element_at(limit, _length_class(s["value"])), F.lit(False))
        found = found.withColumn(name, F.filter(spans, lambda s: (s["kind"] < 3) | random(s)))
    return found.withColumn(name, F.array_sort(name))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each of ``secrets``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, finds of each known kind, the SHA-256 of their spans, and all spans."""
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return with_secrets(documents.select("doc_id", "text")).select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"), of_kind(3).alias("n_random"),
    )


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    text = F.coalesce("text", F.lit(""))

    def gap(at: Column, s: Column) -> tuple[Column, Column, Column]:
        return F.greatest(at, s["end"]), s["start"] >= at, F.struct(at.alias("start"), s["start"].alias("end"))

    def joined(gaps: Column) -> Column:
        # A place in a text is found by counting from its start, so each block of gaps takes its stretch of text first.
        first, last = gaps[0]["start"], F.element_at(gaps, -1)["end"]
        cut = lambda part: F.transform(gaps, lambda g: F.substring(part, g["start"] - first + 1, g["end"] - g["start"]))
        return _bound(F.substring(text, first + 1, last - first), lambda part: F.array_join(cut(part), mark))

    gaps = _scan(F.col("_secrets"), "struct<start:int,end:int>", gap)
    pieces = _bound(gaps, lambda own: F.transform(_blocks(own), lambda k: _bound(_block(own, k), joined)))
    rest = F.substring(text, F.array_max(F.transform("_secrets", lambda s: s["end"])) + 1, F.length(text))
    clean = F.array_join(F.concat(pieces, F.array(rest)), mark)
    found = with_secrets(documents, name="_secrets")
    return found.withColumn("text", F.when(F.size("_secrets") > 0, clean).otherwise(F.col("text"))).drop("_secrets")
