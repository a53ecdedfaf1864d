"""Extract the main text of web pages with a tree-structured graphical model.

The elements of a page form a tree of hidden labels, content or surroundings.
Each block element gives evidence for its own label (its kind, text length and share
of links); inline elements belong to the block around them. Parent-child potentials
say how likely a label passes down to an element, given what the element's name,
class and id call it. Sum-product messages sent up and then down the tree yield
every element's exact probability of being content.

The potentials are counted on pages that label their own parts: those that name
an article or main element. The model then also reads pages that name nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|(?P<open_raw>\Z))"  # ends nowhere else
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.I | re.S,
)
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)(?=[\s/>])[^>]*+(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"|<(/?)(noscript|template|svg|select|button)(?=[\s/>])[^>]*+>",
    re.I | re.S,
)
_NAME = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that do not start a new block of text.
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements whose content is no text of the page.
SKIPPED = frozenset("noscript template svg select button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag also ends an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("ul ol dl table article section div main body td th".split())
# What the words of an element's name, class, id and role say about it.
CONTENT_NAMES = frozenset("article main content story post entry articlebody maincontent body text".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner sponsor sponsored promo promotion nav navbar navigation menu "
    "menubar header masthead footer foot aside sidebar side rail widget related recommended breadcrumb breadcrumbs notice "
    "cookie cookies consent gdpr popup modal overlay alert newsletter subscribe signup login search form share sharing social "
    "comment comments reply replies respond discussion disqus pagination pager toolbar copyright legal disclaimer skip "
    "contentinfo complementary dialog tags".split()
)


#: One kind of evidence makes a label at most this many times as likely as the other. The pages that teach
#: the model may all be built alike, where each kind of element goes with one label only.
_STRONGEST = 3.0


class Element(NamedTuple):
    parent: int
    tag: str
    named: str  # "content", "surroundings", "within" surroundings, or ""
    shut: bool = False  # inside surroundings that no article can be part of


class Page(NamedTuple):
    elements: list[Element]
    pieces: list[tuple[int, str]]  # (element, text) in page order; element -1 is a gap between blocks
    linked: list[int]  # characters inside links, by element


def _named(tag: str, attributes: str, inside_content: bool) -> str:
    words = {tag}
    for value in _NAME.findall(attributes) if attributes else ():
        words.update(w.lower() for w in _PARTS.findall(value))
    if tag in ("body", "html"):
        return ""
    if words & SURROUNDING_NAMES:
        # The header of an article holds its title.
        return "" if inside_content and tag == "header" and not words - {tag} & SURROUNDING_NAMES else "surroundings"
    return "content" if words & CONTENT_NAMES else ""


def _skipped(html: str) -> dict[int, int]:
    """Where each of the ``SKIPPED`` elements starts and ends; those without an end tag are left out."""
    spans, open_, depth = {}, [], Counter()
    for token in _SKIPPED.finditer(html, 0, html.rfind(">") + 1):
        end, tag = token.group(2, 3)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "svg" and token.group().endswith("/>"):
            spans[token.start()] = token.end()
        elif not end:
            open_.append((tag, token.start()))
            depth[tag] += 1
        elif depth[tag]:
            other = None
            while other != tag:
                other, start = open_.pop()
                depth[other] -= 1
            spans[start] = token.end()
    return spans


def parse(html: str) -> Page:
    """The elements and text of ``html``; unclosed, crossed and cut-off tags are tolerated."""
    elements, open_, pieces, linked = [Element(-1, "html", "")], [0], [], [0]
    at, links, content = 0, 0, 0
    skipped, depths = _skipped(html), Counter()
    last = html.rfind(">") + 1  # no tag ends after this, so none is looked for there

    def text(piece: str) -> None:
        if piece:
            pieces.append((open_[-1], piece))
            if links:
                linked[open_[-1]] += len(piece)

    def close(tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        nonlocal content
        if not any(depths[tag] for tag in tags):
            return
        for depth in range(len(open_) - 1, 0, -1):
            if elements[open_[depth]].tag in tags:
                content -= sum(elements[e].named == "content" for e in open_[depth:])
                depths.subtract(elements[e].tag for e in open_[depth:])
                del open_[depth:]
                return
            if elements[open_[depth]].tag in scopes:
                return

    while token := _TOKEN.search(html, at, last):
        text(html[at : token.start()])
        if token["open_comment"] is not None or token["open_raw"] is not None:
            at = len(html)
            break
        at = skipped.get(token.start(), token.end())
        end, tag, attributes = token.group("end", "tag", "attributes")
        if not tag or token.start() in skipped:
            continue
        tag = tag.lower()
        if tag in SKIPPED:  # never closed or never opened: the text around it belongs to the page
            pieces.append((-1, " "))
            continue
        if tag == "br":
            text(" ")
        if tag == "a":
            links = 0 if end else 1
        if tag in INLINE:
            continue
        pieces.append((-1, " "))
        if tag in VOID:
            continue
        if end:
            close({tag}, frozenset())
            continue
        close({"p"}, SCOPES)
        if tag in ENDS:
            close(ENDS[tag], SCOPES - {tag, "td", "th"} if tag == "tr" else SCOPES - {tag})
        above = elements[open_[-1]]
        shut = above.shut or above.named == "surroundings" and above.tag != "form"  # some pages are one large form
        named = _named(tag, attributes, content > 0)
        if named == "content" and shut or not named and above.named in ("surroundings", "within"):
            named = "within"
        content += named == "content"
        depths[tag] += 1
        elements.append(Element(open_[-1], tag, named, shut))
        linked.append(0)
        open_.append(len(elements) - 1)
    text(html[at:].split("<!--", 1)[0])
    return Page(elements, pieces, linked)


def evidence(page: Page) -> list[tuple[str, ...]]:
    """What each element shows of its own label, as named categories."""
    sizes = [0] * len(page.elements)
    for element, piece in page.pieces:
        if element >= 0:
            sizes[element] += len(piece)
    out = []
    for element, size, links in zip(page.elements, sizes, page.linked):
        kind = element.tag if element.tag in ("p", "li", "td", "head") else "heading" if element.tag[0] == "h" and element.tag[1:].isdigit() else "other"
        length = "none" if not size else "short" if size < 40 else "line" if size < 160 else "long"
        out.append((f"kind {kind}", f"length {length}", f"links {'many' if 2 * links > size else 'few'}"))
    return out


def own_labels(page: Page) -> list[int] | None:
    """Each element's label (1 content) where the page names its article, else None."""
    labels = []
    for element in page.elements:
        above = labels[element.parent] if element.parent >= 0 else 0
        labels.append({"content": int(above or element.tag in ("article", "main")), "surroundings": 0, "within": 0}.get(element.named, above))
    return labels if any(labels) else None


class PageModel(NamedTuple):
    """``evidence[category]`` holds the likelihoods of labels 0 and 1, and ``passing[named]`` the
    probabilities of a child's labels 0 and 1 below label 0, then below label 1."""

    evidence: dict[str, tuple[float, float]]
    passing: dict[str, tuple[float, float, float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability that each element is content, by one pass up and one pass down the tree."""
        up0, up1 = [], []
        for shown in evidence(page):
            a = b = 1.0
            for category in shown:
                x, y = self.evidence.get(category, (1.0, 1.0))
                a, b = a * x, b * y
            up0.append(a / (a + b))
            up1.append(b / (a + b))
        elements = page.elements
        sent = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            a, b, parent = up0[i], up1[i], elements[i].parent
            p00, p01, p10, p11 = self.passing[elements[i].named]
            m0, m1 = p00 * a + p01 * b, p10 * a + p11 * b
            sent[i] = (m0, m1)
            a, b = up0[parent] * m0, up1[parent] * m1
            up0[parent], up1[parent] = a / (a + b), b / (a + b)
        belief = [(0.999 * up0[0], 0.001 * up1[0])]  # the page itself is surroundings
        for i in range(1, len(elements)):
            above0, above1 = belief[elements[i].parent]
            above0, above1 = above0 / sent[i][0], above1 / sent[i][1]
            p00, p01, p10, p11 = self.passing[elements[i].named]
            a, b = up0[i] * (p00 * above0 + p10 * above1), up1[i] * (p01 * above0 + p11 * above1)
            belief.append((a / (a + b), b / (a + b)))
        return [b / (a + b) for a, b in belief]

    def main_text(self, html: str | None) -> str:
        """The text of all content elements in page order, references decoded and white space single."""
        if not html:
            return ""
        page = parse(html)
        keep = [m > 0.5 for m in self.marginals(page)]
        return " ".join(unescape("".join(t for e, t in page.pieces if e < 0 or keep[e])).split())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for html in batch.column(0).to_pylist():
            page = parse(html or "")
            labels = own_labels(page)
            if labels is None:
                continue
            for i, shown in enumerate(evidence(page)):
                for category in shown:
                    counts[category, labels[i]] += 1
                element = page.elements[i]
                if i:
                    counts[f"under {labels[element.parent]} {element.named}", labels[i]] += 1
                if element.named == "content":  # other pages have such an element without its name
                    counts[f"under {labels[element.parent]} ", labels[i]] += 1
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())],
            names=["category", "label", "n"],
        )


def fit(pages: DataFrame, training_pages: int = 1_000) -> PageModel:
    """Count the potentials on at most ``training_pages`` of ``pages`` (page_id, html), chosen by hashed id.

    Pages that do not name their article teach nothing. Every likelihood starts
    from a weak prior, so the model also works when no page is labelled.
    """
    ship_package(pages.sparkSession)
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
    rows = sample.mapInArrow(_counted, "category string, label int, n bigint").groupBy("category", "label").agg(F.sum("n").alias("n"))
    return page_model({(r.category, r.label): r.n for r in rows.collect()})  # one row per category and label


def page_model(counts: dict[tuple[str, int], int]) -> PageModel:
    """The model whose likelihoods follow from how often each category goes with label 0 and 1."""
    prior = {
        ("kind p", 1): 20, ("kind heading", 1): 5, ("kind head", 0): 50, ("length long", 1): 20, ("length short", 0): 20,
        ("links many", 0): 20, ("links few", 1): 20,
        ("under 0 ", 0): 90, ("under 0 ", 1): 10, ("under 1 ", 0): 1, ("under 1 ", 1): 99,
        ("under 0 content", 0): 1, ("under 0 content", 1): 999, ("under 1 content", 0): 1, ("under 1 content", 1): 99,
        ("under 0 surroundings", 0): 99, ("under 0 surroundings", 1): 1,
        ("under 1 surroundings", 0): 99, ("under 1 surroundings", 1): 1,
        ("under 0 within", 0): 999, ("under 0 within", 1): 1, ("under 1 within", 0): 99, ("under 1 within", 1): 1,
    }
    known = Counter(prior) + Counter(counts)
    totals: Counter = Counter()
    for (category, label), n in known.items():
        totals[category.split()[0], label] += n
    likelihoods = {}
    for category, _ in known:
        if not category.startswith("under"):
            a, b = ((known[category, k] + 1) / (totals[category.split()[0], k] + 4) for k in (0, 1))
            likelihoods[category] = (max(a, b / _STRONGEST), max(b, a / _STRONGEST))
    passing = {}
    for named in ("", "content", "surroundings", "within"):
        shares = []
        for above in (0, 1):
            a, b = (known[f"under {above} {named}", k] for k in (0, 1))
            shares += [a / (a + b), b / (a + b)]
        passing[named] = tuple(shares)
    return PageModel(likelihoods, passing)


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text of each: page_id, url, text, n_chars (code points).

    Every page gives one row, repeated ones too; a null or empty page has an empty text.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
