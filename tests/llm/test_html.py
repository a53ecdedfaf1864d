"""Main texts of pages that are made up for the test, with and without named parts."""

import time
from itertools import product
from math import prod

import pytest

from tessera.llm.html import _counted, evidence, extract_text, fit, page_model, parse

LONG = "The committee met on Tuesday and agreed on a plan that every member could support, after a long debate about costs. " * 2


def page(i, body):
    return (i, f"http://example.org/{i}", f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style></head><body>{body}</body></html>", "x")


NAV = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
PAGES = [
    page(i, f'{NAV}<div class="ad">Buy now {i}. {LONG}</div><article><h1>Title {i}</h1><p><b>{LONG}<br><p>Short.</p></article><footer>&copy; Us</footer>')
    for i in range(40)
]
ODD = [
    page(100, f'<div id="top-menu"><a href="/">Start</a></div><div><div><h2>Fish &amp; chips</h2><p>{LONG}</p><p>It is <i>very</i>&nbsp;good.\n Yes</p></div></div><div class="cookie-notice">We use cookies. {LONG}</div>'),
    page(101, f'<header>My site</header><main><p>{LONG}</p><aside>Also read this: {LONG}</aside><form><p>Your mail</p><input></form><section id="comments"><p>{LONG}</p></section></main>'),
    (102, None, None, None),
    (102, None, "", None),
    (None, "u", "<article>cut off <b", "y"),
    page(103, "<article>" + "<div>" * 3000 + f"<p>{LONG * 200}</p></article>"),
    page(104, f'<article><script>var t="</p>";</script><!-- no --><table><tr><td>a<td>b</table>x<b>y</b>z &lt;i&gt;</article>'),
]
ONE = " ".join(LONG.split())


@pytest.fixture(scope="module")
def texts(spark):
    pages = spark.createDataFrame(PAGES + ODD, "page_id bigint, url string, html string, text string").coalesce(2)
    rows = extract_text(pages, fit(pages)).collect()
    assert len(rows) == len(PAGES) + len(ODD) and all(r.n_chars == len(r.text) for r in rows)
    return {r.page_id: r.text for r in rows}


def test_article_without_surroundings(texts):
    assert all(texts[i] == f"Title {i} {ONE} Short." for i in range(40))


def test_pages_that_name_little(texts):
    assert texts[100] == f"Fish & chips {ONE} It is very good. Yes"
    assert texts[101] == ONE


def test_odd_pages(texts):
    assert texts[102] == "" and texts[None] == "cut off <b"
    assert texts[103] == " ".join([ONE] * 200)
    assert texts[104] == "a b xyz <i>"


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extract_text(none, fit(none)).count() == 0


@pytest.mark.parametrize(
    ("part", "kept"),
    [
        ("<svg-icon name='x'></svg-icon>", ""), ("<title-bar>Bar</title-bar>", "Bar "), ("<button-group>", ""), ("<style-guide/>", ""),
        ("<svg/>", ""), ('<svg class="i" />', ""), ("<svg><title/><svg/><path d='z'/></svg>", ""), ("<svg><svg>a</svg>b</svg>", ""),
        ("<button class='share'>Send", "Send "), ("<select><option>One", "One "), ("<svg>", ""), ("<template>", ""), ("<noscript>", ""),
        ("<button>Send<button>Buy</button>", "Send "), ("<button>Send</button>", ""), ("<select><option>One</select>", ""),
        ("<template><b>x</b></template>", ""), ("<noscript>No script</noscript>", ""), ("</button>", ""),
        ("<script>'<svg>'</script>", ""), ("<textarea>a</textarea-x>b</textarea >", ""),
    ],
)
def test_skipped_elements_end_where_they_close(part, kept):
    html = f"<article><p>{LONG}</p>{part} <p>{LONG}</p></article><p><svg>x</svg></p>"
    assert page_model({}).main_text(html) == f"{ONE} {kept}{ONE}"


@pytest.mark.parametrize("tag", ["script", "style", "textarea", "title", "iframe"])
def test_unclosed_raw_text_runs_to_the_end(tag):
    assert page_model({}).main_text(f"<article><p>{LONG}</p><{tag}>a <p>{LONG}</p></article>") == ONE


@pytest.fixture(scope="module")
def alike():
    """A model taught by pages that are all built alike: every paragraph is article text, every link navigation."""
    import pyarrow as pa

    pages = [row[2] for row in PAGES] * 10
    counts = next(iter(_counted(iter([pa.record_batch([pa.array(pages)], ["html"])]))))
    return page_model({(c, label): n for c, label, n in zip(*(column.to_pylist() for column in counts.columns))})


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<p>See <a href="/r">the report</a> for more.</p>', "See the report for more. "),
        ('<p>It ends in <a href="/l">a link</a> <span class="note">and a note</span></p>', "It ends in a link and a note "),
        ('<ul><li>One</li><li><a href="/t">Two</a></li></ul>', "One Two "), ("<table><tr><td>1<td>2</table>", "1 2 "),
        (f"<footer><p>{LONG}</p></footer>", ""), (f"<aside><p>{LONG}</p></aside>", ""), (f'<div class="cookie-notice"><p>{LONG}</p></div>', ""),
        (f'<section id="comments"><p>{LONG}</p><div class="text"><p>{LONG}</p></div></section>', ""),
    ],
)
def test_parts_inside_and_after_an_article(alike, part, text):
    end = f"<p>{LONG}</p>"
    assert alike.main_text(page(1, f"{NAV}<article><h1>Fish</h1>{end}{part}{end}</article>")[2]) == f"Fish {ONE} {text}{ONE}"
    if not text:
        assert alike.main_text(page(1, f"{NAV}<article><h1>Fish</h1>{end}</article>{part}")[2]) == f"Fish {ONE}"


def test_a_page_inside_one_form(alike):
    assert alike.main_text(f"<form><nav><p>{LONG}</p></nav><p>Search</p><main><p>{LONG}</p></main></form>") == ONE


def test_marginals_equal_those_of_all_labelings(alike):
    tree = parse(f"<div><h2>A</h2><p>{LONG}</p></div><nav><ul><li><a>B</a></ul></nav><div class='story'><p>C</p></div>")
    shown, elements = evidence(tree), tree.elements
    total, content = 0.0, [0.0] * len(elements)
    for labels in product((0, 1), repeat=len(elements)):
        weight = 0.001 if labels[0] else 0.999
        weight *= prod(alike.evidence.get(c, (1.0, 1.0))[label] for label, cs in zip(labels, shown) for c in cs)
        weight *= prod(alike.passing[e.named][2 * labels[e.parent] + label] for e, label in list(zip(elements, labels))[1:])
        total += weight
        content = [c + weight * label for c, label in zip(content, labels)]
    assert alike.marginals(tree) == pytest.approx([c / total for c in content])


@pytest.mark.parametrize("piece", ["<a ", '<p x="', "<svg ", "<!a ", "</p ", "<div></section>", "a > <b "])
def test_a_megabyte_of_broken_tags_takes_no_time(piece):
    start = time.monotonic()
    parse(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 5
