"""Operators on web pages; all pages here are made up for the tests."""

import hashlib
import re
import time
from base64 import b32encode

import pytest

from tessera.llm import html_extract, url_filters, warc_archive
from tessera.llm.columns import small_side


def frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, tmp_path):
    pages = [(k, f"http://a.example.com/{k}", f"<p>page {k % 40} é" + "text " * 50) for k in range(400)]
    pages += [(900, None, None), (901, "http://x y\n", ""), (902, "u", "z" * 300_000)]
    source = frame(spark, pages)
    archives = warc_archive.write_archives(source, f"file://{tmp_path}")
    records = {row.record_id: row for row in warc_archive.read_archives(archives).collect()}
    keeper = {}
    for key, _, html in pages:
        keeper[html or ""] = max(key, keeper.get(html or "", -1))
    assert len(records) == len(pages)
    for key, _, html in pages:
        row, payload = records[f"urn:page:{key}"], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        if keeper[html or ""] == key:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to) == ("revisit", f"urn:page:{keeper[html or '']}")


@pytest.mark.parametrize("few", [0, 100_000])
def test_a_common_payload_stays_split(spark, monkeypatch, few):
    monkeypatch.setattr(warc_archive, "small_side", lambda kept: small_side(kept, few))
    rows = [(k, "u", "<p>same") for k in range(300)] + [(300, "u", "<p>other"), (None, "u", None), (301, "u", None), (301, "v", "")]
    found = warc_archive.with_revisits(frame(spark, rows)).collect()
    want = [(k, 299 if k < 299 else None) for k in range(301)] + [(301, None)] * 2
    assert sorted((row.page_id, row.refers_to) for row in found if row.page_id is not None) == sorted(want, key=lambda r: r[0])
    assert [row.refers_to for row in found if row.page_id is None] == [None]


def test_archive_starts_with_its_dictionary(spark, tmp_path):
    pages = frame(spark, [(k, "u", f"<html><body><p>number {k}</p> some common text</body></html>") for k in range(500)])
    path = warc_archive.write_archives(pages.coalesce(1), str(tmp_path)).first().path
    with open(path, "rb") as file:
        assert int.from_bytes(file.read(4), "little") == warc_archive.DICTIONARY_FRAME
    report = warc_archive.archive_report(pages.limit(0), str(tmp_path))
    assert report.count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">menu one</a></li><li><a href="/b">menu two</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div id="content"><article><header><h1>Title &amp; more</h1></header>
<p><b>First paragraph of the   text<br>with a break<p>Second one, long enough to be read by somebody.</p>
<div class="ad">Buy this</div><p>x</p><section class="comments"><p>I agree!</p></section></article>
<aside><p>Other news that are long enough to look like text, but aren't part of the article.</p></aside></div>
<form><p>Your mail</p><input></form><footer>&copy; me</footer></body></html>"""


def test_main_text():
    want = [
        "Title & more",
        "First paragraph of the text with a break",
        "Second one, long enough to be read by somebody.",
        "x",
    ]
    assert html_extract.main_text(PAGE) == "\n\n".join(want)
    plain = PAGE.replace("<article>", '<div class="body">').replace("</article>", "</div>").replace("header>", "div>")
    assert html_extract.main_text(plain) == "\n\n".join(want)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text &lt;3", "just text <3"),
        ("<p>a<p>b", "a\n\nb"),
        ("</div></p><p>a</b>", "a"),
        ("<script>x", ""),
        ("<!-- <p>a</p>", ""),
        ('<p title="a>b" x=\'">\'>c', "c"),
        ("<ul><li>a<li>b</ul>", "a\n\nb"),
        ("<div>" * 3000 + "deep", "deep"),
        ("< p>1 < 2", "< p>1 < 2"),
    ],
)
def test_broken_pages(html, text):
    assert html_extract.main_text(html) == text


LONG = "A paragraph that is long enough to be read by somebody who likes to read long paragraphs. " * 3


@pytest.mark.parametrize(
    "part",
    [
        '<ul class="sources">' + "".join(f'<li><a href="/{k}">Source number {k}</a></li>' for k in range(5)) + "</ul>",
        '<section class="related-work"><p>Others did this before.</p></section>',
        '<section id="social-history"><p>People lived here.</p></section>',
        '<p><span class="search-term">What</span> was looked for</p>',
        *(
            f'<section class="{name}"><p>A part with a <a href="/x">link</a> in it.</p></section>'
            for name in ("share-prices", "modal-verbs", "widget-text", "footer-note", "ad-hoc", "banner-history")
        ),
    ],
)
def test_all_of_an_article_stays(part):
    text = html_extract.main_text(f"<body><article><p>{LONG}</p>{part}<p>{LONG}</p></article></body>")
    words = re.sub("<[^>]*>", " ", part).split()
    assert text.split() == LONG.split() + words + LONG.split()


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_wrappers_do_not_empty_the_page(tag):
    page = f'<div class="layout has-sidebar"><{tag}><p>{LONG}</p></{tag}><div class="sidebar">Other news</div></div>'
    assert html_extract.main_text(page) == LONG.strip()
    assert html_extract.main_text(page.replace('<div class="layout', '<x-page class="layout').removesuffix("</div>") + "</x-page>") == LONG.strip()


def test_both_halves_of_an_article_stay():
    halves = [f"<article><p>{word} {LONG}</p><p>{LONG}</p></article>" for word in ("First", "Second")]
    for page in (f"<main>{''.join(halves)}</main>", f"<div>{'<hr>'.join(halves)}</div>"):
        assert html_extract.main_text(page) == "\n\n".join([f"First {LONG.strip()}", LONG.strip(), f"Second {LONG.strip()}", LONG.strip()])


def test_teasers_beside_the_text_go():
    teasers = "".join(f'<div><h3><a href="/{k}">Another story {k}</a></h3><p>Read it</p></div>' for k in range(4))
    page = f"<main><h1>The title</h1><div><p>{LONG}</p><p>{LONG}</p><p>Short.</p></div><div>{teasers}</div></main>"
    assert html_extract.main_text(page) == "\n\n".join(["The title", LONG.strip(), LONG.strip(), "Short."])


def test_short_ends_of_a_text_stay():
    page = f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>The end.</p></div><div><p>&copy; A publisher</p></div>"
    assert html_extract.main_text(page) == "\n\n".join([LONG.strip(), LONG.strip(), "The end."])


@pytest.mark.parametrize("name", ["ad", "ad-box", "newsletter-signup", "share-buttons", "cookieNotice"])
def test_parts_named_as_no_text_go(name):
    page = f'<article><p>{LONG}</p><div class="x1 {name}"><p>Not of the text.</p></div><p>{LONG}</p></article>'
    assert html_extract.main_text(page) == "\n\n".join([LONG.strip()] * 2)


@pytest.mark.parametrize(
    "html",
    [
        "<a " * 300_000,
        '<a ">"' * 150_000,
        "<div>" * 200_000,
        "<div>" * 80_000 + "</section>" * 80_000,
        "<div>" * 40_000 + "<li><dt><tr>" * 40_000,
        '<div class="ad">' * 60_000,
        "<!" * 500_000,
        "&#" + "9" * 500_000,
    ],
    ids=["unclosed", "quotes", "nested", "unopened", "items", "named", "declarations", "number"],
)
def test_broken_pages_take_linear_time(html):
    start = time.process_time()
    html_extract.main_text(html)
    assert time.process_time() - start < 20


def test_extracted_pages_keep_rows(spark):
    rows = html_extract.extract_pages(frame(spark, [(1, "u", PAGE), (1, "u", PAGE), (2, None, None)])).collect()
    assert [(row.page_id, row.n_chars) for row in rows] == [(1, len(rows[0].text))] * 2 + [(2, 0)]


def test_url_rules(spark):
    cases = {
        "http://Shop.Example.NET/en/a?b": ("shop.example.net", "/en/a", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://www.example.com/de/x#y": ("www.example.com", "/de/x", "example.com/de/", "block"),
        "http://www.example.com/en/x": ("www.example.com", "/en/x", None, "allow"),
        "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "mailto:x": ("", "", None, "allow"),
        "http://q.net?u=http://a.org/fr/": ("q.net", "", None, "block"),
        None: ("", "", None, "allow"),
    }
    pages = frame(spark, [(k, url, None) for k, url in enumerate(cases)])
    found = {row.page_id: tuple(row)[1:] for row in url_filters.judge_urls(pages).collect()}
    assert [found[k] for k in range(len(cases))] == list(cases.values())
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_distrust_goes_against_links(spark):
    link = '<a class=x href="http://{}/p">l</a>'.format
    pages = [
        (1, "http://farm.example.com/", link("bad.net")),
        (2, "http://mixed.example.com/", link("bad.net") + link("good.example.com") + link("good.example.com")),
        (3, "http://good.example.com/", link("mixed.example.com") + '<a href="/own">o</a>'),
        (4, "http://bad.net/", link("good.example.com")),
        (5, "http://a.org/", link("mixed.example.com")),
    ]
    found = {row.host: row.verdict for row in url_filters.judge_urls(frame(spark, pages)).collect()}
    assert found["farm.example.com"] == "block"
    assert found["good.example.com"] == found["a.org"] == "allow"
    assert found["mixed.example.com"] == "allow"  # more trust than distrust reaches it


def test_scores_match_a_plain_power_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    scores = dict.fromkeys("abcd", 0.0)
    for _ in range(200):
        scores = {
            x: 0.15 * (x == "a")
            + sum(0.85 * scores[u] / sum(g == u for g, _ in links) for u, v in links if v == x)
            for x in scores
        }
    seeds = spark.createDataFrame([("trust", "a")], "kind string, host string")
    found = url_filters.propagate(spark.createDataFrame(links, "giver string, taker string"), seeds)
    found = {row.host: row.score for row in found.collect()}
    assert found == pytest.approx({x: s for x, s in scores.items() if s}, rel=0.01)


def test_distrust_travels_as_far_beside_many_other_seeds(spark):
    links = spark.createDataFrame([("c3", "c2"), ("c2", "c1"), ("c1", "bad.net")], "giver string, taker string")
    others = spark.range(20_000).selectExpr("'distrust' AS kind", "concat(id, '.net') AS host")
    seeds = others.union(spark.createDataFrame([("distrust", "bad.net")], others.schema))
    found = {row.host: row.score for row in url_filters.propagate(links, seeds).where("host LIKE 'c%'").collect()}
    assert found == pytest.approx({"c1": 0.15 * 0.85, "c2": 0.15 * 0.85**2, "c3": 0.15 * 0.85**3})
