"""Main text of web pages; all pages are made up."""

from __future__ import annotations

from vatline.llm import dom, html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>Title {n}</h1>
<p>First &amp; <b>bold</b>  text {n}<br>next &#233;<p>Second {n}</p><div class="comments"><p>Reader {n}</p></div></article>
<div class="cookie-notice">We use cookies</div><footer>&copy; {n}</footer></body></html>"""


def extract(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r for r in html_text.extract_text(pages).collect()}


def test_article_text_without_template(spark):
    rows = [(n, f"https://one.example.org/{n}", PAGE.replace("{n}", str(n))) for n in range(12)]
    for n, row in extract(spark, rows).items():
        assert row.text == f"Title {n} First & bold text {n} next é Second {n}"
        assert row.n_chars == len(row.text)


def test_constant_blocks_of_a_host_are_template_even_without_telling_names(spark):
    page = "<html><body><div><div>Same words on all pages</div><div>Own words {n}</div></div></body></html>"
    page = page.replace("<div>Own", "<div class='x1'>Own")
    got = extract(spark, [(n, "http://two.example.org/a", page.replace("{n}", str(n))) for n in range(10)])
    assert {r.text for r in got.values()} == {f"Own words {n}" for n in range(10)}


def test_only_the_common_text_of_a_slot_is_template(spark):
    page = "<html><body><article><h2>{h}</h2><p>Own words {n}</p></article></body></html>"
    headings = {n: "Summary" if n < 46 else f"Heading {n}" for n in range(50)}
    got = extract(spark, [(n, "http://f.example.org", page.replace("{h}", h).replace("{n}", str(n))) for n, h in headings.items()])
    assert {n: r.text for n, r in got.items()} == {
        n: f"Own words {n}" if n < 46 else f"Heading {n} Own words {n}" for n in range(50)}


def test_copies_of_a_page_do_not_make_its_text_template(spark):
    page = "<html><body><article><h1>{t}</h1><p>{t} text</p>{more}</article></body></html>"
    copied = page.replace("{t}", "Copied").replace("{more}", "")
    own = page.replace("{t}", "Own").replace("{more}", "<blockquote>Quoted</blockquote>")
    quoting = page.replace("{t}", "Copied").replace("{more}", "<blockquote>Another</blockquote>")
    got = extract(spark, [(n, "http://g.example.org", copied) for n in range(58)] + [
        (58, "http://g.example.org", own), (59, "http://g.example.org", quoting)])
    assert {n: r.text for n, r in got.items()} == {n: "Copied Copied text" for n in range(58)} | {
        58: "Own Own text Quoted", 59: "Copied Copied text Another"}


def test_template_of_a_second_layout(spark):
    first = "<html><body><div class='one'><p>First {n}</p></div></body></html>"
    second = "<html><body><section><div>Same words</div><p>Second {n}</p>{more}</section></body></html>"
    pages = {n: first if n < 30 else second.replace("{more}", "<pre>Code</pre>" if n % 2 else "") for n in range(38)}
    got = extract(spark, [(n, "http://h.example.org", page.replace("{n}", str(n))) for n, page in pages.items()])
    assert {n: r.text for n, r in got.items()} == {
        n: f"First {n}" if n < 30 else f"Second {n}" + " Code" * (n % 2) for n in pages}


def test_the_whole_article_is_kept(spark):
    pages = {
        "<main><h1>Title {n}</h1><p>Lead {n}</p><article><p>Story {n} goes on</p></article></main>": "Title {n} Lead {n} Story {n} goes on",
        "<div><p>A long story {n} with many words</p></div><article class='card'><p>Teaser</p></article>":
            "A long story {n} with many words Teaser",
        "<article><div class='notice-period'><p>Notice {n}</p></div><p id='social-history'>History {n}</p>"
        "<div class='ad-slot top'>Buy {n}</div><div class='site_footer'>End {n}</div></article>": "Notice {n} History {n}",
        "<article><p>Story {n} with words</p></article><div>Other {n}</div>": "Story {n} with words",
    }
    got = extract(spark, [(10 * k + n, f"http://k{k}.example.org", f"<html><body>{page}</body></html>".replace("{n}", str(n)))
                          for k, page in enumerate(pages) for n in range(3)])
    assert {i: r.text for i, r in got.items()} == {
        10 * k + n: text.replace("{n}", str(n)) for k, text in enumerate(pages.values()) for n in range(3)}


def test_odd_pages(spark):
    long = "<p>" + "word " * 100_000
    got = extract(spark, [
        (1, None, None), (2, "http://a.example.org", ""), (3, "not a url", "plain text"), (4, "http://b.example.org", "<p>open <b>tags"),
        (5, "http://c.example.org", "a < b &lt;i&gt; <!-- never closed"), (6, "http://d.example.org", long),
        (7, "http://e.example.org", "<script>only()</script>")])
    assert {i: r.text for i, r in got.items() if i != 6} == {
        1: "", 2: "", 3: "plain text", 4: "open tags", 5: "a < b <i>", 7: ""}
    assert got[6].n_chars == 500_000 - 1


def test_embedded_elements_end_where_they_should():
    pages = {
        '<body><svg class="i"/><article><p>Kept</p></article></body>': ["Kept"],
        '<body><div><svg class="i"><path d="M0"></div><p>Kept</p></body>': ["Kept"],
        '<body><svg class="i"><g><article><p>Kept</p></article></body>': ["Kept"],
        '<body><div><object data="x">Left out<p>Left out</div><p>Kept</p></body>': ["Kept"],
        '<p><a href="/"><svg class="i"><path d="M0"></a>Kept</p>': ["Kept"],
        "<div><object><svg><g><p>Left out</p>Left out</object>Kept</div>": ["Kept"],
        "<p>One<svg><title>Icon</title><g><text>Drawn</text></g></svg> two</p>": ["One two"],
        "<div><svg><foreignObject><div>Drawn</div></foreignObject><text>Drawn</text></svg>Kept</div>": ["Kept"],
        "<div><object><object>Left out</object>Left out</object>Kept</div></object><p>Kept</p>": ["Kept", "Kept"],
    }
    assert {source: [text for _, text, _ in dom.parse(source).texts] for source in pages} == pages


def test_alignment_finds_the_slots_that_two_pages_share():
    one = dom.parse("<body><h1>a</h1><div class='x'>b</div><p>c</p></body>").shape
    two = dom.parse("<body><div class='y'>n</div><h1>a</h1><p>c</p></body>").shape
    assert dom.align(one, one) == list(range(one.count("\n") + 1))
    _, names = dom.slots_of(one)
    _, other = dom.slots_of(two)
    assert [(names[a], other[b]) for a, b in enumerate(dom.align(one, two)) if b >= 0] == [
        ("page", "page"), ("body", "body"), ("h1", "h1"), ("p", "p")]


def test_no_pages(spark):
    assert extract(spark, []) == {}
