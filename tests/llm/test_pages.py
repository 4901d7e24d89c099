"""URL rules and page texts on made-up pages."""

import pytest

from tripmart.llm.urlfilter import filter_urls, site_rule, word_rule
from tripmart.llm.wrappers import extract_text, infer_wrappers

RULES = [site_rule("allow", "com/"), site_rule("block", "example.com/en/"), site_rule("allow", "www.example.com/en/"),
         site_rule("block", "net/e"), word_rule("casino")]


def test_longest_site_rule_wins(spark):
    cases = {"http://a.EXAMPLE.com/en/1?x": ("example.com/en/", "block"), "x://www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://example.com": (None, "allow"), "http://a.net/english": ("net/e", "block"), "http://a.net/E": (None, "allow"),
             "http://my-casino.org#a": ("casino", "block"), "http://casinos.org/": (None, "allow"),
             "example.com/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    got = {r.url: (r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert got == cases
    assert filter_urls(pages.limit(0), RULES).count() == 0


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_article_text_without_surroundings(spark):
    article = ("<nav><a href=/>Menu</a></nav><article class='post'><h1>Title &amp; more</h1><p><b>First\n  line<br>next"
               "<p>Un<i>brok</i>en</p><aside>Side</aside><div class=\"comments\"><p>Reader</p></div></article><footer>End</footer>")
    plain = "<div id='cookie-notice'>Cookies</div><div class='text'><p>Only paragraphs here.</p></div><ul><li><a>Link</a></li></ul>"
    rows = [(1, "http://a.org/1", page(article)), (2, "http://b.org/1", page(plain)), (3, "http://b.org/2", None),
            (4, None, ""), (5, None, page(plain)), (6, "http://a.org/2", "<p>unclosed <b")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[1] == "Title & more First line next Unbroken"
    assert got[2] == got[5] == "Only paragraphs here."
    assert got[3] == got[4] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_layout_names_around_an_article_do_not_hide_it(spark):
    text = "<h1>Head</h1><p>" + "Long article text. " * 9 + "</p>"
    side = "<div class='sidebar'>Side</div><div class='site-footer'>End</div>"
    bodies = [f"<div>{text}</div>{side}", f"<div id='page' class='has-header'>{text}{side}</div>",
              f"<article class='post has-comments'>{text}{side}</article>", f"<form id='form1'><div>{text}</div>{side}</form>",
              f"<div class='right-sidebar'>{text}{side}</div>",
              f"<form><div>{text}</div><div class='comments'>{'<p>Reader says more.</p>' * 40}</div></form>"]
    rows = [(i, f"http://h{i}.org/", page(b).replace("<body>", "<body class='right-sidebar'>")) for i, b in enumerate(bodies)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r.text for r in got] == ["Head " + ("Long article text. " * 9).strip()] * len(bodies)


def test_menu_of_links_and_linked_title(spark):
    rows = [(f"http://a.org/{i}", page(f"<div><h1 id='title-{'abcdef'[i]}'><a href=/>Title {i}</a></h1><p>Text {i} here.</p></div>"
                                       f"<ul><li><a>One</a><li><a>Two {i}</a></ul>")) for i in range(6)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in got} == {f"Title {i} Text {i} here." for i in range(6)}


def test_text_shared_by_different_pages_is_template(spark):
    notice = "<p>All rights reserved by us.</p>"
    rows = [(f"http://a.org/{i}", page(f"<article><h1>Title {i}</h1><p>Text {i}.</p>{notice}</article>")) for i in range(6)]
    rows += [(f"http://b.org/{i}", page("<div><p>Only one article, in copies.</p></div>")) for i in range(9)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in got} == {f"Title {i} Text {i}." for i in range(6)} | {"Only one article, in copies."}


def test_wrapper_marks_optional_and_repeated_slots(spark):
    rows = [("a.org", page("<article><p>x</p><p>y</p></article>")), ("a.org", page("<article><h2>h</h2><p>x</p></article>"))]
    slots = {r.path: (r.optional, r.repeated) for r in infer_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()}
    assert slots["html/body/article/p"] == (False, True)
    assert slots["html/body/article/h2"] == (True, False)


@pytest.mark.parametrize("n", [1, 4, 5, 50])
def test_repeated_label_stays_however_many_pages_have_it(spark, n):
    rows = [(f"http://a.org/{i}", page(f"<article><h1>Title {i}</h1><section><h2>Summary</h2><p>Text {i}.</p></section>"
                                       f"<h2>More</h2><h3>Details</h3><p>End {i}.</p></article>")) for i in range(n)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in got} == {f"Title {i} Summary Text {i}. More Details End {i}." for i in range(n)}


@pytest.mark.parametrize("beside", [
    "<nav>{}</nav>", "<footer>{}</footer>", "<div class='menu'>{}</div>", "<div id='cookie-notice'><h2>Cookies</h2>{}</div>",
    "<form>{}</form>"])
def test_long_part_beside_a_short_article_is_left_out(spark, beside):
    long = beside.format("<p>This part goes on and on.</p>" * 60)
    rows = [(page(f"<div><h1>Short</h1><p>One line.</p></div>{long}"),), (page(f"{long}<article><p>One line.</p></article>"),)]
    got = extract_text(spark.createDataFrame([(None, r[0]) for r in rows], "url string, html string")).collect()
    assert [r.text for r in got] == ["Short One line.", "One line."]


def test_host_expression_tells_notices_from_text(spark):
    """The same page keeps its last paragraph alone, and loses it as the closing notice of all the host's pages."""
    notice = "<p>Written by our staff.</p><p>All rights reserved.</p>"
    bodies = [f"<div><h1>Title {i}</h1><p>Text {i}.</p>{notice}</div>" for i in range(3)]
    alone = spark.createDataFrame([("http://a.org/0", page(bodies[0]))], "url string, html string")
    assert extract_text(alone).first().text == "Title 0 Text 0. Written by our staff. All rights reserved."
    hosted = spark.createDataFrame([(f"http://a.org/{i}", page(b)) for i, b in enumerate(bodies)], "url string, html string")
    assert {r.text for r in extract_text(hosted).collect()} == {f"Title {i} Text {i}." for i in range(3)}


def test_title_in_the_header_of_an_article(spark):
    body = "<header>Site</header><article><header class='post-header'><h1>Title</h1></header><p>Text.</p></article>"
    got = extract_text(spark.createDataFrame([("http://a.org/", page(body))], "url string, html string")).first()
    assert got.text == "Title Text."


def test_copies_of_an_article_keep_their_text(spark):
    text = "".join(f"<p>Paragraph {i} of it.</p>" for i in range(5))
    rows = [(f"http://a.org/{i}", page(f"<article><h1>One title</h1><p>Edit {i}</p>{text}</article>")) for i in range(2)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert all(r.text.endswith("Paragraph 3 of it. Paragraph 4 of it.") for r in got)


def test_long_rule_list_equals_trying_every_rule(spark):
    rules = [site_rule("block", f"site{i}.example.org/") for i in range(20_000)] + RULES
    urls = [f"http://a.site{i}.example.org/x" for i in range(0, 24_000, 400)] + ["http://b.net/en", "http://casino.org", None]
    got = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string").repartition(3), rules)
    expected = {u: (f"site{i * 400}.example.org/", "block") if i * 400 < 20_000 else (None, "allow") for i, u in enumerate(urls[:60])}
    expected |= {"http://b.net/en": ("net/e", "block"), "http://casino.org": ("casino", "block"), None: (None, "allow")}
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == expected
