"""URL rules and text extraction on pages that are made up for the test."""

import time

from martkit.llm.html_text import Page, extract_text
from martkit.llm.url_filter import SITE_RULES, SPAM_RULES, filter_urls


def test_longest_site_rule_wins(spark):
    cases = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://A.Example.NET/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://m.cheap-pills.example.org/": ("m.cheap-pills.example.org", "/", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, SITE_RULES + SPAM_RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0), SITE_RULES).count() == 0


def test_spam_words_block_hosts_that_no_rule_spells_out(spark):
    spam = ["m.casino-win.com", "www.spam-farm.org", "ads-track.com", "adult-x.net", "x.casino777.com", "lucky.casino", "win-big-jackpot.com:80", "ad-server2.com"]
    fine = ["anti-spam.org", "adult-education.org", "sussex.org", "loads.com", "spamalot.com", "server.com", "news.com/casino"]
    pages = spark.createDataFrame([*enumerate(f"http://{host}/a" for host in spam + fine)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, SPAM_RULES).collect()}
    assert found == dict(enumerate(["block"] * len(spam) + ["allow"] * len(fine)))


def test_only_the_article_is_left(spark):
    def page(i, extra=""):
        return (
            f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu</a></nav><div class='ad'>buy {i}</div>"
            f"<article><h1>Title  {i}</h1><p>Fish &amp; <b>chips</b>\n {i}<br>more<p>Second {i}</p><div><span>Share this page</span></div>{extra}"
            f"<section class='comments'><p>first! {i}</p></section></article><footer>&copy; x</footer>"
        )

    rows = [(i, "http://h.org/" + str(i), page(i)) for i in range(8)]
    rows += [(20, None, None), (21, "http://other.org/", "<p>plain &lt;text&gt;"), (22, "http://other.org/2", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_text(pages).collect()}
    for i in range(8):
        assert found[i].text == f"Title {i}\nFish & chips {i} more\nSecond {i}"
        assert found[i].n_chars == len(found[i].text)
    assert (found[20].text, found[21].text, found[22].text) == ("", "plain <text>", "")
    assert extract_text(pages.limit(0)).count() == 0


def test_copied_pages_and_shared_passages_keep_their_text(spark):
    def page(*blocks):
        return f"<html><body><article>{''.join(blocks)}</article></body></html>"

    table = "<table><tr><td>1</td></tr></table>"
    copies = [(i, f"http://copies.org/{i}", f"<!-- {i} -->" + page("<h1>Same title</h1>", "<p>Same text</p>")) for i in range(8)]
    shared = [(i, f"http://shared.org/{i}", page(f"<p>Own {i}</p>", *(["<p>Shared passage</p>", table] if i % 2 else []))) for i in range(20, 36)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(copies + shared, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(8)} == {"Same title\nSame text"}
    assert all(("Shared passage" in found[i]) == bool(i % 2) for i in range(20, 36))


def test_template_shows_the_article_without_telling_names(spark):
    def page(i):
        menu = "".join(f"<a href='/{n}'>Topic {i * n}</a> " for n in range(1, 5))
        body = "".join(f"<p>Paragraph {n} of text {i}, which is long enough to be an article.</p>" for n in range(1 + i % 4))
        return (
            f"<html><body><div class='x1'>{menu}</div><div class='x2'>Buy now {i}</div>"
            f"<div class='x3'><h1>Headline {i}</h1><div class='x4'>{body}<div class='share-price'><p>Shares rose {i} %.</p></div></div></div>"
            f"<div class='x5'>Call {i}{i}</div></body></html>"
        ), [f"Headline {i}", *[f"Paragraph {n} of text {i}, which is long enough to be an article." for n in range(1 + i % 4)], f"Shares rose {i} %."]

    rows = [(i, f"http://plain.org/{i}", page(i)[0], 7, "x") for i in range(12)] * 2
    rows += [(50, "http://few.org/", "<div><a>Home</a> <a>News</a></div><p>An <a>article</a>.</p>", 7, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, element string")
    found = [(r.page_id, r.text) for r in extract_text(table).collect()]
    assert sorted(found) == sorted([(i, "\n".join(page(i)[1])) for i in range(12)] * 2 + [(50, "An article.")])


def test_malformed_pages_take_linear_time():
    started = time.monotonic()
    for piece in ("<a ", "<div class=\"", "<", "<!", "<!--", "<script", "</p", "&amp", "<b title='"):
        Page("<p>start</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 20
    assert Page("a < b <p>c</p><p title=\"x>d").blocks == [("a < b", ""), ("c", "p ")]
