"""Operators on web pages and archives; all pages and damage are made up for the tests."""

import base64
import glob
import hashlib
import math
import os
import time
from collections import Counter

from shopledger.llm import site_style, url_rules, warc


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "é" * 100
    rows = [(3, "http://a/3", long), (1, "http://a/\n1", long), (2, None, "short"), (4, "x", "short"), (5, "y", None), (None, "z", long), (6, "w", "w" * 20_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r.page: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(rows) and not any(r.problem for r in found.values())
    assert found[1].payload.decode() == long and found[1].type == "response"
    assert (found[3].type, found[3].refers_to, found[3].payload) == ("revisit", 1, b"")
    assert found[2].type == found[4].type == "response" and found[5].payload == b"" and len(found[6].payload) == 20_000_000


def test_salvage():
    records = [warc.record(i, "http://a", f"page {i} ".encode() * 50, None, "2025-01-01T00:00:00Z") for i in range(5)]
    members = [warc.member(r) for r in records]
    broken = members[1][:40] + b"\x00\x01" + members[1][42:]
    cases = {
        "whole": (members, [0, 1, 2, 3, 4], 0),
        "plain": (records, [0, 1, 2, 3, 4], 0),
        "mixed": ([members[0], records[1], members[2]], [0, 1, 2], 0),
        "damaged": ([members[0], broken, *members[2:]], [0, 2, 3, 4], 1),
        "cut": ([*members[:2], members[2][:50]], [0, 1], 1),
        "plain, wrong length": ([records[0], records[1].replace(b"Content-Length: ", b"Content-Length: 9"), records[2]], [0, 2], 1),
        "plain, changed payload": ([records[0], records[1].replace(b"page 1", b"page 9", 1), records[2]], [0, 2], 1),
        "noise": ([b"\x1f\x8b\x08 noise WARC/1. ", members[3]], [3], 1),
        "empty": ([], [], 0),
    }
    for name, (parts, whole, gaps) in cases.items():
        found = list(warc.salvage(b"".join(parts)))
        kept = [warc._page(r["headers"]["warc-record-id"]) for r in found if "headers" in r]
        lost = [r for r in found if "problem" in r]
        assert (kept, len(lost)) == (whole, gaps), name
        if name == "damaged":
            assert (lost[0]["offset"], lost[0]["length"]) == (len(members[0]), len(broken) - 20)  # the empty member at its end is whole
    assert hashlib.sha256(b"page 0 " * 50).hexdigest().encode() in records[0]


def test_salvage_inside_a_member():
    records = [warc.record(i, "http://a", hashlib.sha512(b"%d" % i).hexdigest().encode() * 9, None, "2025-01-01T00:00:00Z") for i in range(40)]
    damaged = records[1].replace(b"Content-Length: ", b"Content-Length: 9")
    stream = warc.member(b"".join(records))
    pages = lambda data: [warc._page(r["headers"]["warc-record-id"]) if "headers" in r else "gap" for r in warc.salvage(data)]
    assert pages(warc.member(records[0] + damaged + records[2]) + records[3]) == [0, 2, "gap", 3]
    for broken in (stream[: len(stream) // 2], stream[: len(stream) // 2] + b"\xff" * 40 + stream[len(stream) // 2 + 40 :]):
        *kept, gap = pages(broken)
        assert kept == list(range(len(kept))) and len(kept) > 10 and gap == "gap"


def test_link_targets_are_resolved(spark):
    targets = {"//b.org/x": "http://b.org/x", "/p?a=1&amp;b=2": "http://a.org/p?a=1&b=2", "index.html": "http://a.org/d/index.html", "http://[": None}
    pages = spark.createDataFrame([("http://a.org/d/1", f'<link rel="canonical" href="{t}">') for t in targets], "url string, html string")
    assert {r.target for r in url_rules.page_links(pages).collect()} == set(targets.values())


def test_url_rules(spark):
    urls = [
        ("http://A.Net/x", "net/", "block"), ("http://net", None, "allow"), ("https://s.example.net/en/1", "example.net/en/", "allow"),
        ("https://notexample.com/de/", None, "allow"), ("https://example.com/de/?q", "example.com/de/", "block"), ("no scheme", None, "allow"), (None, None, "allow"),
        ("http://copy.com/1#top", None, "block"), ("http://copy.com/2", None, "block"), ("http://fine.com/3", None, "allow"),
    ]
    links = [("http://copy.com/1", "http://copy.com/2"), ("http://copy.com/2#x", "http://a.net/hidden"), ("http://fine.com/3", "http://a.net/3"), ("http://a.org/fr/3", "http://a.net/3")]
    frame = spark.createDataFrame([(u, "own") for u, *_ in urls], "url string, host string")
    found = url_rules.judge_urls(frame, spark.createDataFrame(links, "url string, target string"), url_rules.PAGE_RULES)
    assert {(r.url, r.rule, r.verdict) for r in found.collect()} == set(urls)
    html = '<LINK href="/b" rel="canonical"><meta http-equiv="refresh" content="0; url=http://c/d"><link rel=icon href=x>'
    pages = spark.createDataFrame([("http://a/1", html), (None, html), ("http://a/2", None)], "url string, html string")
    assert ("http://a/1", "http://a/b") in {tuple(r) for r in url_rules.page_links(pages).collect()}


def test_main_text():
    html = """<html><head><title>No</title><script>var a="</p>";</script></head><body><header>No</header><nav>No</nav>
    <div class="cookie-notice">No</div><article><h1>A &amp; B</h1><p>One <b>bold<br>word</b>.<p>Two&nbsp;&eacute;<aside>No</aside>
    <div id="comments"><p>No</p></div><form>No</form><ul><li>x<li>y</ul></article><footer>No</footer>"""
    assert site_style.main_text(html, set()) == "A & B\nOne bold word.\nTwo é\nx\ny"
    assert site_style.main_text("<div>text<div class=sidebar>no</div></div>", set()) == "text"
    assert site_style.main_text(None, set()) == site_style.main_text("", set()) == ""


def test_wrappers_keep_the_text():
    story = "<p>A long story of a town and its river.</p>"
    for start in ("<form>", '<div class="container has-sidebar">', '<div class="wrapper header-fixed">', "<div class=header>"):
        for inside in (story, f"<article>{story}</article>"):
            page = f"<body>{start}<nav>No</nav>{inside}<div class=sidebar>No</div>"
            assert site_style.main_text(page, set()) == "A long story of a town and its river.", page
    assert site_style.main_text("<article>text</article><aside><article>a longer teaser</article></aside>", set()) == "text"


def test_repeated_branches_go(spark):
    page = '<div class=top>Read our guide</div><div class=body><p>Story {0} of {0}</p></div><div class=end>All rights kept</div>'
    rows = [(i, f"http://site.com/{i}", page.format(i), "own") for i in range(40)] + [(99, None, None, "own"), (98, "http://small.com", page.format(1), "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in site_style.extract(pages).collect()}
    assert found[7] == "Story 7 of 7" and found[99] == "" and found[98].count("\n") == 2


def test_a_few_pages_show_what_repeats(spark):
    plain = "<body><div><a href=/>Home</a> <a href=/t>Tips</a></div><div><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil for {0} minutes.</p></div><div>{1}</div>"
    marked = "<body><div>Home</div><article><h1>Dish {0}</h1><div class=part>Ingredients</div><p>{0} eggs</p></article>"
    rows = [(f"http://plain.com/{i}", plain.format(i, ("Call us", "Write to us")[i % 2])) for i in range(10)]
    rows += [(f"http://marked.com/{i}", marked.format(i)) for i in range(5)] + [("http://plain.com/copy", rows[3][1])]
    found = {r.url: r.text for r in site_style.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://plain.com/3"] == found["http://plain.com/copy"] == "Ingredients\n3 eggs\nMethod\nBoil for 3 minutes."
    assert found["http://marked.com/4"] == "Dish 4\nIngredients\n4 eggs"
    assert site_style.extract(spark.createDataFrame([], "url string, html string")).count() == 0


def test_unimportant_nodes_equal_brute_force(spark):
    pages = [f"<div class=a>{i}</div><div class=b>{i % 3}</div><div class=c>{i % 6}</div>" for i in range(12)]
    nodes = [site_style.branches(p)[1] for p in pages]
    expected = set()
    for node in nodes[0]:
        share = 0.0
        for facet in (0, 1):
            said = Counter(n[node][facet] for n in nodes)
            entropy = -sum(c / 12 * math.log(c / 12) for c in said.values())
            share = max(share, math.exp(entropy) / 12)
        if share <= site_style.LEAST_IMPORTANCE + 1e-9:
            expected.add(node - (1 << 63))
    frame = spark.createDataFrame([("s", p) for p in pages], "site string, html string")
    assert set(site_style.unimportant_nodes(frame).first().nodes) == expected and len(expected) == 1


def test_class_names_of_other_parts():
    for name in ("post-comments", "ad-slot", "related-posts", "left-sidebar", "user_comment"):
        assert site_style.main_text(f"<p>A long enough story</p><div class='x {name}'>No</div>", set()) == "A long enough story", name
    assert site_style.main_text("<div class='story has-sidebar'>A story</div><p>and more</p>", set()) == "A story\nand more"


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    text = site_style.main_text("".join(f"<div>{i}" for i in range(10_000)), {1})
    assert text.count("\n") == 9_999 and time.process_time() - start < 5


def test_aliases_meet_whatever_their_spelling(spark):
    same = ["http://Third.com/3", "HTTP://third.com:80/3#top", "http://third.COM:/3"]
    root = ["https://fourth.com", "https://Fourth.com:443/", "https://fourth.com/#a"]
    other = ["http://third.com:8080/3", "http://third.com/3/", "http://fourth.com/", "http://third.com/3?x"]
    links = [("http://third.com/3", "http://a.net/x"), ("https://FOURTH.com", "http://a.net/x")]
    urls = spark.createDataFrame([(u,) for u in same + root + other], "url string")
    found = url_rules.judge_urls(urls, spark.createDataFrame(links, "url string, target string"), url_rules.PAGE_RULES)
    assert {r.url for r in found.collect() if r.verdict == "block"} == {*same, *root}
    no_links = spark.createDataFrame([], "url string, target string")
    assert url_rules.judge_urls(urls.limit(0), no_links, url_rules.PAGE_RULES).count() == 0


def test_redirects_are_found_in_any_order_of_attributes(spark):
    tags = ['<meta content="0; URL=/b" http-equiv=refresh>', "<meta http-equiv='Refresh' content='5;url=/b'>", '<meta name=x content="url=/c">']
    pages = spark.createDataFrame([(f"http://a.org/{i}", tag + "x" * 1_000_000) for i, tag in enumerate(tags)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).collect()} == {("http://a.org/0", "http://a.org/b"), ("http://a.org/1", "http://a.org/b")}


def test_archives_are_bounded_by_bytes(spark, scratch):
    noise = lambda i: "".join(hashlib.sha512(b"%d %d" % (i, j)).hexdigest() for j in range(800))  # hardly compressible
    pages = spark.createDataFrame([(i, "http://a", noise(i), "own") for i in range(120)], "page_id long, url string, html string, digest string").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archives", run_bytes=1 << 16)
    files = [os.path.getsize(f) for f in glob.glob(f"{scratch}/archives/part-*")]
    assert len(files) > 1 and max(files) < warc.RUNS_PER_FILE * (1 << 17)
    found = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert {r.page: r.payload.decode() for r in found} == {i: noise(i) for i in range(120)} and len(found) == 120
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_digests_of_public_archives():
    body = b"a page"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    one = lambda payload, digest: b"WARC/1.0\r\nWARC-Type: resource\r\n%s\r\nContent-Length: 6\r\n\r\n%s\r\n\r\n" % (digest.encode(), payload)
    for name in ("WARC-Payload-Digest", "WARC-Block-Digest"):
        assert [r["payload"] for r in warc.salvage(one(body, f"{name}: sha1:{sha1}"))] == [body]
        assert ["problem" in r for r in warc.salvage(one(b"b page", f"{name}: sha1:{sha1}") + one(body, f"{name}: SHA1:{sha1}"))] == [True, False]
    assert warc.matches(body, None) and warc.matches(body, "other:1") and not warc.matches(body, "md5:1")
