"""URL verdicts against a plain set of the listed keys."""

from __future__ import annotations

import random

from shoplens.llm import url_filters

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]


def test_cascade_is_exact(spark, monkeypatch):
    rng = random.Random(8)
    urls = [f"https://h{rng.randrange(30)}.example.com/p/{rng.randrange(4000)}?q={i}" for i in range(6000)]
    listed = {u.partition("://")[2].partition("?")[0] for u in urls if rng.random() < 0.3}
    for slice_keys, hashes in ((4_000_000, 2), (700, 4)):
        monkeypatch.setattr(url_filters, "SLICE_KEYS", slice_keys)
        monkeypatch.setattr(url_filters, "HASHES", hashes)  # many mistakes, so many levels
        pages = spark.createDataFrame([(i, u, "x", True) for i, u in enumerate(urls)], "page_id long, url string, key string, listed boolean")
        keys = spark.createDataFrame([(k,) for k in [*listed, None, "never.seen/x"]], "key string")
        for r in url_filters.judge_urls(pages, keys).collect():
            assert r.verdict == ("block" if urls[r.page_id].partition("://")[2].partition("?")[0] in listed else "allow")


def test_rules_and_odd_urls(spark):
    cases = [
        (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("x://", "", "", None, "allow"),
        ("HTTP://WWW.Example.ORG/es/A?b", "www.example.org", "/es/A", "example.org/es/", "block"),
        ("http://example.org/en/12#x", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://a.org?x=/", "a.org", "", None, "allow"), ("http://spam.com/a\nb://c/d", "spam.com", "/a\nb://c/d", None, "allow"),
        ("http://spam.com/x#y", "spam.com", "/x", None, "block"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases * 2)], "page_id long, url string")
    keys = spark.createDataFrame([("spam.com/x",)], "key string")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(pages, keys, RULES).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases * 2)}
    assert {r.verdict for r in url_filters.judge_urls(pages, keys.limit(0)).collect()} == {"allow"}
    assert url_filters.judge_urls(pages.limit(0), keys, RULES).count() == 0
