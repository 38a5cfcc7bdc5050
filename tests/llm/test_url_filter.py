"""URL verdicts: rules against a plain loop, features by hand, and trees on held-out URLs."""

from __future__ import annotations

from math import log2

import pytest
from pyspark.sql import functions as F

from ratedesk.llm.url_filter import RULES, host_and_path, judge_urls, lexical_features

SCHEMA = "page_id bigint, url string, host string, features string"


def table(spark, urls):
    return spark.createDataFrame([(i, u, "h", None) for i, u in enumerate(urls)], SCHEMA)


def by_rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
        host = "".join(c.lower() if c.isascii() else c for c in rest[: ends[0]])
        path = rest[ends[0] :].split("?")[0].split("#")[0]
    fits = [(len(r), r, v) for v, r in RULES if (f".{host}").endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


URLS = [
    "https://a.example.com/en/1", "http://www.example.com/en/2?x=1", "https://WWW.Example.COM/en/", "https://example.com/EN/3", "https://example.com",
    "https://notexample.com/en/1", "https://x.net/es/1", "http://x.net/fr/1#top", "http://x.net/de/1", "http://xnet/es/", "https://é.É.net/fr/é",
    "https://x.org/a://net/es/", "no scheme", "", None, "://", "https://?q=/en/", "https://x.com#a/b", "https://x.com:80/a\nb/?c", "https://x.com/a" + "/b" * 20000,
]


def test_rules_equal_a_plain_loop(spark):
    urls = URLS * 2
    rows = judge_urls(table(spark, urls)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = by_rule(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_features_of_one_url(spark):
    url = "https://a.b.com/xy/12?p=1&q=é"
    host, path = host_and_path(F.col("url"))
    r = lexical_features(table(spark, [url, None]).select("page_id", "url", host.alias("host"), path.alias("path"))).orderBy("page_id").collect()
    n = len(url)
    assert (r[0]["length"], r[0]["depth"], r[0]["parameters"], r[0]["labels"]) == (n, 2, 2, 3)
    assert r[0]["digits"] == pytest.approx(3 / n)
    assert r[0]["entropy"] == pytest.approx(-sum(url.count(c) / n * log2(url.count(c) / n) for c in set(url)))
    assert (r[1]["length"], r[1]["depth"], r[1]["digits"], r[1]["entropy"], r[1]["parameters"]) == (0, 0, 0, 0, 0)


def test_trees_judge_urls_that_no_rule_fits(spark):
    """Made-up URLs: long digit strings with many parameters are blocked on the hosts that rules know."""
    good = lambda host, i: f"https://{host}/articles/{'abcdefgh'[i % 8] * 3}/story"
    bad = lambda host, i: f"https://{host}/{i * 7919 % 10**6}{i}{i}?id={i}&ref={i * 31}&sid={i * 17}"
    rules = [("allow", "good.org/"), ("block", "bad.org/")]
    known = [good(f"h{i % 9}.good.org", i) + str(i % 10) for i in range(400)] + [bad(f"h{i % 9}.bad.org", i) for i in range(400)]
    unknown = [good("new.info", i) for i in range(100)] + [bad("new.info", i) for i in range(100)]
    rows = judge_urls(table(spark, known + unknown), rules).collect()
    held_out = [r["verdict"] == ("allow" if r["page_id"] < 900 else "block") for r in rows if r["page_id"] >= 800]
    assert len(held_out) == 200 and sum(held_out) >= 180


def test_nothing_to_learn_from(spark):
    verdicts = lambda urls, rules: {r["verdict"] for r in judge_urls(table(spark, urls), rules).collect()}
    assert verdicts(["https://a.org/", None], []) == {"allow"}
    assert verdicts(["https://a.org/", "https://b.org/"], [("block", "a.org/")]) == {"block"}
    assert verdicts([], RULES) == set()
