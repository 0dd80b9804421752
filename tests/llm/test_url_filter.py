"""Address rules against a plain Python reading of them, on made-up addresses."""

from __future__ import annotations

import re

import pytest

from treeline.llm.url_filter import PATTERNS, SITE_RULES, judge_addresses

SITES = "verdict string, host string, path string"
URLS = [
    None, "", "example.org/es/1", "http://example.org", "http://example.org/", "https://EXAMPLE.org/es/x?y=/de/",
    "https://a.example.org/en/123", "https://a.example.org/en/2", "http://myexample.org/es/1", "http://org/es/1",
    "http://shop.com/fr/ads/1", "http://shop.com/en/ads/1", "http://shop.com/en/loads/1", "http://spam-farm.net/x",
    "http://x.net/ES/CASINO", "http://casino", "http://x.com:80/de/1", "http://x.com/de", "http://x.com/de/#a", "http:///fr/1",
    "http://x.net/a b\nc/login", "a://b://c.org/d", "http://x.net/" + "long/" * 5000 + "poker/", "http://ÄÖ.com/fr/é", "http://x.net/cgi-bin/a",
    "http://x.org?x=1", "http://x.org#/", "http://exam*le.org/es/1",
]


def judged(url, sites, patterns):
    """(host, path, rule, verdict) by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for v, h, p in sites
            if (host == h or host.endswith("." + h)) and path.startswith(p) and (p or path[:1] in ("", "/"))]
    if fits:
        return host, path, max(fits)[3], max(fits)[2]
    for verdict, pattern in patterns:
        regex = "".join({"^": r"(?:^|$|[^A-Za-z0-9])", "*": ".*"}.get(c, re.escape(c)) for c in pattern)
        if re.search(regex, host + path, re.I | re.S | re.A):
            return host, path, None, verdict
    return host, path, None, "allow"


@pytest.mark.parametrize("sites, patterns", [
    (SITE_RULES, PATTERNS), ([], PATTERNS), (SITE_RULES, []), ([], []),
    ([("block", "org", ""), ("allow", "org", ""), ("allow", "a.example.org", "/e"), ("block", "example.org", "/en/"), ("allow", "exam*le.org", "/")],
     [("block", "lo*ds"), ("block", "oker")]),
])
def test_verdicts_match_trying_every_rule(spark, sites, patterns):
    rows = [(i, u, "kept out") for i, u in enumerate(URLS)] + [(None, URLS[5], None), (5, URLS[5], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = judge_addresses(pages, spark.createDataFrame(sites, SITES), spark.createDataFrame(patterns, "verdict string, pattern string"))
    want = [(i, *judged(u, sites, patterns)) for i, u, _ in rows]
    assert sorted(map(repr, ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got.collect()))) == sorted(map(repr, want))


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_addresses(pages, spark.createDataFrame(SITE_RULES, SITES),
                           spark.createDataFrame(PATTERNS, "verdict string, pattern string")).count() == 0
