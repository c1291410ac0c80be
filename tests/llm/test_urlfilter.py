"""Address rules against all rules tried on every address."""

from __future__ import annotations

import random
import re

from segmentry.llm.urlfilter import judge

SCHEMA = "page_id long, url string, host string, verdict int"
SITES = {"net/": "block", "shop.net/en/": "allow", "com/de/": "block", "org/fr": "allow", "a.b.com/": "allow"}
PATTERNS = {"^casino^": "block", "^free*win": "block", "^page^2^": "allow", "x-y": "block", "*é": "block", "^^": "allow", "q.": "block"}


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return small, re.match(r"[^?#]*", rest[len(host):])[0]


def plain(url):
    host, path = parts(url)
    sites = []
    for rule, verdict in SITES.items():
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            sites.append((len(rule), verdict == "allow", rule))
    if sites:
        _, allow, rule = max(sites)
        return host, path, rule, "allow" if allow else "block", None
    hits = []
    for pattern, verdict in PATTERNS.items():
        regex = "".join({"*": ".*", "^": r"(?:\A|\Z|[^A-Za-z0-9])"}.get(c, re.escape(c)) for c in pattern.strip("*"))
        if re.search(regex, host + path, re.DOTALL):
            hits.append((verdict == "allow", pattern))
    allow, pattern = max(hits, default=(True, None))
    return host, path, None, "allow" if allow else "block", pattern


def test_equals_all_rules(spark):
    draw = random.Random(9)
    pieces = ["shop", "net", "com", "org", "a", "b", "casino", "free", "win", "page", "2", "x", "y", "é", "q", "NET", "de", "fr", "en", "freewin"]
    urls = [None, "", "no scheme", "://", "http://", "http://net", "http://net/", "http://net?x/", "x://SHOP.net/en/://net/", "http://org/fr",
            "http://é.ORG/fr\n/a#b", "ftp://user@net/", "http://net:80/", "http://a.net/" + "word/" * 30_000, "http://x/ q."]
    for _ in range(400):
        text = "".join(draw.choice(pieces) + draw.choice("./-.//?#") for _ in range(draw.randrange(1, 7)))
        urls.append("https://" + text)
    rows = [(i if i % 9 else None, u, "clash", 1) for i, u in enumerate(urls + urls[-20:])]
    got = judge(spark.createDataFrame(rows, SCHEMA), SITES, PATTERNS).collect()
    expected = [(i, *plain(u)) for i, u, *_ in rows]
    assert sorted(map(repr, expected)) == sorted(repr((r.page_id, r.host, r.path, r.rule, r.verdict, r.pattern)) for r in got)


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "", 0)], SCHEMA)
    assert [tuple(r) for r in judge(pages, {}, {}).collect()] == [(1, "a.net", "/", None, "allow", None)]
    assert judge(pages.where("page_id = 2"), SITES, PATTERNS).count() == 0
