"""Address rules against a comparison of every address with every rule.  All rules are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelrank.llm import url_filter


def split(url: str | None) -> tuple[str, str]:
    """Host and path by searching for the marks one after the other."""
    if url is None or "://" not in url:
        return "", ""
    rest = url[url.index("://") + 3:]
    host = rest[:min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]


def verdict(url: str | None, rules: list[tuple[str | None, bool]]) -> tuple:
    host, path = split(url)
    fits = []
    for rule in {r for r, _ in rules if r and "/" in r}:
        own, start = rule[:rule.index("/")], rule[rule.index("/"):]
        if host and (host == own or host.endswith("." + own)) and path.startswith(start):
            fits.append((len(rule), len(own), rule))
    if not fits:
        return host, path, None, "allow"
    rule = max(fits)[2]
    return host, path, rule, "allow" if all(allow for r, allow in rules if r == rule) else "block"


@pytest.mark.parametrize("hash_text", [url_filter.digest, len, lambda text: 2 ** 64 - 1 - len(text) % 3])
def test_verdicts_equal_all_rules(spark, hash_text):
    """Also with digests that collide, which only the stored rules tell apart."""
    pick = random.Random(6)
    hosts, paths = ["net", "a.net", "b.a.net", "xa.net", "Ä.org", "org", "A.NET", "a.net:80", ""], ["", "/", "/en/", "/en/x", "/de", "//", "/é/"]
    rules = [(h + p, pick.random() < 0.5) for h in hosts[:6] for p in paths if pick.random() < 0.5]
    rules += [rules[0], (rules[1][0], not rules[1][1]), (None, True), ("net", False)]
    urls = [None, "", "no mark", "://", "http://", "x\n://a.net/en/\n", "http://a.net/en/://b"]
    urls += [f"http://{pick.choice(['', 'www.', 'b.'])}{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?q=/en/', '#top', 'z/'])}" for _ in range(600)]
    pages = spark.createDataFrame([(None if k == 9 else k // 2, u, "", "") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    table = spark.createDataFrame(rules, "rule string, allow boolean")
    found = url_filter.judge_urls(pages, table, hash_text=hash_text).collect()
    assert Counter(map(tuple, found)) == Counter((None if k == 9 else k // 2, *verdict(u, rules)) for k, u in enumerate(urls))
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_many_files_are_ranges(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", 100)
    rules = spark.range(1000).selectExpr("concat('h', id, '.example/') rule", "id % 2 = 0 allow")
    pages = spark.range(2000).selectExpr("id page_id", "concat('https://www.h', id, '.example/x') url")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {k: (f"h{k}.example/", "block" if k % 2 else "allow") if k < 1000 else (None, "allow") for k in range(2000)}
