"""URL rules, against trying every rule on every URL.  All hosts are made up."""

import random
from collections import Counter

from tessera.llm import url_rules

SCHEMA = "page_id long, url string, host string, rule long"


def plain_verdict(url, rules):
    """host, path, rule and verdict by string methods alone."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "?#":
            rest = rest.split(mark, 1)[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(5)
    hosts = ["com", "b.com", "a.b.com", "ab.com", "org", "É.org", "xn.org"]
    paths = ["", "/", "/x", "/x/", "/x/yyyyyy", "/é/1", "/x/y"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.4]
    rules += [r for r in [("com", "/x/yyyyyy", "block"), ("b.com", "/x", "allow")] if r[:2] not in {x[:2] for x in rules}]
    urls = [f"{s}{h}{p}{t}" for s in ("http://", "HTTPS://www.", "ftp://c.", "") for h in [*hosts, "B.Com", "net", ""] for p in paths for t in ("", "?q=/x", "#x", "zz")]
    odd = [None, "", "://", "http://b.com?x://y", "http://b.com/x://y", "http://b.com/" + "x/" * 50_000, "http://" + "a." * 500 + "com/x"]
    rows = [*enumerate(urls + odd), (0, urls[0]), (None, urls[1])]
    pages = spark.createDataFrame([(i, u, "taken", 1) for i, u in rows], SCHEMA)
    found = url_rules.judge_urls(pages, rules).collect()
    assert Counter(tuple(r) for r in found) == Counter((i, *plain_verdict(u, rules)) for i, u in rows)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_longest_rule_beats_longest_host(spark):
    pages = spark.createDataFrame([(1, "http://b.com/x/yyyyyy", "", 0)], SCHEMA)
    row = url_rules.judge_urls(pages, [("b.com", "/x", "allow"), ("com", "/x/yyyyyy", "block")]).first()
    assert (row.rule, row.verdict) == ("com/x/yyyyyy", "block")
    assert url_rules.judge_urls(pages, [], otherwise="block").first().verdict == "block"


def test_equal_digests_are_told_apart_by_their_strings(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    path = tmp_path / "rules.idx"
    path.write_bytes(url_rules.pack_rules([("com", "/a", "block"), ("org", "/a", "allow"), ("net", "", "block")]))
    index = url_rules.RuleIndex(str(path))
    assert index.longest([("com", "/a"), ("org", "/a"), ("net", "/a"), ("edu", "/a")]) == [("com/a", "block"), ("org/a", "allow"), ("net", "block"), None]
