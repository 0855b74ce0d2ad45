"""Rules on addresses against trying every rule on every address. All addresses are made up."""

from __future__ import annotations

import random

from tokenscope.llm.url_rules import RULES, apply_url_rules


def verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].translate({i: i + 32 for i in range(65, 91)}), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(r), v == "block", r, v) for v, r in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits)[2] if fits else None, max(fits)[3] if fits else "allow"


def test_sweep_equals_trying_every_rule(spark):
    rng = random.Random(2)
    name = lambda: ".".join(rng.choice(["a", "b", "ab", "example", "org", "com"]) for _ in range(rng.randrange(1, 5)))
    path = lambda: "".join(rng.choice(["/", "a", "/b", "es/", "en/1"]) for _ in range(rng.randrange(5)))
    urls = [None, "", "no scheme", "x://", "http://ORG", "https://A.Example.org/es/é?x=/de/#y", "http://org?u=http://com/de/", "http://xorg/", "http://.org/", "http://a.com/fr/" + "z" * 5000]
    urls += [f"http://{name()}/{path()}" for _ in range(400)] + ["https://www.example.com/de/1"] * 50
    for rules in (list(RULES), sorted({(rng.choice(["allow", "block"]), name() + "/" + path().lstrip("/")) for _ in range(60)})):
        pages = spark.createDataFrame([(u, i, "own column") for i, u in enumerate(urls)], "url string, page_id int, rule string")
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in apply_url_rules(pages, spark.createDataFrame(rules, "verdict string, rule string")).collect()}
        assert len(got) == len(urls)
        for i, url in enumerate(urls):
            assert got[i] == verdict(url, rules), url


def test_empty_tables(spark):
    pages = spark.createDataFrame([("http://org/",)], "url string")
    rules = spark.createDataFrame(list(RULES), "verdict string, rule string")
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).first().verdict == "allow"
