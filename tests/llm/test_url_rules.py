import random

from ledgerlens.llm.url_rules import RULES, apply_url_rules

URLS = [
    None, "", "no scheme", "http://", "https://Example.NET/en/x?y#z", "http://net/", "http://net", "http://a.b.example.net/en",
    "http://example.netx/en/", "http://notexample.net/en/1", "ftp://fr.org/fr/://x", "http://org?/fr/", "http://x.example.com/de/#a", "http://a..net/x",
]


def by_hand(url, rules):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    ends = [i for i in (rest.find(c) for c in "/?#") if i >= 0]
    cut = min(ends, default=len(rest))
    host, tail = rest[:cut].lower(), rest[cut:]
    path = tail[: min([i for i in (tail.find(c) for c in "?#") if i >= 0], default=len(tail))]
    fits = [(len(h) + len(p), len(h), h + p) for h, p, _ in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[2] if fits else None


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = apply_url_rules(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(rows) == len(urls)
    verdicts = {h + p: v for h, p, v in rules}
    for r in rows:
        host, path, rule = by_hand(urls[r.page_id], rules)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdicts.get(rule, "allow")), urls[r.page_id]


def test_nested_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    check(spark, URLS, rules)
    check(spark, URLS, [])


def test_many_random_rules(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice(["a", "b", "ab", "b-a"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice(["x/", "y/", "x"]) for _ in range(rng.randint(0, 3)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(80))}.values())
    check(spark, [f"http://{host()}{path()}" for _ in range(500)] + ["http://a.a/x/"] * 200, rules)
