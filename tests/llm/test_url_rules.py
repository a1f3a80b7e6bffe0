"""URL verdicts against testing every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from sluice.llm import url_rules as u


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


@pytest.mark.parametrize("per_range", [7, 200_000])
def test_equals_brute_force(spark, monkeypatch, per_range):
    monkeypatch.setattr(u, "URLS_PER_RANGE", per_range)
    rng = random.Random(1)
    labels = ["net", "org", "a", "b", "ab", "a-b", "example", "é"]
    made_up = [f"{rng.choice(['http', 'HTTPS', 'x://y'])}://{'.'.join(rng.choice(labels) for _ in range(rng.randint(1, 4)))}"
               f"{rng.choice(['', '/', '/en/', '/en/x', '/e', '?/en/', '#/'])}" for _ in range(300)]
    urls = [None, "", "no scheme", "://", ":///en/", "http://EXAMPLE.net/en/\nx", "http://net:80/", "http://.net/", "http://net./"]
    urls += made_up + ["http://a.net/en/"] * 100
    rules = list({(".".join(rng.choice(labels) for _ in range(rng.randint(1, 3))), rng.choice(["", "/", "/en/", "/en/x"])): None for _ in range(40)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules] + [(None, "/", "block"), ("net", None, "block")]
    pages = spark.createDataFrame([(k, x, "h", "r") for k, x in enumerate(urls)], "page_id long, url string, host string, range string")
    rows = u.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    known = [r for r in rules if None not in r]
    assert len(rows) == len(urls)
    assert got == {k: expected(x, known) for k, x in enumerate(urls)}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert u.judge_urls(pages, spark.createDataFrame(u.RULES, "host string, path string, verdict string")).collect() == []


def test_large_and_missing_ids_are_kept(spark):
    ids = [2**60 + 1, 2**63 - 1, -(2**60) - 1, None, 3]
    pages = spark.createDataFrame([(k, "http://a.net/") for k in ids], "page_id long, url string")
    rows = u.judge_urls(pages, spark.createDataFrame(u.RULES, "host string, path string, verdict string"))
    assert rows.schema["page_id"].dataType.simpleString() == "bigint"
    assert sorted((r.page_id for r in rows.collect()), key=str) == sorted(ids, key=str)
