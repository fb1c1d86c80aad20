"""URL rules against a regular expression and a miner that tries every combination."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations, product

from pyspark.sql import functions as F

from eventlens.llm import url_rules
from eventlens.llm.queries import URL_RULES

LABELLED = "tokens array<string>, verdict string, rule string"


def _by_hand(rows, least, min_confidence):
    """Rules as (tokens, verdict), from all combinations of tokens, shorter ones first."""
    kept = []
    tokens = sorted({t for row in rows for t in row[0]})
    for size in range(1, len(tokens) + 1):
        for chosen in map(frozenset, combinations(tokens, size)):
            hit = [row for row in rows if chosen <= set(row[0])]
            for verdict in ("allow", "block"):
                same = [row for row in hit if row[1] == verdict]
                sure = len(same) >= least and len(same) >= min_confidence * len(hit)
                if sure and len({row[2] for row in same}) > 1 and not any(
                        s < chosen and v == verdict and c >= len(same) / len(hit) for s, v, c in kept):
                    kept.append((chosen, verdict, len(same) / len(hit)))
    return {(s, v) for s, v, _ in kept}


def test_mined_rules_equal_all_combinations(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):  # made-up URLs: nested folders a, b, c, twins x and y, and loose tokens
        have = ["a", "b", "c"][:rng.randint(0, 3)] + rng.choice([["x", "y"], []]) + rng.sample("pqrs", 2)
        verdict = "block" if "c" in have or {"p", "x"} <= set(have) else rng.choice(["allow", "allow", "block"])
        rows.append((have, verdict, verdict + rng.choice("12" if "q" in have else "1")))
    found = url_rules.mine(spark.createDataFrame(rows, LABELLED), 0.01, 0.8, 4)
    members = {}
    for token, item in found.item_of.items():
        members.setdefault(item, []).append(token)
    got = {(frozenset(tokens), r.verdict) for r in found.mined for tokens in product(*(members[i] for i in r.items))}
    want = _by_hand(rows, 4, 0.8)
    assert len(want) > 3 and got == want


def test_deep_folders_are_mined_quickly(spark):
    urls = [[f"path{k}:f" for k in range(30 - i % 29)] + [f"host:{i % 3}"] for i in range(300)]
    rows = [(tokens, "block", f"rule {i % 2}") for i, tokens in enumerate(urls)]
    start = time.monotonic()
    found = url_rules.mine(spark.createDataFrame(rows, LABELLED))
    assert time.monotonic() - start < 60
    assert frozenset(["path0:f"]) in {r.items for r in found.mined}


def test_given_rules_equal_a_regular_expression(spark, no_docs):
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "://", "")
            for host in ("example.org", "EN.Example.org", "badexample.org", "a.com", "com", "")
            for path in ("", "/", "/es/", "/en/12?q=/de/", "/de/#x", "/fr/a", "?a/b")] + [None, "http://a.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    for row in url_rules.judged(pages, URL_RULES).collect():
        host, path = re.fullmatch(r"(?:.*?://([^/?#]*)([^?#]*).*)?", urls[row.page_id] if "://" in (
            urls[row.page_id] or "") else "").groups(default="")
        fits = [r for r in URL_RULES if re.search(rf"(^|\.){re.escape(r.host)}$", host.lower()) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path, row.rule) == (host.lower(), path, best and best.host + best.path)
        assert row.verdict == best.verdict if best else row.verdict in ("allow", "block")
    assert url_rules.judged(pages.limit(0), URL_RULES).count() == 0
