"""URL filtering: given rules first, then rules mined from labelled URLs.

A given rule names a host and the beginning of a path.  URLs that no given
rule covers are judged by association rules: FP-growth mines the combinations
of URL tokens that occur often together with a label, rules of too little
confidence, with labels from one given rule only or without any gain over a
shorter one are pruned, and an inverted index from tokens to rules finds those
that match a URL.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored

ALLOW, BLOCK = "allow", "block"
# A combination counts as frequent in this share and number of the labelled URLs.
MIN_SUPPORT = 0.01
MIN_COUNT = 5
MIN_CONFIDENCE = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Given(NamedTuple):
    """``verdict`` for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class Mined(NamedTuple):
    """``verdict`` for URLs with all of ``items``."""

    items: frozenset
    verdict: str
    confidence: float
    support: int


class Rules(NamedTuple):
    """Mined rules, and the item that each frequent token belongs to."""

    item_of: dict[str, str]
    mined: list[Mined]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; empty for null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER),
            F.regexp_extract(rest, parts, 2))


def given_rule(rules: list[Given], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of rule and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: labels of the host, and segments of the path with their depth."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x, i: F.concat(F.lit("path"), i.cast("string"),
                                                                     F.lit(":"), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: ~x.endswith(":")))


def frequent_tokens(labelled: DataFrame, least: int) -> list[tuple[str, int]]:
    """(token, number of URLs) of the tokens in at least ``least`` URLs, the most frequent first.

    They are at most as many as a URL has tokens on average, divided by the support.
    """
    counts = labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    return sorted(((r.token, r.n) for r in counts.where(F.col("n") >= least).collect()),
                  key=lambda x: (-x[1], x[0]))


def implied_tokens(labelled: DataFrame, tokens: list[str]) -> list[set[int]]:
    """For each of ``tokens`` the positions of those that all URLs with it have, itself included.

    A URL is a bitmap over the tokens; a token implies the bits that its URLs share.
    """
    words = range(-(-len(tokens) // 62))
    place = {token: k for k, token in enumerate(tokens)}

    @F.arrow_udf("array<bigint>")
    def bitmap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            out = []
            for found in lists.to_pylist():
                bits = [0] * len(words)
                for k in {place[t] for t in found or () if t in place}:
                    bits[k // 62] |= 1 << k % 62
                out.append(bits)
            yield pa.array(out, pa.list_(pa.int64()))

    marked = labelled.select("tokens", bitmap("tokens").alias("bits")).select(F.explode("tokens").alias("t"), "bits")
    shared = marked.where(F.col("t").isin(tokens)).groupBy("t").agg(
        F.array(*[F.bit_and(F.col("bits")[w]) for w in words]).alias("bits"))
    bits_of = {r.t: r.bits for r in shared.collect()}
    return [{k for k in range(len(tokens)) if bits_of[t][k // 62] >> k % 62 & 1} for t in tokens]


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
         min_count: int = MIN_COUNT) -> Rules:
    """Pruned rules from a table with the columns tokens, verdict and rule.

    ``rule`` names what gave a URL its verdict.  A combination must owe its
    verdict to more than one of them, so that a rule for one site does not judge
    all others.

    Tokens of exactly the same URLs are mined as one item.  A combination says
    nothing new with a token that another of its tokens implies, as the folders of
    a deep path do.  Each URL therefore gives one basket for each of its items,
    with the other items that neither imply it nor are implied.  Items of long
    chains come last and find only the rest in their baskets, so the number of
    combinations no longer doubles with each folder.
    """
    labelled = stored(labelled.select("tokens", "verdict", "rule"), "labelled")
    least = max(min_count, math.ceil(min_support * labelled.count()))
    frequent = frequent_tokens(labelled, least)
    if not frequent:
        return Rules({}, [])
    names = [token for token, _ in frequent]
    implied = implied_tokens(labelled, names)
    item = [min(k for k in implied[i] if i in implied[k]) for i in range(len(names))]
    number = dict(zip(names, item))
    chain = {k: implied[k] | {i for i in number.values() if k in implied[i]} for k in set(item)}
    turn = {k: n for n, k in enumerate(sorted(chain, key=lambda k: (len(chain[k] & chain.keys()), k)))}

    @F.arrow_udf("array<array<string>>")
    def baskets(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for found, verdict, rule in zip(*(x.to_pylist() for x in batch)):
                have = sorted({number[t] for t in found or () if t in number})
                out.append([[f"{k}:={verdict}", f"{k}:@{rule}",
                             *(f"{k}:{i}" for i in have if turn[i] < turn[k] and i not in chain[k])] for k in have])
            yield pa.array(out, pa.list_(pa.list_(pa.string())))

    filled = stored(labelled.select(F.explode(baskets("tokens", "verdict", "rule")).alias("items")), "baskets")
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / filled.count())
    found = growth.fit(filled).freqItemsets.select(
        F.substring_index(F.col("items")[0], ":", 1).alias("of"), "freq",
        F.transform("items", lambda x: F.regexp_replace(x, "^[0-9]+:", "")).alias("items"))
    label = F.filter("items", lambda x: x.rlike("^[=@]"))
    sets = stored(found.where(F.size(label) < 2).select(
        F.array_sort(F.array_append(F.filter("items", lambda x: ~x.rlike("^[=@]")), F.col("of"))).alias("items"),
        F.get(label, F.lit(0)).alias("label"), "freq"), "itemsets")
    single = labelled.sparkSession.createDataFrame(
        [([str(k)], frequent[k][1]) for k in sorted(set(item))], "items array<string>, all bigint")
    total = sets.where("label is null").select("items", F.col("freq").alias("all")).union(single)
    one_rule = sets.where("label like '@%'").groupBy("items").agg(F.max("freq").alias("most"))
    sure = (sets.where("label like '=%'").join(total, "items").join(one_rule, "items", "left")
            .where((F.col("freq") >= min_confidence * F.col("all")) & (F.col("freq") > F.coalesce("most", F.lit(0))))
            .select("items", F.expr("substring(label, 2)").alias("verdict"), (F.col("freq") / F.col("all")).alias("c"),
                    "freq"))
    kept: dict[str, list[Mined]] = {}
    for row in sorted(sure.collect(), key=lambda r: (len(r["items"]), r["items"])):
        rule = Mined(frozenset(names[int(k)] for k in row["items"]), row.verdict, row.c, row.freq)
        if not any(s.items < rule.items and s.verdict == rule.verdict and s.confidence >= rule.confidence
                   for i in rule.items for s in kept.get(i, ())):
            kept.setdefault(min(rule.items), []).append(rule)
    return Rules({t: names[k] for t, k in number.items()}, [rule for rules in kept.values() for rule in rules])


def mined_verdict(tokens: Column, rules: Rules, default: str = ALLOW) -> Column:
    """The verdict of the most confident, then most frequent rule whose items all occur."""

    @F.arrow_udf("string")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranked = sorted(rules.mined, key=lambda r: (-r.confidence, -r.support, sorted(r.items)))
        index: dict[str, list[int]] = {}
        for k, rule in enumerate(ranked):
            index.setdefault(min(rule.items), []).append(k)
        for lists in batches:
            out = []
            for found in lists.to_pylist():
                have = {rules.item_of[t] for t in found or () if t in rules.item_of}
                fits = (k for t in have for k in index.get(t, ()) if ranked[k].items <= have)
                best = min(fits, default=None)
                out.append(default if best is None else ranked[best].verdict)
            yield pa.array(out, pa.string())

    return match(tokens)


def judged(pages: DataFrame, given: list[Given]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; other columns are ignored.

    URLs that a given rule covers are the labels from which rules are mined.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    ruled = urls.select("*", given_rule(given, F.col("host"), F.col("path")).alias("given"),
                        url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    rules = mine(ruled.where("given is not null").select("tokens", "given.verdict", "given.rule"))
    return ruled.select("page_id", "host", "path", "given.rule", F.coalesce(
        "given.verdict", mined_verdict(F.col("tokens"), rules)).alias("verdict"))
