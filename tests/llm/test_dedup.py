"""Exact and near-duplicates against plain Python on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import exact_dedup, fusefilter, simhash
from eventlens.llm.components import components


@pytest.mark.parametrize("n", [0, 1, 2, 7, 300, 20_000])
def test_fuse_filter_passes_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 2**63, n).astype(np.uint64)
    made = fusefilter.build(np.concatenate([keys, keys]))
    assert fusefilter.passes(made, keys).all()
    assert fusefilter.passes(made, rng.integers(0, 2**63, 50_000).astype(np.uint64)).mean() < 0.006


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_one_row_of_equal_texts_stays(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[hashlib.sha256(_lower(r.text).encode()).digest()].append(r.doc_id)
    got = defaultdict(list)
    for r in exact_dedup.mark_duplicates(odd_docs).collect():
        got[bytes(r.digest)].append(r)
    assert got.keys() == groups.keys()
    for digest, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        assert [(r.keep_id, r.group_size) for r in got[digest]] == [(last, len(ids))] * len(ids)
        assert [r.doc_id for r in got[digest] if r.kept] == [last]
    left = exact_dedup.without_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)


def test_groups_grow_by_what_the_filters_pass(spark):
    docs = spark.createDataFrame([(1, "elm"), (2, "oak"), (3, "ELM"), (4, "fir"), (5, "elm")], "doc_id long, text string")
    keys = exact_dedup.stored(exact_dedup.digests(docs), "keys")
    snapshot = exact_dedup.take_snapshot(keys.where("doc_id < 3"))
    sizes = lambda s: sorted((r.n, r["last"].doc_id) for r in exact_dedup.merge(
        docs, keys.where("doc_id >= 3"), s).collect())
    assert sizes(snapshot) == [(1, 2), (1, 4), (3, 5)]
    assert sizes(snapshot._replace(filters=snapshot.filters.limit(0))) == [(1, 1), (1, 2), (1, 4), (2, 5)]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_brute_force(odd_docs):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in odd_docs.collect()]
    near = {a: {b for _, b in rows if (a ^ b).bit_count() <= 4} for _, a in rows}
    reach = dict(near)
    for _ in rows:
        reach = {a: set().union(*(reach[b] for b in reach[a])) for a in reach}
    want = [(i, a, min((j for j, b in rows if b in reach[a] and j is not None), default=None))
            for i, a in rows]
    got = [(r.doc_id, r.print % 2**64, r.first_id) for r in simhash.near_duplicates(odd_docs, 4, 4).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    left = simhash.without_near_duplicates(odd_docs, 4, 4)
    assert left.columns == odd_docs.columns
    assert left.count() == len({frozenset(r) for r in reach.values()})


def test_links_are_complete_across_tiles(spark, monkeypatch):
    # Fingerprints a few bits apart around two centres, in tiles of eight.
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = np.random.default_rng(2)
    prints = set()
    for centre in rng.integers(0, 2**63, 2).tolist():
        for _ in range(150):
            prints.add(centre ^ sum(1 << int(b) for b in rng.integers(0, 63, 3)))
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    linked = components(simhash.near_links(df, 4)).collect()
    got = defaultdict(set)
    for r in linked:
        got[r.component].add(r.node)
    want, left = [], set(prints)
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {b for b in left for a in new if (a ^ b).bit_count() <= 4}
            left -= new
        want.append(group)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want if len(g) > 1)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(edges).collect()
    assert len(found) == 301 and len({r.component for r in found}) == 1


def test_empty_tables_give_empty_results(no_docs):
    assert exact_dedup.mark_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs, 4, 4).count() == 0
    assert exact_dedup.without_duplicates(no_docs).count() == 0
    assert simhash.without_near_duplicates(no_docs, 4, 4).count() == 0
