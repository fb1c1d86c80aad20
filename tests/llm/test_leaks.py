"""Benchmark passages in documents against a plain search in Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm import leaks
from tests.llm.conftest import prose


def _words(text):
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _search(docs, tests, n):
    """(doc_id, number of words, positions of hit words, items) of every document."""
    grams = [(i, tuple(w[k:k + n])) for i, text in tests for w in [_words(text)] if w
             for k in range(max(len(w) - n + 1, 1))]
    out = []
    for doc_id, text in docs:
        words, hit, items = _words(text), set(), set()
        for item, gram in grams:
            for k in range(len(words) - len(gram) + 1):
                if tuple(words[k:k + len(gram)]) == gram:
                    hit.update(range(k, k + len(gram)))
                    items.add(str(item))
        out.append((doc_id, len(words), len(hit), sorted(items)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tests_table(spark, odd_docs):
    # Made-up test items: passages of the documents, short ones, odd ones and one that two items share.
    text = prose(8)
    rows = [(1, " ".join(text.split()[5:30]).upper()), (2, " ".join(text.split()[20:32]) + " unheard of"),
            (3, "ONE, two!"), (4, "É"), (5, None), (6, ""), (7, " ,. "), (3, "elm elm elm never"), (None, "中文"),
            (10, "é"), (11, " ".join(text.split()[5:16])), (12, " ".join(prose(1).split()[-10:]))]
    return spark.createDataFrame(rows, "item_id long, text string").withColumn("words", F.lit("clash"))


@pytest.mark.parametrize("block", [leaks.BLOCK_GRAMS, 3])
def test_leaks_equal_a_plain_search(spark, odd_docs, tests_table, monkeypatch, block):
    monkeypatch.setattr(leaks, "BLOCK_GRAMS", block)
    items = [(r.item_id, r.text) for r in tests_table.collect()]
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    want = [(i, n, hit, [x for x in found if x != "None"]) for i, n, hit, found in _search(docs, items, 10)]
    got = leaks.with_leaks(odd_docs, leaks.leaks(odd_docs, tests_table, 10)).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == want
    assert sum(hit > 0 for _, _, hit, _ in want) > 6


def test_passages_or_whole_documents_are_removed(spark, odd_docs, tests_table):
    # Made-up texts around a passage of ten words.
    passage = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j0"
    docs = spark.createDataFrame([(1, f"(Keep {'this ' * 9}- {passage.upper()}!  And this."), (2, passage), (3, None),
                                  (4, f"x {passage}"), (5, "other")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = leaks.without_leaks(docs, leaks.leaks(docs, tests))
    assert sorted(map(tuple, left.collect())) == [(1, f"(Keep {'this ' * 9}- And this."), (3, None), (5, "other")]
    all_kept = leaks.without_leaks(odd_docs, leaks.leaks(odd_docs, tests_table), max_share=1.0)
    assert all_kept.columns == odd_docs.columns and all_kept.count() == odd_docs.count()


def test_empty_tables(odd_docs, no_docs, tests_table):
    assert leaks.leaks(no_docs, tests_table).count() == 0
    found = leaks.leaks(odd_docs, tests_table.limit(0))
    assert found.count() == 0 and leaks.with_leaks(odd_docs, found).count() == odd_docs.count()
