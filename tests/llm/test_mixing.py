"""Source mixing against a plain computation of weights, passes and cuts."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm import mixing


@pytest.mark.parametrize("max_repeats", [1.4, 2.5, 7.3])
def test_every_source_is_read_as_often_as_its_weight_says(spark, max_repeats):
    rng = random.Random(4)
    docs = [(i, source, " ".join(["word"] * rng.randint(0, 40)))
            for i, source in enumerate(["web"] * 90 + ["books"] * 25 + [None] * 12 + ["code"] * 5)]
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    got = defaultdict(set)
    for r in mixing.mixed(df, seed=1, max_repeats=max_repeats).select("row.doc_id", "pass").collect():
        assert r["pass"] not in got[r.doc_id]
        got[r.doc_id].add(r["pass"])

    # The last, partial pass reads in the order of these places.
    places = {r.doc_id: r.place for r in df.select(F.struct("*").alias("row")).select(
        "row.doc_id", mixing.place(1, F.lit(0)).alias("place")).collect()}
    n_words = {i: len(text.split()) for i, _, text in docs}
    tokens = defaultdict(int)
    for i, source, _ in docs:
        tokens[source] += n_words[i]
    largest, smallest = max(tokens.values()), min(tokens.values())
    # Reading the smallest source max_repeats times for each pass over the largest fixes the exponent.
    exponent = 1 - math.log(max_repeats) / math.log(largest / smallest)
    want = {}
    for source, total in tokens.items():
        repeats = (largest / total) ** (1 - exponent)
        passes = math.floor(repeats + 1e-6)
        left = max(0.0, repeats - passes) * total
        cut = False
        for i in sorted((i for i, of, _ in docs if of == source), key=places.get):
            left -= n_words[i]
            cut = cut or left < 0
            want[i] = set(range(1, passes + (not cut) + 1))
    # A text without words right at the cut belongs to neither side.
    assert {i: p for i, p in got.items() if n_words[i]} == {i: p for i, p in want.items() if n_words[i]}
