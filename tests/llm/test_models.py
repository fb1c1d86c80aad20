"""Learned operators: accuracy on held-out documents and odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import language, passages, quality_rules, queries, toxicity
from tests.conftest import data_root


@pytest.fixture(scope="session")
def large():
    return os.path.join(data_root(), "sf0.1")


def _shares(scored, labels, label):
    """Share of held-out documents predicted 1, by true label."""
    rows = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("p"))
    return {r[label]: r.p for r in rows.collect()}


def test_toxicity_on_held_out_documents(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    found = _shares(queries.toxicity_scores(spark, large), labels, "toxic")
    assert found[1] > 0.8 and found[0] < 0.01


@pytest.mark.parametrize("text", ["", " \n", "elm", "Elm, OAK_oak-2elms\x00\x1cmoss", "“Elm’s” ½²\x85pinecone élan…İstanbul ΟΔΟΣ",
                                  "中文，榆树。 榆树 elm، ٣٤x😀heathland"])
def test_toxicity_features_are_those_of_all_words(text):
    hashes = toxicity.WordHashes()
    words = re.findall(r"[^\W\d_]+", text.lower())
    number = lambda word: int.from_bytes(xxhash.xxh32_digest(word), "little")
    h = [number(w) for w in words]
    slots = [number(f) for w in words for f in (w, *[w[:n] + "-" if len(w) > n else w for n in (5, 7)])]
    slots += [a * 0x9E3779B1 % 2**32 ^ b for a, b in zip(h, h[1:])]
    slots += [a * 0x85EBCA77 % 2**32 ^ b * 5 % 2**32 for a, b in zip(h, h[2:])]
    assert toxicity.slots(text, hashes).tolist() == [s >> 12 for s in slots]
    assert set(hashes) == {w.encode() for w in words}


def test_toxicity_counts_each_weight_once(spark):
    # Made-up weights for two words; both forms of a word that has no beginning of its own share its slot.
    slot = {w: toxicity.slots(w, toxicity.WordHashes())[0] for w in ("elm", "oak")}
    index, weight = zip(*sorted((slot[w], x) for w, x in {"elm": 2.0, "oak": -0.5}.items()))
    model = toxicity.ToxicityModel(np.array(index, np.int32), np.array(weight, np.float32), -1.0)
    sums = {"elm elm": 1.0, "Oak, elm": 0.5, "oak": -1.5, "ash": -1.0, "": -1.0, None: -1.0}
    rows = spark.createDataFrame([(t, s) for t, s in sums.items()], "text string, sum double")
    for r in rows.select("sum", model.score_column(F.col("text")).alias("score")).collect():
        assert r.score == pytest.approx(1 / (1 + np.exp(-r["sum"])))


def test_quality_on_held_out_documents(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    found = _shares(queries.quality_scores(spark, large), labels, "quality")
    assert found[1] > 0.97 and found[0] < 0.05
    kept = (queries.quality_rules_verdicts(spark, large).where("not base_failed").join(labels, "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("p")))
    kept = {r.quality: r.p for r in kept.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_language_of_held_out_documents(spark, large):
    docs = spark.read.parquet(f"{large}/documents.parquet").select("doc_id", "lang")
    right = queries.document_languages(spark, large).where("held_out").join(docs, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_text_counts():
    # Made-up text: one repeated line, and a run of three words that occurs twice.
    text = "a b c d#\n\n a b c\nsame\nsame\n \nÉ!"
    got = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text.encode())))
    assert got == {"n_words": 10, "word_chars": 18, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 6,
                   "n_lines": 5, "n_distinct_words": 6, "n_capitals": 0, "n_marks": 1}


def test_passages_do_not_depend_on_other_texts():
    texts = ["elm", "elm", "", "oak elm", "elm oak ", "a", "b", None, "é", "oak " * 300 + "elm", "elm"]
    together = np.concatenate([x for x, _ in passages.encode_texts(pa.array(texts))])
    alone = np.concatenate([x for t in texts for x, _ in passages.encode_texts(pa.array([t], pa.string()))])
    assert np.array_equal(together, alone)


def test_odd_rows_get_a_score(spark, odd_docs, no_docs):
    n = odd_docs.count()
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 1), (8, 0, 1), (None, 1, 1), (10, None, None), (7, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    learn = F.lit(True)
    for docs, given in ((odd_docs, labels), (odd_docs, labels.limit(0)), (no_docs, labels)):
        rows = n if docs is odd_docs else 0
        text = F.col("text")
        for model in (toxicity.fit(docs, given, learn), passages.fit(docs, given, learn)):
            assert docs.select(model.score_column(text).alias("s")).where("s between 0 and 1").count() == rows
        assert quality_rules.judged(docs, quality_rules.fit(docs, given)).where("kept is not null").count() == rows
    found = odd_docs.select("doc_id", language.fit(odd_docs, learn).predict_column(F.col("text")).alias("f"))
    names = {r.doc_id: r.f.lang for r in found.collect()}
    assert names[1] == "en" and names[3] == names[4] == names[5] == "und"
    assert no_docs.select(language.fit(no_docs, learn).predict_column(F.col("text")).alias("f")).count() == 0


def test_training_takes_few_windows_of_a_long_text(spark):
    texts = [None, "", "ab é", "x" * 4096, "0123456789abcdef" * 4 * 5000 + "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    drawn = {r.n: bytes(r.d) for r in rows.select("n", language.drawn_windows(F.col("text")).alias("d")).collect()}
    assert [drawn[k] for k in range(4)] == [(t or "").encode() for t in texts[:4]]
    assert len(drawn[4]) in (4096, 4096 - 61) and drawn[4].startswith(b"0123456789abcdef" * 4 * 63)


def test_language_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    steps = rng.integers(0, 5, (6, 4)).astype(np.uint8)
    weight = rng.normal(size=(6, 4, language.HIDDEN))
    one = language.Direction(rng)
    for name in ("table", "gates", "new"):
        setattr(one, name, getattr(one, name) * 0.5)
    trace: list = []
    one.read(steps, trace)
    found = one.back(steps, trace, weight.astype(np.float32))
    for name, gradient in zip(("table", "gates", "new"), found):
        values = getattr(one, name)
        for at in [(0, 0), (1, 3), (4, 5), (2, values.shape[1] - 1)]:
            kept, loss = values[at], []
            for step in (0.01, -0.01):
                values[at] = kept + step
                loss.append(float((one.read(steps) * weight).sum()))
            values[at] = kept
            assert gradient[at] == pytest.approx((loss[0] - loss[1]) / 0.02, abs=0.02), (name, at)
