"""Tokens, personal data, source mixing and URL rules on small tables."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import mixing, personal_data, pieces, url_rules
from eventlens.llm.queries import URL_RULES, piece_model
from tests.llm.conftest import prose


@pytest.fixture(scope="session")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n▁aeinrst.,"), st.characters(exclude_categories=["Cs"])),
               max_size=60))
def test_tokens_equal_the_library(codec, text):
    own, library = codec
    ids = library.encode(text)
    assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 31_999), max_size=12))
def test_joined_pieces_are_merged_as_by_the_library(codec, ids):
    own, library = codec
    text = "".join(library.id_to_piece(i) for i in ids if i < library.get_piece_size()).replace("▁", " ")
    assert own.encode(text) == library.encode(text)


def test_a_word_is_encoded_once_whatever_follows_it(codec):
    own, library = codec
    own.word_ids.clear()
    text = "elm elm, elm. elm\nelm!"
    assert own.encode(text) == library.encode(text)
    assert set(own.word_ids) == {" elm", "elm", ",", ".", "!", "\n"}


def test_every_document_is_encoded_and_decoded(spark, codec, odd_docs, no_docs):
    rows = pieces.with_tokens(odd_docs, piece_model(spark)).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert [r.ids for r in rows] == [codec[1].encode(t) for t in texts]
    assert [r.decoded for r in rows] == texts
    assert pieces.with_tokens(no_docs, piece_model(spark)).count() == 0


def test_spans_follow_the_forms(spark, odd_docs):
    # Made-up personal data, valid and not, also at the edges of other matches.
    text = ("a.b@c.de_f@g.hi 1.2.3.4.5.6.7.8 1.2.3.256 01.02.03.0255 é😀 +1 (023) 555-1234 "
            "4516744854574821 4516-7448-5457-4821 4516744854574822 +12 34")
    spans = {}
    for kind, form in {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                       "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+",
                       "phone": r"\+[0-9][ ().0-9-]+[0-9]"}.items():
        spans[kind] = [m.span() for m in re.finditer(form, text)]
    del spans["ip"][2]  # 256
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
                         for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda span: re.sub("[^0-9]", "", text[slice(*span)])
    spans["card"] = [s for s in spans["card"] if 13 <= len(digits(s)) <= 19 and luhn(digits(s))]
    spans["phone"] = [s for s in spans["phone"] if 9 <= len(digits(s)) <= 15]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "doc_id long, text string"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert {k: [(m.start, m.end) for m in found[99][k]] for k in personal_data.KINDS} == spans
    assert all(not found[i][k] for i in (3, 4, 5, 6) for k in personal_data.KINDS)


def test_forms_match_at_the_same_places_as_plain_patterns(spark):
    # Made-up texts of few characters, so that matches start, end and touch in many ways.
    rng = random.Random(3)
    texts = ["".join(rng.choices("01.a@+- _", (9, 9, 9, 4, 3, 2, 2, 1, 1), k=40)) for _ in range(600)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.mentions(docs).collect()
    assert len(found) == len(texts)
    count = lambda m: len(re.sub("[^0-9]", "", m.group()))
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(part) < 256 for part in m.group().split("."))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15)}
    for kind, (form, valid) in plain.items():
        spans = {i: [m.span() for m in re.finditer(form, text or "") if valid(m)] for i, text in enumerate(texts)}
        assert any(spans.values()) and {r.doc_id: [(m.start, m.end) for m in r[kind]] for r in found} == spans


def test_only_texts_with_the_sign_are_searched(spark):
    # Made-up addresses.
    docs = spark.createDataFrame([("a@b.org",), ("c@d.org",), (None,)], "text string")
    found = docs.select(personal_data.occurrences(
        F.col("text"), personal_data.FORMS["email"], F.col("text").startswith("a")).alias("m")).collect()
    assert [[m.text for m in r.m] for r in found] == [["a@b.org"], [], []]


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up numbers; "hotline" is always followed by one, "the" seldom.
    rows = [(i, f"{prose(i, 20)} the pine hotline +49 30 {1000000 + i} the") for i in range(12)]
    rows += [(50, "hotline 555-0199x"), (51, "the 555-0199y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(docs).collect()}
    assert [(m.kind, m.start, m.end) for m in found[50]] == [("phone", 8, 17)]
    assert not found[51]


def test_contexts_reveal_whole_identifiers(spark):
    # Made-up numbers and addresses, each kind behind a word of its own.
    rows = [(i, f"{prose(i, 20)} hotline +49 30 {1000000 + i} the Email: p{i}@corp.org the") for i in range(40)]
    texts = {"hotline (023) 555-1234": ["(023) 555-1234"], "hotline 023 - 555 1234. 12 elms": ["023 - 555 1234."],
             "hotline (023) 5th elm": ["(023)"], "hotline 5678 1.2.3.4": ["5678"], "hotline 1.2.3.4 5678": [],
             "hotline 023\n555": ["023"], "é😀 email: \n jane.doe(at)corp the elm": ["jane.doe(at)corp"],
             "oak " * 300 + "email: joe(at)corp email: ann(at)corp": ["joe(at)corp", "ann(at)corp"],
             "elm " * 127 + "email: joe(at)corp": ["joe(at)corp"], "the joe(at)corp hotline elm email:": [],
             "email: joe@corp.org": []}
    rows += [(100 + i, text) for i, text in enumerate(texts)] + [(None, "email: joe(at)corp")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, sorted((m.start, m.end) for m in r.found))
             for r in personal_data.find_personal_data(docs).collect()]
    assert len(found) == len(rows) and [f for i, f in found if i is None] == [[(7, 18)]] * 2
    got = {text: [text[a:b] for a, b in dict(found)[100 + i]] for i, text in enumerate(texts)}
    assert got == texts


def test_contexts_may_be_long_and_far_away(spark):
    # Made-up numbers behind a long word, and behind many blanks.
    word = "hot" * 20 + "line"
    rows = [(i, f"{prose(i, 20)} {word} +49 30 {1000000 + i} fax{' ' * 60}+49 40 {1000000 + i}") for i in range(12)]
    rows += [(50, f"{word} 555-0199"), (51, f"fax{' ' * 60}555-0199"), (52, f"{word[30:]} 555-0199")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(m.start, m.end) for m in r.found] for r in personal_data.find_personal_data(docs).collect()}
    assert (found[50], found[51], found[52]) == ([(65, 73)], [(63, 71)], [])


def test_sources_repeat_up_to_the_limit(spark, odd_docs, no_docs):
    sizes = {"big": 400, "mid": 100, "tiny": 25, None: 50}
    rows = [(k * 1000 + i, prose(k * 1000 + i, 40), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = {r.source: r for r in mixing.mixed(docs, max_repeats=3.0).groupBy("row.source").agg(
        F.sum("tokens").alias("tokens"), F.countDistinct("row.doc_id").alias("ids")).collect()}
    repeats = {s: read[s].tokens / (40 * n) for s, n in sizes.items()}
    assert {s: read[s].ids for s in sizes} == sizes
    assert repeats["big"] == 1 and 2.9 < repeats["tiny"] <= 3.0001
    assert 1 < repeats["mid"] < repeats[None] < repeats["tiny"]
    # A budget of half the tokens, at the found shares, takes half of each source.
    half = mixing.mixed(docs, max_repeats=1.0, budget_tokens=20 * sum(sizes.values()))
    for r in half.groupBy("row.source").agg(F.sum("tokens").alias("tokens")).collect():
        assert 0 <= 20 * sizes[r.source] - r.tokens <= 40
    assert mixing.mixed(no_docs, max_repeats=2.0).count() == 0
    assert mixing.mixed(odd_docs, max_repeats=2.0).select("row.doc_id").distinct().count() == \
        odd_docs.select("doc_id").distinct().count()


def test_exponent_meets_the_target_entropy(spark):
    import math

    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    a = mixing.find_exponent(shares, 1.0, None)
    powers = [s**a for s in (0.7, 0.2, 0.1)]
    weights = [p / sum(powers) for p in powers]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.0, abs=1e-6)


def test_given_rules_come_before_mined_ones(spark):
    urls = {"http://A.Org/x": ("a.org", "/x", "org/", "allow"),
            "https://www.example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
            "http://a.org": ("a.org", "", None, "allow"), "no scheme": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://shop.net/casino/1": ("shop.net", "/casino/1", None, "allow")}
    rows = list(enumerate(urls)) + [(100 + i, f"http://s{i}.com/de/{i}") for i in range(20)]
    rows += [(200 + i, f"http://t{i}.com/fr/casino{i}") for i in range(20)]
    given = [*URL_RULES, url_rules.Given("block", "bad.net", "/casino/")]
    rows += [(300 + i, f"http://u{i}.bad.net/casino/{i}") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in url_rules.judged(pages, given).collect()}
    for i, want in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want
    assert url_rules.judged(pages.limit(0), given).count() == 0


def test_verdicts_of_two_given_rules_are_mined(spark):
    given = [url_rules.Given("allow", "org", "/"), url_rules.Given("block", "bad.net", "/casino/"),
             url_rules.Given("block", "worse.com", "/casino/")]
    hosts = ["bad.net", "worse.com", "good.org"]
    rows = [(i, f"http://u{i}.{hosts[i % 3]}/{'news' if i % 3 == 2 else 'casino'}/{i}") for i in range(60)]
    rows += [(100, "http://shop.eu/casino/x"), (101, "http://shop.eu/news/x")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judged(pages, given).collect()}
    assert got[0] == ("bad.net/casino/", "block") and got[2] == ("org/", "allow")
    assert got[100] == (None, "block") and got[101] == (None, "allow")
