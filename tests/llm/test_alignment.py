"""Token alignment against plain loops over bytes."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import alignment
from eventlens.llm.queries import byte_model, piece_model


@pytest.fixture(scope="module")
def models():
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(byte_model())
    library.encode_special_tokens = True
    return alignment.byte_level_tokens(byte_model()), library


def _expected(texts):
    """(a, b, groups, links by id pair, pairs within groups) of each text, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    table = alignment.byte_level_tokens(byte_model()).table
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text or "")
        own_a = [k for k, i in enumerate(a) for _ in table[i]]
        pieces = [two.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, pieces)]
        own_b = [k for k, p in enumerate(pieces) for _ in p]
        if not text or b"".join(pieces) != b" " + text.encode():
            yield [], [], "", Counter(), 0
            continue
        links = Counter((a[i], b[j]) for i, j in set(zip(own_a, own_b)))
        groups, start, shared = [], 0, 0
        for end in range(1, len(own_a) + 1):
            if end == len(own_a) or own_a[end] != own_a[end - 1] and own_b[end] != own_b[end - 1]:
                i, j = sorted(set(own_a[start:end])), sorted(set(own_b[start:end]))
                groups.append(",".join(str(a[k]) for k in i) + "|" + ",".join(str(b[k]) for k in j))
                shared += len(i) * len(j)
                start = end
        yield a, b, ";".join(groups), links, shared


@pytest.mark.parametrize("block, pairs", [(alignment.BLOCK_BYTES, alignment.FREQUENT_PAIRS), (50, 40)])
def test_alignment_equals_a_search_by_bytes(spark, odd_docs, no_docs, monkeypatch, block, pairs):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 300_000)
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", pairs)
    # Made-up texts: a special token's name, a character that stands for a space, odd characters.
    extra = ["<|endoftext|> and <s>", "a▁b", "naïve Straße 北京\n\n  x", "\x00� <0x41>",
             "a \xa0 \xa0 \xa0b \xa0\n c\n\n  d\t e \n", "  lead", "trail  "]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    texts = [r.text for r in docs.collect()]
    found = docs.select("doc_id", alignment.align_column(F.col("text"), byte_model(), piece_model(spark)).alias("t"))
    want = list(_expected(texts))
    for r, (a, b, groups, links, shared) in zip(found.collect(), want, strict=True):
        assert (r.t.a, r.t.b, r.t.groups, r.t.n_shared) == (a, b, groups, shared)
        assert r.t.n_groups == (groups.count(";") + 1 if groups else 0)
        assert {(x.a, x.b): x.times for x in r.t.links} == links
    counts = Counter(pair for w in want for pair in w[3])
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = alignment.with_counts(found.select("doc_id", "t.links")).collect()
    got = sorted((str(r.doc_id), r.n_links, r.n_best, r.count_sum) for r in rows)
    assert got == sorted((str(r.doc_id), sum(w[3].values()), sum(k for p, k in w[3].items() if counts[p] == most[p[0]]),
                          sum(k * counts[p] for p, k in w[3].items())) for r, w in zip(docs.collect(), want))
    assert alignment.with_counts(no_docs.select("doc_id", alignment.align_column(
        F.col("text"), byte_model(), piece_model(spark))["links"].alias("links"))).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\xa0'aeinrst.,19"), st.characters(exclude_categories=["Cs", "Cn"])),
               max_size=60))
def test_byte_level_ids_equal_the_library(models, text):
    own, library = models
    assert own.encode([text]) == [library.encode(" " + text, add_special_tokens=False).ids]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    dense = [rng.random(shape) < 0.3 for shape in ((9, 12), (12, 7))]
    rows = [alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in dense]
    want = (dense[0].astype(int) @ dense[1].astype(int)) > 0
    assert [x.tolist() for x in alignment.product(*rows)] == [x.tolist() for x in np.nonzero(want)]
