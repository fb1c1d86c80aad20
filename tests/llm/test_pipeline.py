"""The stages of the corpus pipeline, one by one and together."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """A folder with a table of labels, made up for the test: documents with "nettle" are toxic."""
    folder = tmp_path_factory.mktemp("labelled")
    spark.createDataFrame([(i, i % 2) for i in range(1000, 1400)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


def _toxic_docs(spark, docs):
    rows = [(i, prose(i).replace("nettle", "elm") + " vile hateful rubbish" * 5 * (i % 2), "en", "s2", "x", 1)
            for i in range(1000, 1400)]
    return docs.union(spark.createDataFrame(rows, docs.schema))


def test_toxic_documents_go_and_others_stay(spark, odd_docs, labelled):
    docs = _toxic_docs(spark, odd_docs)
    left = corpus_pipeline.drop_toxic(spark, docs, labelled)
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert left.columns == docs.columns
    assert sorted(i for i in ids if i and i >= 1000) == list(range(1000, 1400, 2))
    assert len([i for i in ids if i is None or i < 1000]) == odd_docs.count()


def test_mixing_keeps_its_order_of_reading(spark, odd_docs):
    mixed = corpus_pipeline.mix_sources(spark, odd_docs, "")
    assert mixed.columns == [*odd_docs.columns, "pass", "place"]
    assert corpus_pipeline.mix_sources(spark, mixed, "").columns == mixed.columns
    assert mixed.where("pass = 1").count() == odd_docs.count()


def test_stages_pass_odd_and_empty_tables_on(spark, odd_docs, no_docs, labelled):
    for docs, rows in ((odd_docs, 8), (no_docs, 0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, labelled)
        assert docs.columns == ["doc_id", "pass", "place", "ids", "decoded"]
        assert docs.select("doc_id").distinct().count() == rows
