"""The corpus pipeline: from collected documents to texts ready for training.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
A stage's result is written as Parquet and read again for the next one.
Every stage keeps all columns of its documents and turns an empty table into
an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import exact_dedup, mixing, pieces, queries, simhash, toxicity
from eventlens.llm.common import fold, read_corpus, stored, use_small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null texts count as empty."""
    labels = read_corpus(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels, fold("doc_id", queries.FOLDS) != 0)
    scored = docs.select(F.struct("*").alias("row"), model.score_column(F.col("text")).alias("score"))
    return scored.where("score < 0.5").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text, that of the largest doc_id.

    Null texts equal empty ones.  Repeated rows and null ids keep one row.
    """
    use_small_batches(spark)
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near-duplicates, that of the smallest doc_id.

    Texts without words are one group; repeated rows and null ids keep one row.
    """
    use_small_batches(spark)
    return simhash.without_near_duplicates(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, with its order of reading.

    Sorted by ``pass`` and ``place`` every source comes in the order that mixing
    worked out; columns of these names are replaced.  Null sources are one source.
    """
    mixed = mixing.mixed(docs.drop("pass", "place"), max_repeats=queries.MAX_REPEATS)
    return mixed.select("row.*", "pass", "place")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, pass, place, ids, decoded) of every reading; null texts have no ids."""
    use_small_batches(spark)
    return pieces.with_tokens(docs, queries.piece_model(spark), keep=("doc_id", "pass", "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
