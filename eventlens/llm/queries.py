"""Ready jobs: each applies one corpus operator to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (alignment, exact_dedup, language, leaks, mixing, passages, personal_data, pieces,
                           quality_rules, simhash, toxicity, url_rules)
from eventlens.llm.common import fold, read_corpus

# One fold of the documents is held out when models learn from labels.
FOLDS = 5
QUALITY_FOLDS = 3
MAX_REPEATS = 2.0
SHINGLE_WORDS, NEAR_BITS = 4, 4
LEAK_WORDS = 10
URL_RULES = [
    url_rules.Given("allow", "org", "/"),
    url_rules.Given("block", "example.org", "/es/"),
    url_rules.Given("block", "example.org", "/en/1"),
    url_rules.Given("allow", "com", "/fr/"),
    url_rules.Given("block", "com", "/de/"),
]


def piece_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The serialized SentencePiece model in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def byte_model(folder: str | None = None) -> str:
    """The byte-level BPE model in ``folder``, by default ``TOKENIZER_DIR``, as JSON."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a document when small sources repeat up to twice as often."""
    read = mixing.mixed(read_corpus(spark, data_dir, "documents"), max_repeats=MAX_REPEATS)
    return read.select("row.doc_id", "row.source", "tokens", "pass", "place")


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokens = pieces.with_tokens(read_corpus(spark, data_dir, "documents"), piece_model(spark))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    marked = exact_dedup.mark_duplicates(read_corpus(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", F.col("group_size").cast("bigint").alias("group_size"),
                         "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("first_id").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"), fold("doc_id", FOLDS) != 0)
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == 0, F.lit(False)).alias("held_out"),
                         model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the learned decision list's verdict on every document."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality_rules.judged(docs, quality_rules.fit(docs, read_corpus(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    rest = fold("doc_id", QUALITY_FOLDS)
    model = passages.fit(docs, read_corpus(spark, data_dir, "labels"), rest != 1)
    scored = docs.select("doc_id", F.coalesce(rest == 1, F.lit(False)).alias("held_out"),
                         model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    rest = fold("doc_id", FOLDS)
    found = docs.select("doc_id", F.coalesce(rest == 0, F.lit(False)).alias("held_out"),
                        language.fit(docs, rest != 0).predict_column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_rules.judged(read_corpus(spark, data_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(personal_data.span_list(with_found=False), 256).alias("base_sha256"),
        personal_data.span_list(with_found=True).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in the benchmark too, and the items they belong to."""
    docs = read_corpus(spark, data_dir, "documents")
    found = leaks.with_leaks(docs, leaks.leaks(docs, read_corpus(spark, data_dir, "benchmark"), LEAK_WORDS))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are."""
    found = alignment.align_column(F.col("text"), byte_model(), piece_model(spark))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", found.alias("t")).select(
        "doc_id", F.size("t.a").cast("bigint").alias("n_a"), F.size("t.b").cast("bigint").alias("n_b"),
        F.col("t.n_groups").cast("bigint").alias("n_groups"), "t.n_shared",
        F.when(F.col("t.groups") == "", "").otherwise(F.sha2("t.groups", 256)).alias("groups_sha256"), "t.links")
    return alignment.with_counts(docs)
