"""Passages of test sets in training documents: finding and removing them.

Texts are compared word by word after lower-casing A-Z; everything but
letters, digits and characters beyond ASCII parts words.  Every ``n_words``
consecutive words of a test item form an n-gram, and an item with fewer words
is one n-gram as a whole.  The n-grams are broadcast as a hash table, every
word position of the documents is looked up in it, and hits are verified by a
digest of their words.  All of it runs as Spark expressions.

The hash table's size is bounded: more than ``BLOCK_GRAMS`` n-grams are looked
up in several blocks, one after the other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import screened, stored

# n-grams broadcast at once, each with a hash, a digest and its items: some 100 MB.
BLOCK_GRAMS = 1 << 19

BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _parted(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, f"[{BREAKS}]+"), ""), F.array().cast("array<string>"))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return _parted(lowered(text))


def n_words_of(text: Column) -> Column:
    """How many words ``words_of`` gives."""
    return F.size(_parted(text)).cast("bigint")


def _positions(df: DataFrame, n_words: int) -> DataFrame:
    """One row for each word of ``words``: its position ``at`` and it with its followers, w0, w1, ...

    Behind a text's last word the followers are null.
    """
    shifted = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(n_words)]
    rest = [c for c in df.columns if c != "words"]
    return (df.select(*rest, F.posexplode(F.arrays_zip(*shifted)).alias("at", "gram"))
            .select(*rest, "at", "gram.*"))


def _hash(length: int) -> Column:
    return F.xxhash64(F.lit(length), *[f"w{k}" for k in range(length)])


def _digest(n_words: int, length: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.slice(F.array(*[f"w{k}" for k in range(n_words)]), 1, length)), 256)


def test_grams(tests: DataFrame, n_words: int) -> DataFrame:
    """(item_id, length, hash, digest) of every n-gram of ``tests`` (item_id, text), each once."""
    items = tests.select("item_id", words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(n_words))
    grams = _positions(items.withColumn("length", length), n_words).where(
        (F.col("at") == 0) | F.col(f"w{n_words - 1}").isNotNull())
    hashes = F.coalesce(*[F.when(F.col("length") == k, _hash(k)) for k in range(n_words, 0, -1)])
    return grams.select("item_id", "length", hashes.alias("hash"),
                        _digest(n_words, F.col("length")).alias("digest")).distinct()


def leaks(docs: DataFrame, tests: DataFrame, n_words: int = 10) -> DataFrame:
    """(doc_id, text_hash, spans, n_hit, items) of every document with words of a test item.

    ``spans`` are the merged runs of hit words, as (start, end) word positions,
    end exclusive; ``n_hit`` counts their words; ``items`` are the sorted ids
    of the test items, as text.  ``text_hash`` is the text's xxhash64, which
    with doc_id finds the document again; repeated rows give one row.  Null
    texts have no words.  An item without words is never found, one without
    an id marks words but is not listed.  Other columns are ignored.
    """
    grams = stored(test_grams(tests, n_words), "grams")
    lengths = [r.length for r in grams.select("length").distinct().orderBy("length").collect()]
    blocks = -(-grams.count() // BLOCK_GRAMS)
    block = F.pmod(F.xxhash64("hash", "item_id"), F.lit(max(blocks, 1)))
    looked_up = _positions(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                       words_of(F.col("text")).alias("words")), n_words)
    if len(lengths) == 1:
        looked_up = looked_up.withColumn("hash", _hash(lengths[0]))
    elif lengths:
        looked_up = looked_up.withColumn("hash", F.explode(F.array(*map(_hash, lengths))))
    else:
        looked_up = looked_up.withColumn("hash", F.lit(0).cast("bigint"))
    hits = None
    for k in range(max(blocks, 1)):
        table = (grams.where(block == k).groupBy("hash", "digest", "length")
                 .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
        found = (looked_up.join(F.broadcast(table), "hash")
                 .where(F.col("digest") == _digest(n_words, F.col("length")))
                 .select("doc_id", "text_hash", F.col("at").alias("start"),
                         (F.col("at") + F.col("length")).alias("end"), "items"))
        hits = found if hits is None else hits.union(found)
    return _merged(hits)


def _merged(hits: DataFrame) -> DataFrame:
    """Join the hits of each document into runs, then into one row."""
    document = ["doc_id", "text_hash"]
    order = Window.partitionBy(*document).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    all_items = F.array_distinct(F.flatten(F.collect_set("items")))
    runs = (hits.withColumn("new", new)
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*document, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                           all_items.alias("items")))
    return runs.groupBy(*document).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(all_items).alias("items"))


def with_leaks(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every row of ``docs``, with what ``leaks`` found."""
    counted = docs.select(F.col("doc_id").alias("of"), F.xxhash64("text").alias("hash_of"),
                          n_words_of(F.col("text")).alias("n_words"))
    same = F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("hash_of") == F.col("text_hash"))
    return counted.join(found, same, "left").select(
        F.col("of").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_leaks(docs: DataFrame, found: DataFrame, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages that ``leaks`` found.

    A document loses the hit words and what stands between and behind them.
    One with more than ``max_share`` of its words hit goes as a whole.  The
    texts of all others stay where they are and are never shuffled.
    """
    wanted = found.select("spans", "n_hit", F.col("doc_id").alias("of"), F.col("text_hash").alias("hash_of"))
    doubtful, clean = screened(docs, F.xxhash64("doc_id", F.xxhash64("text")),
                               wanted.select(F.xxhash64("of", "hash_of")))
    rows = doubtful.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("hash_of"))
    marked = rows.join(wanted, same, "left").where(
        F.col("n_hit").isNull() | (F.col("n_hit") <= max_share * n_words_of(F.col("row.text"))))
    inside = lambda at: F.exists("spans", lambda s: (at >= s["start"]) & (at < s["end"]))
    parts = F.regexp_extract_all("row.text", F.lit(f"[^{BREAKS}]+[{BREAKS}]*"), F.lit(0))
    text = F.concat(F.regexp_extract("row.text", f"^[{BREAKS}]*", 0),
                    F.array_join(F.filter(parts, lambda part, at: ~inside(at)), ""))
    cut = F.when(F.col("n_hit").isNull(), F.col("row.text")).otherwise(text)
    return clean.union(marked.select(F.col("row").withField("text", cut).alias("row")).select("row.*"))
