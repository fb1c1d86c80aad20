"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_work_dir
from eventlens.sinks.files import save_durably
from eventlens.sources.tables import read_table

# Texts sent to Python at once.  Spark's 10,000 would hold a task's whole input in memory.
TEXTS_PER_BATCH = 500

# 64-bit words in the bitmap that ``screened`` broadcasts: at most a few MB.
SCREEN_WORDS = 1 << 17


def use_small_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python functions in batches of bounded memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, to be read in small batches."""
    use_small_batches(spark)
    return read_table(spark, data_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The copy cuts the lineage, survives lost executors, and gives Spark true
    sizes from which to choose its joins.
    """
    return save_durably(df, new_work_dir(df.sparkSession, name))


def fold(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int,
                    features: Column) -> DataFrame:
    """(label, features) of at most ``rows`` labelled documents.

    The labels that ``learn`` admits are ordered by a hash of their id and
    cut at ``rows``, so the joined side is small enough to broadcast and no
    text is shuffled.  An id with several labels takes the largest, an id
    with several texts the one of least hash.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn)
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "label", F.xxhash64("text").alias("pick"),
                     features.alias("features")))
    return (found.groupBy("doc_id").agg(F.min_by(F.struct("label", "features"), "pick").alias("r"))
            .orderBy("doc_id").select("r.label", "r.features"))


def screened(df: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``wanted`` and the rest.

    ``wanted`` has one bigint column, a hash like ``key``.  Its values set
    bits in a bitmap of fixed size, which is broadcast; more values only let
    more rows pass, and from some ten million values on nearly all do.  Joining the first part alone keeps the rows of the rest,
    with their texts, out of the shuffle.
    """
    hashed = wanted.select(F.col(wanted.columns[0]).alias("k"))
    word = lambda k: F.shiftrightunsigned(k, 6).bitwiseAND(F.lit(SCREEN_WORDS - 1))
    bits = (hashed.groupBy(word(F.col("k")).alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(k & 63 as int))")).alias("_bits")))
    row = df.select(F.struct("*").alias("_row"), key.alias("_key"))
    marked = row.join(F.broadcast(bits), word(F.col("_key")) == F.col("_word"), "left")
    hit = F.coalesce(F.expr("shiftrightunsigned(_bits, cast(_key & 63 as int)) & 1"),
                     F.lit(0)) == 1
    return marked.where(hit).select("_row.*"), marked.where(~hit).select("_row.*")


def keep_one(docs: DataFrame, key: Column, keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of documents.

    ``keys`` has the columns key and doc_id of every row.  ``groups`` has the
    columns key, member_of and keep_id for every key whose documents have
    equals elsewhere; rows of other keys all stay.  Of a group the row with
    ``keep_id`` stays, and one of them if the id is repeated.  All columns of
    ``docs`` are returned as they are.

    Only rows that may be a group's last one are joined, so the copies of a
    text that occurs very often never leave their tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    by_key = groups.select(F.xxhash64("key"))
    doubtful, single = screened(rows, F.xxhash64("key"), by_key)
    taken_for_grouped = screened(keys, F.xxhash64("key"), by_key)[0].join(groups, "key", "left_anti")
    may_stay = (groups.select(F.xxhash64("key", "keep_id"))
                .union(taken_for_grouped.select(F.xxhash64("key", "doc_id"))))
    doubtful, _ = screened(doubtful, F.xxhash64("key", "row.doc_id"), may_stay)
    found = doubtful.join(groups, "key", "left").withColumn("grouped", F.col("keep_id").isNotNull()
                                                            | F.col("member_of").isNotNull())
    chosen = (found.where("grouped and row.doc_id <=> keep_id").select("row", "member_of")
              .dropDuplicates(["member_of"]))
    return (single.select("row.*").union(found.where("not grouped").select("row.*"))
            .union(chosen.select("row.*")))
