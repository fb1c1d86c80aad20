"""Exact deduplication of a batch of documents against an immutable snapshot.

Texts are equal when they are identical after lower-casing A-Z.  A snapshot is
the SHA-256 digests of earlier documents with a static binary fuse filter for
every bucket of digests.  A new batch is first grouped by digest on its own;
the filters then screen its distinct digests, and only those that pass are
looked up in the snapshot's buckets and have their texts compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from eventlens.llm import fusefilter
from eventlens.llm.common import keep_one, screened, stored

# Digests to a filter, on average.
BUCKET_KEYS = 1024


class Snapshot(NamedTuple):
    """``groups``: (digest, n, last, bucket) of distinct texts; ``filters``: (bucket, filter)."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z in lower case; null counts as empty."""
    return pa.array([hashlib.sha256(x.as_buffer().to_pybytes().lower() if x.is_valid else b"")
                     .digest() for x in texts], pa.binary())


@F.arrow_udf(BinaryType())
def lowered(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text with A-Z in lower case."""
    return pa.array([x.as_buffer().to_pybytes().lower() if x.is_valid else b"" for x in texts],
                    pa.binary())


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, row) of every document, with a number that tells repeated rows apart."""
    return docs.select("doc_id", text_digest("text").alias("digest"),
                       F.monotonically_increasing_id().alias("row"))


def grouped(keys: DataFrame) -> DataFrame:
    """(digest, n, last) of equal texts; ``last`` is the row of the largest doc_id."""
    return keys.groupBy("digest").agg(F.count("*").alias("n"),
                                      F.max(F.struct("doc_id", "row")).alias("last"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _keys_of(digest: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest as a number."""
    return np.frombuffer(b"".join(x[:8] for x in digest.to_pylist()), np.uint64)


def take_snapshot(keys: DataFrame) -> Snapshot:
    """Store the distinct digests of ``keys`` and build a filter for every bucket."""
    groups = stored(grouped(keys), "snapshot")
    buckets = max(1, groups.count() // BUCKET_KEYS)
    bucketed = groups.withColumn("bucket", _bucket(buckets))

    def build(table: pa.Table) -> pa.Table:
        made = fusefilter.build(_keys_of(table["digest"]))
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([made], pa.binary())})

    filters = stored(bucketed.select("bucket", "digest").groupBy("bucket")
                     .applyInArrow(build, "bucket bigint, filter binary"), "filters")
    return Snapshot(bucketed, filters, buckets)


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``batch`` that pass the snapshot's filters."""

    def probe(new: pa.Table, filters: pa.Table) -> pa.Table:
        found = new.select(["digest"])
        if not new.num_rows or not filters.num_rows:
            return found.slice(0, 0)
        return found.filter(pa.array(fusefilter.passes(filters["filter"][0].as_py(),
                                                       _keys_of(new["digest"]))))

    new = batch.select("digest", _bucket(snapshot.buckets).alias("bucket"))
    return new.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(
        probe, "digest binary")


def confirm(docs: DataFrame, known: DataFrame) -> None:
    """Compare the texts behind every digest of ``known`` byte by byte.

    All copies take part; each task sends on the least and the greatest text
    of a digest, which differ only if two texts share a SHA-256 digest.  Such
    a pair has never been seen, and stops the job.
    """
    texts, _ = screened(docs.select(text_digest("text").alias("digest"), "text"),
                        F.xxhash64("digest"), known.select(F.xxhash64("digest")))
    clash = (texts.select("digest", lowered("text").alias("text")).groupBy("digest")
             .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
             .where("least <> greatest"))
    if not clash.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")


def merge(docs: DataFrame, batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(digest, n, last) of the texts in ``batch`` and the snapshot together.

    ``batch`` holds the new digests, ``docs`` the documents behind both.  Groups
    grow only by what the filters pass and the snapshot confirms.
    """
    new = stored(grouped(batch), "batch")
    older = snapshot.groups.select("digest", F.col("n").alias("old_n"), F.col("last").alias("old_last"))
    known = stored(screen(new, snapshot).join(older, "digest"), "known")
    confirm(docs, known)
    joined = new.join(known, "digest", "left").select(
        "digest", (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"),
        F.greatest("last", "old_last").alias("last"))
    return joined.union(snapshot.groups.join(known, "digest", "left_anti").select("digest", "n", "last"))


def equal_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The digests of ``docs`` and the groups with more than one document.

    Half of the documents, by a hash of their id, form the snapshot and the
    others the new batch.
    """
    keys = stored(digests(docs), "digests")
    older = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    snapshot = take_snapshot(keys.where(older))
    groups = merge(docs, keys.where(~older), snapshot)
    return keys, stored(groups.where("n > 1"), "equal")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row.

    The row with the largest doc_id stays, and one of them if that id is
    repeated.  Null ids come last; a group without any id keeps one row.
    Columns besides doc_id and text are ignored.
    """
    keys, groups = equal_texts(docs)
    return keys.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id"))
        .alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        (F.col("n").isNull() | (F.col("row") == F.col("last.row"))).alias("kept"), "digest")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with all their columns."""
    keys, groups = equal_texts(docs)
    return keep_one(docs, text_digest("text"), keys.select(F.col("digest").alias("key"), "doc_id"), groups.select(
        F.col("digest").alias("key"), F.col("digest").alias("member_of"),
        F.col("last.doc_id").alias("keep_id")))
