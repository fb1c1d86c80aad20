"""Near-duplicates by SimHash: fingerprints and exact tiled comparison.

A fingerprint bit is set when it is set in more than half of the text's
shingle hashes.  Two fingerprints within ``radius`` bits agree fully in at
least two of ``radius + 2`` bit blocks, so they are compared for each pair of
blocks: sorted by the pair's value and then by population count, they are
packed into tiles, and numpy compares whole tiles with exclusive-or and bit
counts.  Tiles of the same value are paired, unless their population counts lie
further apart than the radius.  Every link within the radius is found; a tile reports
a spanning tree of its links instead of all pairs, which keeps the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import keep_one, stored
from eventlens.llm.components import components

BITS = 64
TILE = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles, with A-Z in lower case.

    Words are parted by ASCII white space.  A text with fewer words is one
    shingle, a text without words has fingerprint 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - words_per_shingle + 1, 1)
    ends = ends[min(words_per_shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, HASHES_AT_ONCE):
        spans = zip(starts[at:min(at + HASHES_AT_ONCE, last)].tolist(),
                    ends[at:at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of each text as a bigint; null counts as empty."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"",
                                        words_per_shingle) for x in texts], pa.int64())

    return compute(text)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``radius`` bits of each other in two tiles."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    i, j = np.nonzero(near)
    if (left[i] == right[j]).all():
        return left[:0], left[:0]
    both, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    i, j = at[:len(left)][i], at[len(left):][j]
    i, j = i[i != j], j[i != j]
    root = np.arange(len(both))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(both)))
    return both[linked], both[root[linked]]


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
TILES = pa.schema([("block", pa.int32()), ("value", pa.int64()), ("low", pa.int32()),
                   ("high", pa.int32()), ("prints", pa.binary())])


def _as_links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*pairs) if pairs else ((), ())))
    return pa.record_batch([a.view(np.int64), b.view(np.int64)], schema=LINKS)


def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of rows sorted by block, value and population count.

    A tile holds at most ``TILE`` fingerprints of one block value.  A fingerprint
    that is alone with its value is left out, unless the value stands at an end of
    the partition, where the next partition may have more of it.
    """
    rest = None
    begun = True  # whether the first value at hand may have begun earlier
    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in range(4)]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        block, value, ones, prints = columns
        if not len(block):
            continue
        new = np.flatnonzero((np.diff(block) != 0) | (np.diff(value) != 0)) + 1
        starts, ends = np.concatenate([[0], new]), np.append(new, len(block))
        rest = None
        if len(block) - starts[-1] < TILE:  # the last value may go on in the next batch
            rest = [x[starts[-1]:] for x in columns]
            starts, ends = starts[:-1], ends[:-1]
        several = ends - starts > 1
        several[:1] |= begun
        begun = rest is None or (begun and not len(starts))
        if several.any():
            yield _tiles(block, value, ones, prints, starts[several], ends[several])
    if rest is not None:
        yield _tiles(*rest, np.array([0]), np.array([len(rest[0])]))


def _tiles(block, value, ones, prints, starts, ends) -> pa.RecordBatch:
    cuts = [(i, min(i + TILE, end)) for start, end in zip(starts.tolist(), ends.tolist())
            for i in range(start, end, TILE)]
    first = np.array([i for i, _ in cuts], int)
    last = np.array([j for _, j in cuts], int) - 1
    return pa.record_batch([
        pa.array(block[first], pa.int32()), pa.array(value[first], pa.int64()),
        pa.array(ones[first], pa.int32()), pa.array(ones[last], pa.int32()),
        pa.array([prints[i:j].tobytes() for i, j in cuts], pa.binary())], schema=TILES)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one bigint column ``print``, without repeats.
    """
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    width = [high - low for low, high in zip(edges, edges[1:])]
    bits = [F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << w) - 1)) for low, w in zip(edges, width)]
    cut = [F.struct(F.lit(k).alias("block"), F.shiftleft(bits[i], width[j]).bitwiseOR(bits[j]).alias("value"))
           for k, (i, j) in enumerate(combinations(range(blocks), 2))]
    keyed = prints.select(F.inline(F.array(*cut)), F.bit_count("print").alias("ones"), "print")
    tiles = stored(keyed.repartitionByRange("block", "value", "ones", "print")
                   .sortWithinPartitions("block", "value", "ones", "print")
                   .mapInArrow(pack_tiles, "block int, value bigint, low int, high int, prints binary")
                   .withColumn("tile", F.monotonically_increasing_id()), "tiles")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tile in batch.column("prints"):
                own = np.frombuffer(tile.as_buffer(), np.uint64)
                if len(own) > 1:
                    found.append(spanning_links(own, own, radius))
            yield _as_links(found)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _as_links([
                spanning_links(np.frombuffer(a.as_buffer(), np.uint64),
                               np.frombuffer(b.as_buffer(), np.uint64), radius)
                for a, b in zip(batch.column("prints"), batch.column("prints2"))])

    shared = (tiles.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
              .select("block", "value"))
    several = stored(tiles.join(shared, ["block", "value"]), "tiles")
    other = several.select("block", "value", *[F.col(c).alias(f"{c}2")
                                               for c in ("low", "high", "prints", "tile")])
    pairs = (several.join(other, ["block", "value"])
             .where(f"tile < tile2 and low <= high2 + {radius} and low2 <= high + {radius}")
             .select("prints", "prints2").repartition(F.xxhash64("prints", "prints2")))
    return (tiles.select("prints").mapInArrow(within, "a bigint, b bigint")
            .union(pairs.mapInArrow(between, "a bigint, b bigint")))


def group_near(prints: DataFrame, radius: int) -> DataFrame:
    """(print, component, first_id) of each distinct fingerprint.

    ``prints`` has the columns doc_id and print.  ``first_id`` is the smallest
    doc_id of the documents that links reach; null if they all lack an id.
    """
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "prints")
    linked = components(near_links(nodes.select("print"), radius))
    member = nodes.join(linked.withColumnRenamed("node", "print"), "print")
    firsts = stored(member.groupBy("component").agg(F.min("doc_id").alias("first_id")), "firsts")
    grouped = member.join(firsts, "component").select("print", "component", "first_id")
    alone = nodes.join(linked, F.col("print") == F.col("node"), "left_anti").select(
        "print", F.col("print").alias("component"), F.col("doc_id").alias("first_id"))
    return grouped.union(alone)


def near_duplicates(docs: DataFrame, words_per_shingle: int, radius: int) -> DataFrame:
    """(doc_id, print, first_id) of every document.

    Null texts count as empty; texts without words share fingerprint 0 and are
    grouped like any other.  Columns besides doc_id and text are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), words_per_shingle)
                                .alias("print")), "prints")
    groups = stored(group_near(prints, radius), "groups")
    return prints.join(groups.select("print", "first_id"), "print").select(
        "doc_id", "print", "first_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int, radius: int) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, for each group.

    Fingerprints are computed once; rows are then found by id and text hash.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    prints = stored(docs.select("doc_id", key.alias("key"), fingerprint_column(
        F.col("text"), words_per_shingle).alias("print")), "prints")
    groups = stored(group_near(prints.select("doc_id", "print"), radius), "groups")
    sizes = prints.groupBy("print").agg(F.count("*").alias("n")).join(groups, "print")
    several = stored(sizes.groupBy("component").agg(F.sum("n").alias("n")).where("n > 1"), "several")
    grouped = groups.join(several, "component", "left_semi")
    return keep_one(docs, key, prints.select("key", "doc_id"), stored(prints.join(grouped, "print").select(
        "key", F.col("component").alias("member_of"), F.col("first_id").alias("keep_id")).distinct(),
        "members"))
