"""Alignment of two tokenizers' tokens over the same text.

Tokens cover bytes.  A tokenizer's incidence matrix has a row for each token
and a column for each byte; the product of one tokenizer's matrix with the
other's, transposed, holds the links: pairs of tokens that share bytes.  Where
both tokenizers end a token, the text is cut into groups; the product of the
two group incidences would link every pair of tokens in a group.  Its entries
are counted, not written out, as a group's list of tokens says the same.

The matrices are kept as compressed sparse rows, and products are formed row
by row.  Links never leave a group, so long texts are multiplied in blocks of
whole groups.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored

# Characters encoded at once, and bytes multiplied at once; longer texts and groups stay whole.
CHUNK_CHARS = 1 << 19
BLOCK_BYTES = 1 << 17
# Linked id pairs whose counts are broadcast; rarer ones are joined.
FREQUENT_PAIRS = 1 << 18


class Tokens(NamedTuple):
    """A tokenizer: ``encode`` turns texts into lists of ids, ``table`` has every id's bytes.

    The bytes of a text's tokens are expected to be a space and the text.
    """

    encode: Callable[[list[str]], list[list[int]]]
    table: list[bytes]


# How byte-level models cut a text before they merge bytes.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_level_tokens(model: str) -> Tokens:
    """Tokens of a byte-level BPE model, given as the JSON text of its file.

    Its entries write printable bytes as themselves and the others, in order,
    as the characters from U+0100 on.  Ids must follow the order of merging, so
    that they can serve as ranks.  Special tokens are never used.
    """
    import tiktoken

    found = json.loads(model)["model"]
    merges = [found["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in found["merges"]]
    if merges != sorted(merges):
        raise ValueError("the model's ids do not follow its merges")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    single = {found["vocab"][c] for c in byte_of}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in found["vocab"].items()
             if i in single or i >= merges[0] and i <= merges[-1]}
    encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        table[i] = entry
    return Tokens(lambda texts: [encoder.encode_ordinary(" " + t) for t in texts], table)


def piece_tokens(model: bytes) -> Tokens:
    """Tokens of a serialized SentencePiece model that puts a space in front of texts."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    table = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
             else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return Tokens(partial(pieces.encode, num_threads=1), table)


class Rows(NamedTuple):
    """A sparse matrix of ones: row r has the columns ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every entry of ``left`` times ``right``, in order.

    Row r is made of the rows of ``right`` that row r of ``left`` names; a
    column named several times is one entry.
    """
    first = right.starts[left.columns]
    sizes = right.starts[left.columns + 1] - first
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    if (sizes == 1).all():
        columns = right.columns[first]
    else:
        rows = np.repeat(rows, sizes)
        columns = right.columns[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(rows))]
    step = (np.diff(rows) << 32) + np.diff(columns)
    if (step < 0).any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        step = (np.diff(rows) << 32) + np.diff(columns)
    new = np.concatenate([[True] * min(len(rows), 1), step != 0]).astype(bool)
    return rows[new], columns[new]


def product_sizes(left: Rows, right: Rows) -> np.ndarray:
    """Entries in each row of the product, if no column is named twice."""
    total = np.concatenate([[0], np.cumsum(np.diff(right.starts)[left.columns])])
    return total[left.starts[1:]] - total[left.starts[:-1]]


def _parts(sizes: np.ndarray) -> Rows:
    """Row r has the next ``sizes[r]`` columns."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(starts, np.arange(starts[-1]))


def _transposed_parts(sizes: np.ndarray) -> Rows:
    """The transpose of ``_parts``: every row has one column."""
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


def overlaps(a: np.ndarray, b: np.ndarray, group_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that share bytes, for tokens of ``a`` and ``b`` bytes.

    ``group_bytes`` are the positions at which tokens of both end.
    """
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    found, done = [], 0
    while done < group_bytes[-1]:
        k = np.searchsorted(group_bytes, done + BLOCK_BYTES, "right") - 1
        end = group_bytes[k] if group_bytes[k] > done else group_bytes[k + 1]
        i, i2 = np.searchsorted(ends_a, [done, end], "right")
        j, j2 = np.searchsorted(ends_b, [done, end], "right")
        rows, columns = product(_parts(a[i:i2]), _transposed_parts(b[j:j2]))
        found.append((rows + i, columns + j))
        done = end
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Aligns texts; see ``aligned`` for what it gives."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t.table]) for t in (a, b))
        # Each id as text, followed by what stands behind it within and at the end of a group.
        self.written = [f"{i}{end}" for table, last in ((a.table, "|"), (b.table, ";"))
                        for i in range(len(table)) for end in (",", last)]

    def _encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none for a text that one of them does not give back."""
        a, b = self.a.encode(texts), self.b.encode(texts)
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(t.table.__getitem__, ids)) != whole
                               for t, ids in ((self.a, a[k]), (self.b, b[k]))):
                a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str]) -> pa.StructArray:
        lists = self._encoded(texts)
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in lists)
        starts_a, starts_b = (np.cumsum([0, *map(len, x)]) for x in lists)
        sizes_a, sizes_b = self.sizes_a[a], self.sizes_b[b]
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        if not len(a):
            group_bytes = row = column = np.zeros(0, int)
        else:
            shared = np.zeros(ends_a[-1] + 1, bool)
            shared[ends_a] = True
            group_bytes = ends_b[shared[ends_b]]
            row, column = overlaps(sizes_a, sizes_b, group_bytes)
        last_a = np.searchsorted(ends_a, group_bytes) + 1
        last_b = np.searchsorted(ends_b, group_bytes) + 1
        in_a, in_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        pairs = np.concatenate([[0], np.cumsum(product_sizes(_transposed_parts(in_a), _parts(in_b)))])
        groups = np.searchsorted(last_a, starts_a, "right")
        return pa.StructArray.from_arrays([
            self._lists(a, starts_a), self._lists(b, starts_b),
            pa.array(np.diff(groups), pa.int32()), pa.array(np.diff(pairs[starts_a]), pa.int64()),
            self._groups(a, b, last_a, last_b, in_a, in_b, groups),
            self._links(a[row], b[column], np.searchsorted(starts_a, row, "right") - 1, len(texts))],
            fields=list(ALIGNED))

    @staticmethod
    def _lists(ids: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))

    def _groups(self, a, b, last_a, last_b, in_a, in_b, groups) -> pa.Array:
        """The groups as text: ids of the one, a bar, ids of the other; a semicolon between groups."""
        codes = np.zeros(len(a) + len(b), np.int64)
        ends = np.zeros(len(a), int), np.zeros(len(b), int)
        ends[0][last_a - 1] = ends[1][last_b - 1] = 1
        codes[np.arange(len(a)) + np.repeat(last_b - in_b, in_a)] = 2 * a + ends[0]
        codes[np.arange(len(b)) + np.repeat(last_a, in_b)] = 2 * (len(self.a.table) + b) + ends[1]
        cuts = np.concatenate([[0], last_a + last_b])[groups].tolist()
        codes = codes.tolist()
        return pa.array(["".join(map(self.written.__getitem__, codes[i:j]))[:-1]
                         for i, j in zip(cuts, cuts[1:])], pa.string())

    def _links(self, a: np.ndarray, b: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
        """For each text its distinct pairs of linked ids, with the number of their links."""
        na, nb = len(self.a.table), len(self.b.table)
        keys, times = np.unique((text * na + a) * nb + b, return_counts=True)
        starts = np.searchsorted(keys, np.arange(n + 1) * na * nb)
        links = pa.StructArray.from_arrays(
            [pa.array(keys // nb % na, pa.int32()), pa.array(keys % nb, pa.int32()), pa.array(times, pa.int32())],
            fields=list(LINK))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)


LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
ALIGNED = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("n_groups", pa.int32()),
                     ("n_shared", pa.int64()), ("groups", pa.string()), ("links", pa.list_(LINK))])


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def align_column(text: Column, byte_model: str, piece_model: bytes) -> Column:
    """The alignment of each text's tokens, as a struct.

    ``a`` and ``b`` are the ids of the byte-level and of the SentencePiece
    model, ``groups`` their groups as text (``a1,a2|b1;a3|b2,b3``), ``n_groups``
    their number and ``n_shared`` the pairs of tokens within a group.
    ``links`` has every pair of ids whose tokens share bytes, with the number
    of such tokens.  Null and empty texts have no tokens, nor have texts that
    one of the models does not give back unchanged.
    """

    @F.arrow_udf("a array<int>, b array<int>, n_groups int, n_shared bigint, groups string, "
                 "links array<struct<a int, b int, times int>>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(byte_level_tokens(byte_model), piece_tokens(piece_model))
        for texts in batches:
            found = [aligner.align(chunk) for chunk in _chunks([x.as_py() or "" for x in texts])]
            yield pa.concat_arrays(found) if found else pa.array([], ALIGNED)

    return align(text)


def link_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best) of every linked pair of ids in ``links``, which has a row for each text and pair.

    ``n`` counts texts; ``best`` marks the pairs of the greatest count for their id ``a``.
    """
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("n")), "pairs")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")),
                  "counts")


def frequent(counts: DataFrame) -> Column:
    """A condition that at most ``FREQUENT_PAIRS`` of ``counts`` meet, the most frequent ones."""
    size = F.floor(F.log2("n")).cast("int")
    sizes = {r.size: r["count"] for r in counts.groupBy(size.alias("size")).count().collect()}
    least, total = 64, 0
    for k in sorted(sizes, reverse=True):
        total += sizes[k]
        if total > FREQUENT_PAIRS:
            break
        least = k
    return size >= least


def with_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with the columns n_links, n_best and count_sum, for its column ``links``.

    ``n_links`` counts the links, ``n_best`` those whose pair is the most
    frequent of its id ``a`` over all texts, and ``count_sum`` adds up their
    pairs' counts.  The frequent pairs' counts are broadcast; only links of
    rare pairs are shuffled.
    """
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = numbered.select("row", F.inline("links"))
    counts = link_counts(links)
    often = frequent(counts)
    usual = links.join(F.broadcast(counts.where(often)), ["a", "b"], "left")
    rare = (usual.where("n is null").select("row", "a", "b", "times")
            .join(counts.where(~often), ["a", "b"]).select("row", "times", "n", "best"))
    sums = (usual.where("n is not null").select("row", "times", "n", "best").union(rare).groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (numbered.drop("links").join(sums, "row", "left")
            .select(*[c for c in texts.columns if c != "links"], *map(zero, ("n_links", "n_best", "count_sum"))))
