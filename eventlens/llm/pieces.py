"""Exact SentencePiece encoding and decoding of merge-type (BPE) models.

A token sequence is the merge result of its text exactly when every adjacent
pair of tokens is the merge result of the pair's own text.  The encoder
therefore walks the text once: an Aho-Corasick automaton finds the longest piece
where a token begins, shorter ones are tried after it, a pair is accepted when
merging its text would give the same two tokens, and positions from which no
continuation worked are remembered so they are never tried twice.  Whether a pair
is accepted follows from the merges that made its two tokens.  Time grows with the
text's length, also for texts without any space.

Texts are cut where no piece spans the cut: at the start of words and, if the
model allows it, between letters and other characters.  The ids of short parts are
remembered within a task, so a word is encoded once whatever punctuation follows.
Characters outside the vocabulary become their UTF-8 byte pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words and token pairs remembered per task; longer words are not remembered.
CACHE_ENTRIES = 100_000
CACHE_CHARS = 48


class Remembered(dict):
    """A dictionary that computes missing values and starts anew when full."""

    def __init__(self, compute, size: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= CACHE_CHARS:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a BPE model.

    ``model`` is the serialized model.  The model must not rewrite its input
    (identity normalization, no removal of spaces), which is checked on a
    sample text.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " ａ  b "
        if sp.decode(sp.encode(probe)) != probe:
            raise ValueError("the model normalizes its input, which this encoder does not")
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.texts: list[bytes] = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.texts.append(b" \xe2\x81\x87 " if sp.is_unknown(i) else b"")
            else:
                text = piece.replace(SPACE, " ")
                self.ids[text], self.rank[text] = i, sp.get_score(i)
                self.texts.append(text.encode())
        self.characters = {text for text in self.ids if len(text) == 1}
        # The longest piece that each beginning of a piece starts with, and the next shorter one of each piece.
        self.longest: dict[str, str] = {"": ""}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for text in self.ids:
            self.automaton.add_word(text)
            for n in range(1, len(text) + 1):
                if (start := text[:n]) not in self.longest:
                    self.longest[start] = start if start in self.ids else self.longest[start[:-1]]
        self.automaton.make_automaton()
        self.shorter = {text: self.longest[text[:-1]] for text in self.ids}
        self.most = max(map(len, self.ids))
        if any(" " in text.lstrip(" ") for text in self.ids):
            raise ValueError("the model has pieces that span words")
        letters = re.escape("".join(sorted(filter(str.isalpha, self.characters)))) or "a"
        # The finest of these cuts that no piece spans.
        cuts = (f" *[{letters}]+| *[^{letters} \n]+| +|\n", " +[^ \n]*|[^ \n]+|\n", " +[^ ]*|[^ ]+")
        self.words = next(words for words in (re.compile(cut).findall for cut in cuts)
                          if all(len(words(text)) == 1 for text in self.ids))
        # When each piece is made: characters are there from the start, then the best scores come first.
        self.made = {text: float("inf") if len(text) == 1 else rank for text, rank in self.rank.items()}
        self.halves: dict[str, list[str]] = {}
        self.following = Remembered(self._following)
        self.word_ids = Remembered(lambda word: array("i", self._encode_word(word)).tobytes())

    def _halves(self, piece: str) -> list[str]:
        """The two pieces whose merge gives ``piece``; more if merging never gives it.

        Merging takes the best score first, then the leftmost pair.
        """
        if piece in self.halves:
            return self.halves[piece]
        parts, rank, none = list(piece), self.rank.get, float("-inf")
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while len(parts) > 2 and (best := max(ranks)) > none:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
        if len(parts) == 2 and min(self.made[x] for x in parts) < self.made[piece]:
            raise ValueError("the model has a piece with a better score than its parts")
        self.halves[piece] = parts
        return parts

    def _following(self, pair: tuple[str, str]) -> str:
        """The longest piece that may follow the first one, of the second and the shorter ones it starts with.

        It may if merging the joined text gives the same two pieces again.
        """
        last, piece = pair
        while piece and (len(self._halves(piece)) > 2 or self._crossed(last, piece)):
            piece = self.shorter[piece]
        return piece

    def _crossed(self, left: str, right: str) -> bool:
        """Whether merging would join characters of both pieces.

        The merges beside the border are undone, the last one first.  What then
        meets at the border would have merged if that had been the better choice.
        """
        rank, made, none = self.rank.get, self.made, float("-inf")
        if not left:
            return False
        if left + right in made:
            return True
        while True:
            before, after = made[left], made[right]
            if before < after:
                left = self._halves(left)[1]
                if rank(left + right, none) > before:
                    return True
            elif len(right) > 1:
                right = self._halves(right)[0]
                if rank(left + right, none) >= after:
                    return True
            else:
                return False

    def _encode_word(self, word: str) -> list[int]:
        if self.characters.issuperset(word):
            return self._backtrack(word)
        out: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            part = "".join(run)
            out += self._backtrack(part) if known else [self.byte_ids[b] for b in part.encode()]
        return out

    def _backtrack(self, text: str) -> list[int]:
        """The encoding of a text whose characters are all pieces."""
        longest, shorter, following = self.longest, self.shorter, self.following
        reach, most, size = self.automaton.longest_prefix, self.most, len(text)
        failed: set[int] = set()
        last, tokens = "", []
        at, piece = 0, longest[text[:reach(text[:most])]]
        while True:
            piece = following[last, piece]
            while piece and at + len(piece) in failed:
                piece = following[last, shorter[piece]]
            if piece:
                tokens.append(piece)
                at += len(piece)
                if at == size:
                    return [self.ids[x] for x in tokens]
                last, rest = piece, text[at:at + most]
                piece = longest[rest[:reach(rest)]]
            elif at:
                failed.add(at)
                at -= len(tokens.pop())
                piece = shorter[last]
                last = tokens[-1] if tokens else ""
            else:
                raise ValueError("the model cannot encode one of its own characters")

    def encode_bytes(self, text: str) -> bytes:
        """The ids of ``text`` as native 32-bit integers."""
        if not text:
            return b""
        words = self.words(" " + text.replace(SPACE, " "))
        return b"".join(map(self.word_ids.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_bytes(text)).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    """One list for each run of native 32-bit integers."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode_column(text: Column, model: bytes) -> Column:
    """``array<int>`` of token ids for each text; null and empty texts give none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in batches:
            yield _id_lists([codec.encode_bytes(x.as_py() or "") for x in texts])

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """The text of each ``array<int>`` of token ids; null gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for lists in batches:
            yield pa.array([codec.decode(x.values.to_numpy().tolist() if x.is_valid else [])
                            for x in lists], pa.string())

    return decode(ids)


def with_tokens(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with the ids and the decoded text of every document.

    Both are made in one pass, so a task needs one Python process and one codec.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in batches:
            ids = [codec.encode_bytes(x.as_py() or "") for x in texts]
            decoded = pa.array([codec.decode(array("i", x)) for x in ids], pa.string())
            yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

    return docs.select(*keep, encode_and_decode("text").alias("tokens")).select(*keep, "tokens.*")
