"""Toxicity scores from an FTRL-proximal logistic regression.

A text's features are its words, word pairs and pairs with one word between,
each counted once and hashed to ``2**BITS`` slots.  Long words also count by
their first letters, so that inflected and compound forms share what is learnt.  Training visits a bounded
sample of labelled documents one by one; every slot has its own learning rate,
and the L1 term keeps the weights of uninformative slots at exactly zero, so
the model that travels to the tasks is small.

Null and empty texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_digest

from eventlens.llm.common import labelled_sample

BITS = 20
# Labelled documents used for training.
TRAINING_ROWS = 6_000
# Lengths of word beginnings that are features of their own.
BEGINNINGS = (5, 7)
CACHE_ENTRIES = 100_000
LETTERS = re.compile(r"[^\W\d_]+")
# Turns every ASCII character but letters into a blank, so that most texts fall into words without a pattern.
ASCII_BREAKS = bytes(c if c > 127 or chr(c).isalpha() else ord(" ") for c in range(256))


class WordHashes(dict):
    """The hashes of each word seen and its beginnings, for a bounded number of words.

    Words are looked up in UTF-8.  A piece of text with other characters than
    letters has the hashes of its words, one after the other, and is not remembered.
    """

    def __missing__(self, piece: bytes) -> bytes:
        word = piece.decode()
        if not piece.isalpha() and (words := LETTERS.findall(word)) != [word]:
            return b"".join([self[w.encode()] for w in words])
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        whole = xxh32_digest(piece)
        value = self[piece] = b"".join([whole, *[xxh32_digest(word[:n] + "-") if len(word) > n else whole
                                                 for n in BEGINNINGS]])
        return value


def slots(text: str, hashes: WordHashes) -> np.ndarray:
    """Feature slots of a text, repeats included."""
    pieces = text.lower().encode().translate(ASCII_BREAKS).split()
    forms = np.frombuffer(b"".join(map(hashes.__getitem__, pieces)), np.uint32)
    h = forms[::1 + len(BEGINNINGS)]
    pairs = h[:-1] * np.uint32(0x9E3779B1) ^ h[1:]
    skips = h[:-2] * np.uint32(0x85EBCA77) ^ h[2:] * np.uint32(5)
    return (np.concatenate([forms, pairs, skips]) >> np.uint32(32 - BITS)).astype(np.int32)


def slots_column(text: Column) -> Column:
    """The distinct feature slots of each text as an array."""

    @F.arrow_udf("array<int>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            yield pa.array([np.unique(slots(x.as_py() or "", hashes)) for x in texts], pa.list_(pa.int32()))

    return featurize(text)


class ToxicityModel:
    """Sparse weights: ``index`` and ``weight`` of the slots that are not zero."""

    def __init__(self, index: np.ndarray, weight: np.ndarray, bias: float):
        self.index, self.weight, self.bias = index, weight, bias

    @classmethod
    def train(cls, labels: list[int], features: list[np.ndarray], epochs: int = 4,
              alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
              seed: int = 7) -> ToxicityModel:
        """Per-coordinate FTRL-proximal passes in a shuffled order.

        The last slot is the bias, which has no L1 term.  Without any label
        the model scores every text 0.
        """
        size = 1 << BITS
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        positive = sum(labels)
        if not positive:
            return cls(np.zeros(0, np.int32), np.zeros(0, np.float32), -20.0)
        penalty = lambda i: np.where(i == size, 0.0, l1)
        solve = lambda i: -np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty(i), 0) / (
            (beta + np.sqrt(n[i])) / alpha + l2)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for row in rng.permutation(len(labels)):
                i = np.append(features[row], size)
                w = solve(i)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[row]
                root = np.sqrt(n[i])
                n[i] += g * g
                z[i] += g - (np.sqrt(n[i]) - root) / alpha * w
        weights = solve(np.arange(size + 1))
        index = np.flatnonzero(weights[:-1])
        return cls(index.astype(np.int32), weights[index].astype(np.float32), float(weights[-1]))

    def score_column(self, text: Column) -> Column:
        """Probability that each text is toxic."""
        index, weight, bias = self.index, self.weight, self.bias

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hashes = WordHashes()
            weighted = np.zeros(1 << BITS, bool)
            weighted[index] = True
            for texts in batches:
                sums = np.empty(len(texts))
                for k, x in enumerate(texts):
                    found = slots(x.as_py() or "", hashes)
                    known = np.unique(found[weighted.take(found)])
                    sums[k] = weight[np.searchsorted(index, known)].sum(dtype=float)
                yield pa.array(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

        return score(text)


def fit(docs: DataFrame, labels: DataFrame, learn: Column,
        rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the ``toxic`` labels of at most ``rows`` documents that ``learn`` admits."""
    sample = labelled_sample(docs, labels, "toxic", learn, rows,
                             slots_column(F.col("text"))).toArrow()
    return ToxicityModel.train(sample["label"].to_pylist(),
                               [x.values.to_numpy() for x in sample["features"]])
