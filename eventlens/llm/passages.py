"""Document quality from attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded by a small network over its character and repetition
statistics; gated attention learns which passages decide, and the document's
score comes from the attention-weighted mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import labelled_sample

PASSAGE_BYTES = 512
# Labelled documents used for training, and bytes encoded at once.
TRAINING_ROWS = 4_000
CHUNK_BYTES = 1 << 20
# Character kinds, by byte: everything not listed is punctuation.
KINDS = {1: range(97, 123), 2: range(65, 91), 3: range(48, 58), 4: b" \t\r\v\f", 5: b"\n", 6: b".,;:",
         7: b"!?", 8: b"#*$%&", 9: b"|<>", 10: range(128, 192), 11: range(192, 256)}
N_KINDS = 12
FEATURES = N_KINDS + 3


def _kinds() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for kind, members in KINDS.items():
        table[list(members)] = kind
    return table


def encode_passages(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, number of passages of each text).

    ``data`` holds the UTF-8 bytes of texts of the given ``lengths``.  Passages
    have at most ``PASSAGE_BYTES``; an empty text is one empty passage.
    """
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    sizes = np.full(counts.sum(), PASSAGE_BYTES)
    sizes[first + counts - 1] = lengths - (counts - 1) * PASSAGE_BYTES
    kind = _kinds()[data]
    passage = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(passage * N_KINDS + kind, minlength=len(sizes) * N_KINDS).reshape(-1, N_KINDS)
    blank = (kind == 4) | (kind == 5)
    # Words neither run on into the next text nor repeat a word of another one.
    ends = np.cumsum(lengths)
    after_blank = np.concatenate([[True], blank])
    after_blank[ends] = True
    start = np.flatnonzero(~blank & after_blank[:-1])
    of = passage[start]
    text = np.repeat(np.arange(len(lengths)), counts)[of]
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    head = sum(np.where(start + k < ends[text], padded[start + k], 0).astype(np.uint32) << np.uint32(8 * k)
               for k in range(4))
    again = np.concatenate([[False], (head[1:] == head[:-1]) & (text[1:] == text[:-1])])[:len(start)]
    words = np.bincount(of, minlength=len(sizes))
    repeats = np.bincount(of[again], minlength=len(sizes))
    full = np.maximum(sizes, 1)
    return np.column_stack([shares / full[:, None], repeats / np.maximum(words, 1),
                            words / full * 5, sizes / PASSAGE_BYTES]).astype(np.float32), counts


def encode_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``encode_passages`` over runs of texts, each about ``CHUNK_BYTES`` or one text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    group = np.cumsum(lengths) // CHUNK_BYTES
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        if len(part):
            joined = b"".join(x.as_buffer().to_pybytes() if x.is_valid else b""
                              for x in texts[part[0]:part[-1] + 1])
            yield encode_passages(np.frombuffer(joined, np.uint8), lengths[part])


class PassageModel:
    """Encoder, gated attention and output weights."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each document from its passages' features."""
        w = self.weights
        x = (x - w["mean"]) / w["scale"]
        starts = np.cumsum(counts) - counts
        of = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["focus"]
        a = np.exp(a - np.maximum.reduceat(a, starts)[of])
        a /= np.add.reduceat(a, starts)[of]
        bag = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out0"], -30, 30)))
        return score, (x, starts, of, h, t, g, a, bag)

    def gradient(self, x: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w = self.weights
        score, (x, starts, of, h, t, g, a, bag) = self.forward(x, counts)
        d = (score - label) / len(label)
        d_bag = d[:, None] * w["out"]
        d_a = (d_bag[of] * h).sum(1)
        d_logit = a * (d_a - np.add.reduceat(a * d_a, starts)[of])
        d_t = d_logit[:, None] * w["focus"] * g * (1 - t * t)
        d_g = d_logit[:, None] * w["focus"] * t * g * (1 - g)
        d_h = (a[:, None] * d_bag[of] + d_t @ w["attend"].T + d_g @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ d_h, "encode0": d_h.sum(0), "attend": h.T @ d_t, "gate": h.T @ d_g,
                "focus": (t * g).T @ d_logit, "out": bag.T @ d, "out0": d.sum()}

    @classmethod
    def train(cls, x: np.ndarray, counts: np.ndarray, label: np.ndarray, hidden: int = 12,
              steps: int = 400, rate: float = 0.02, seed: int = 3) -> PassageModel:
        """Adam over all documents at once; without labels every score is one half."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        scale = x.std(0) + 0.01 if len(x) else np.ones(FEATURES, np.float32)
        model = cls({"mean": x.mean(0) if len(x) else np.zeros(FEATURES, np.float32), "scale": scale,
                     "encode": draw(FEATURES, hidden), "encode0": np.zeros(hidden, np.float32),
                     "attend": draw(hidden, hidden), "gate": draw(hidden, hidden),
                     "focus": draw(hidden), "out": np.zeros(hidden, np.float32),
                     "out0": np.float32(0)})
        moments = {}
        for step in range(1, steps + 1 if len(label) else 1):
            for name, g in model.gradient(x, counts, label).items():
                m, v = moments.get(name, (0, 0))
                m, v = moments[name] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - move).astype(np.float32)
        return model

    def score_column(self, text: Column) -> Column:
        """Probability that each text has label 1; null counts as empty."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            parts = [self.forward(*x)[0] for x in encode_texts(texts)]
            return pa.array(np.concatenate(parts or [np.zeros(0)]).astype(float))

        return score(text)


def features_column(text: Column) -> Column:
    """All passage features of each text in one binary value."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([part.tobytes() for x, counts in encode_texts(texts)
                         for part in np.split(x, np.cumsum(counts)[:-1])], pa.binary())

    return encode(text)


def fit(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> PassageModel:
    """Train on the ``quality`` labels of at most ``rows`` documents that ``learn`` admits."""
    sample = labelled_sample(docs, labels, "quality", learn, rows, features_column(F.col("text"))).toArrow()
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in sample["features"].to_pylist()]
    return PassageModel.train(np.concatenate([np.zeros((0, FEATURES), np.float32), *bags]),
                              np.array([len(x) for x in bags], int), sample["label"].to_numpy())
