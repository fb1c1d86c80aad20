"""Language identification with a bidirectional GRU over bytes.

The whole text is cut into windows that are read in both directions at once.
Every position gets a probability for each language, and a document's
probabilities are the mean over all of its positions.  The network is small
and trained here, with numpy and backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import labelled_sample

WINDOW = 64
HIDDEN = 6
# Windows read at once, and documents used for training.
BATCH = 4096
TRAINING_ROWS = 2_000
# Windows that training takes of one text at most.
TRAINING_WINDOWS = 64
UNKNOWN = "und"
# Padding after a text's end; the byte occurs in no UTF-8 text.
PAD = 255


def windows(data: np.ndarray) -> np.ndarray:
    """The bytes of one text in rows of ``WINDOW``, padded at the end."""
    rows = -(-len(data) // WINDOW)
    out = np.full(rows * WINDOW, PAD, np.uint8)
    out[:len(data)] = data
    return out.reshape(rows, WINDOW)


def drawn_windows(text: Column) -> Column:
    """The bytes of ``TRAINING_WINDOWS`` windows of each text, drawn at random; a shorter text whole."""

    @F.arrow_udf("binary")
    def draw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for one in texts:
                data = memoryview(one.as_buffer() or b"")
                rows = -(-len(data) // WINDOW)
                if rows > TRAINING_WINDOWS:
                    picks = np.random.default_rng(len(data)).choice(rows, TRAINING_WINDOWS, replace=False)
                    data = b"".join(data[k * WINDOW:(k + 1) * WINDOW] for k in sorted(picks.tolist()))
                out.append(bytes(data))
            yield pa.array(out, pa.binary())

    return draw(text)


def _gate(x: np.ndarray) -> np.ndarray:
    """The hard sigmoid of ``x``, in place: a quarter of ``x`` plus a half, within 0 and 1."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _open(gate: np.ndarray) -> np.ndarray:
    """The hard sigmoid's slope where it gave ``gate``."""
    return 0.25 * ((gate > 0) & (gate < 1))


class Direction:
    """A GRU whose input weights are one row per byte value."""

    def __init__(self, rng: np.random.Generator):
        self.table = (rng.normal(size=(256, 3 * HIDDEN)) * 0.3).astype(np.float32)
        self.gates = (rng.normal(size=(HIDDEN, 2 * HIDDEN)) / HIDDEN**0.5).astype(np.float32)
        self.new = (rng.normal(size=(HIDDEN, HIDDEN)) / HIDDEN**0.5).astype(np.float32)

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden state after each step; ``steps`` is (time, batch)."""
        h = np.zeros((steps.shape[1], HIDDEN), np.float32)
        out = np.empty((*steps.shape, HIDDEN), np.float32)
        for t, symbols in enumerate(steps):
            rz = h @ self.gates
            rz += self.table[:, :2 * HIDDEN].take(symbols, axis=0)
            _gate(rz)
            r, z = rz[:, :HIDDEN], rz[:, HIDDEN:]
            n = (r * h) @ self.new
            n += self.table[:, 2 * HIDDEN:].take(symbols, axis=0)
            np.tanh(n, out=n)
            if trace is not None:
                trace.append((h, r, z, n))
            h = np.subtract(h, n, out=out[t])
            h *= z
            h += n
        return out

    def back(self, steps: np.ndarray, trace: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of table, gates and new, through all steps."""
        d_table, d_gates, d_new = (np.zeros_like(w) for w in (self.table, self.gates, self.new))
        d_h = np.zeros_like(d_out[0])
        d_x = np.empty((*steps.shape, 3 * HIDDEN), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            h, r, z, n = trace[t]
            d_h = d_h + d_out[t]
            d_n = d_h * (1 - z) * (1 - n * n)
            d_rh = d_n @ self.new.T
            d_rz = np.concatenate([d_rh * h * _open(r), d_h * (h - n) * _open(z)], axis=1)
            d_new += (r * h).T @ d_n
            d_gates += h.T @ d_rz
            d_x[t, :, :2 * HIDDEN], d_x[t, :, 2 * HIDDEN:] = d_rz, d_n
            d_h = d_h * z + d_rh * r + d_rz @ self.gates.T
        np.add.at(d_table, steps.ravel(), d_x.reshape(-1, 3 * HIDDEN))
        return [d_table, d_gates, d_new]


class LanguageModel:
    """Two directions and the output layer over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.behind = Direction(rng), Direction(rng)
        self.out = np.zeros((2 * HIDDEN, len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def probabilities(self, steps: np.ndarray, traces: tuple = (None, None)) -> tuple:
        """(probability of each language at every position, hidden states)."""
        h = np.concatenate([self.ahead.read(steps, traces[0]),
                            self.behind.read(steps[::-1], traces[1])[::-1]], axis=2)
        p = h @ self.out + self.bias
        np.exp(p - p.max(axis=2, keepdims=True), out=p)
        p /= p.sum(axis=2, keepdims=True)
        return p, h

    @classmethod
    def train(cls, languages: list[str], texts: list[np.ndarray], labels: np.ndarray, steps: int = 150,
              batch: int = 192, rate: float = 0.02, seed: int = 11) -> LanguageModel:
        """Adam on random windows; every position has its document's label."""
        model = cls(languages, seed)
        cut = [windows(x) for x in texts]
        if not sum(map(len, cut)):
            return model
        of = np.repeat(labels, [len(x) for x in cut])
        cut = np.concatenate(cut)
        rng = np.random.default_rng(seed)
        moments: list = [(0, 0)] * 8
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(cut), batch)
            x = cut[pick].T
            traces: tuple[list, list] = ([], [])
            p, h = model.probabilities(x, traces)
            p[:, np.arange(batch), of[pick]] -= 1
            d = p * (x != PAD)[:, :, None] / x.size
            d_h = d @ model.out.T
            gradients = [*model.ahead.back(x, traces[0], d_h[:, :, :HIDDEN]),
                         *model.behind.back(x[::-1], traces[1], d_h[::-1, :, HIDDEN:]),
                         np.tensordot(h, d, ((0, 1), (0, 1))), d.sum((0, 1))]
            weights = [model.ahead.table, model.ahead.gates, model.ahead.new, model.behind.table,
                       model.behind.gates, model.behind.new, model.out, model.bias]
            for k, (w, g) in enumerate(zip(weights, gradients)):
                m, v = moments[k] = (0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return model

    def pooled(self, texts: list[np.ndarray]) -> np.ndarray:
        """Mean probabilities over all positions of each text; zeros for an empty one."""
        cut = [windows(x) for x in texts]
        of = np.repeat(np.arange(len(texts)), [len(x) for x in cut])
        rows = np.concatenate([np.zeros((0, WINDOW), np.uint8), *cut])
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(rows), BATCH):
            steps = np.ascontiguousarray(rows[at:at + BATCH].T)
            p, _ = self.probabilities(steps)
            np.add.at(sums, of[at:at + BATCH], np.einsum("tbl,tb->bl", p, (steps != PAD).astype(np.float32)))
        return sums / np.maximum([[len(x)] for x in texts], 1)

    def predict_column(self, text: Column) -> Column:
        """A struct of lang and score for each text.

        Null texts and texts without a letter give ``und`` with score 0.
        """

        @F.arrow_udf("lang string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                data = [np.frombuffer(x.as_buffer() or b"", np.uint8) if x.is_valid
                        else np.zeros(0, np.uint8) for x in texts]
                if self.languages:
                    p = np.concatenate([np.zeros((0, len(self.languages))), *(
                        self.pooled(data[k:k + 64]) for k in range(0, len(data), 64))])
                    best = p.argmax(1)
                    names, scores = [self.languages[k] for k in best], p.max(1)
                else:
                    names, scores = [UNKNOWN] * len(data), np.zeros(len(data))
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                                 ["lang", "score"])

        # Java's letter class, checked beside the model.
        found = predict(text)
        blank = text.isNull() | ~text.rlike(r"\p{L}")
        return F.when(blank, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))).otherwise(found)


def fit(docs: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on the ``lang`` of at most ``rows`` documents that ``learn`` admits.

    The driver gets at most ``TRAINING_WINDOWS`` windows of each, however long the texts are.
    """
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", learn, rows,
                             drawn_windows(F.col("text"))).toArrow()
    named = sample["label"].to_pylist()
    languages = sorted(set(named))
    labels = np.array([languages.index(x) for x in named], int)
    return LanguageModel.train(languages, [np.frombuffer(x, np.uint8) for x in
                                           sample["features"].to_pylist()], labels)
