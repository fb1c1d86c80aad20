"""Quality filtering with a learned decision list.

Sequential covering learns rules for low quality from labelled text
statistics, one at a time: a rule grows by the threshold test that gains most
on two thirds of the rows, is pruned to the length that does best on the last
third, and the rows it covers are set aside before the next rule.  The list is
emitted as one ordered Spark condition that people can read and edit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import labelled_sample

# Labelled documents from which rules are learnt.
TRAINING_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?"


def text_counts(data: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text in UTF-8.

    Words are parted by ASCII white space.  A repeated line has a word and
    equals an earlier line; a repeated word lies in a run of three words that
    occurs at least twice.
    """
    words = data.split()
    without = lambda some: len(data) - len(data.translate(None, some))
    lines = [line for line in data.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        first: dict[tuple, int] = {}
        inside = bytearray(len(words))
        for i, run in enumerate(runs):
            j = first.setdefault(run, i)
            if j != i:
                inside[i:i + 3] = inside[j:j + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (len(words), len(b"".join(words).decode()), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated, len(lines), len(set(words)),
            without(CAPITALS), without(MARKS))


def counts_column(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text; null counts as empty."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = [text_counts(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in texts]
        table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], COUNTS)

    return count(text)


def measures(counts: str = "") -> dict[str, Column]:
    """Comparable measures made from the columns of ``COUNTS``."""
    c = lambda name: F.col(f"{counts}{name}")
    share = lambda part, whole: c(part) / F.greatest(c(whole), F.lit(1))
    return {
        "words": c("n_words").cast("double"),
        "letters_per_word": share("word_chars", "n_words"),
        "symbols_per_char": share("n_symbols", "word_chars"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "distinct_words": share("n_distinct_words", "n_words"),
    }


class Test(NamedTuple):
    """``measure`` at least (or at most) ``bound``."""

    measure: str
    at_least: bool
    bound: float

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value >= self.bound if self.at_least else value <= self.bound


def learn_rules(names: list[str], rows: np.ndarray, bad: np.ndarray, max_rules: int = 12,
                max_tests: int = 4, min_precision: float = 0.9, seed: int = 5) -> list[list[Test]]:
    """Ordered conjunctions that cover ``bad`` rows and few others."""
    grow = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    bounds = [np.unique(np.quantile(column, np.linspace(0, 1, 65))) for column in rows.T] if len(rows) else []
    holds = lambda test: (rows[:, names.index(test.measure)] >= test.bound if test.at_least
                          else rows[:, names.index(test.measure)] <= test.bound)
    left, rules = np.ones(len(rows), bool), []
    while len(rules) < max_rules and (left & bad & grow).any():
        rule: list[Test] = []
        covered = left & grow
        while len(rule) < max_tests and (covered & ~bad).any():
            p, n = (covered & bad).sum(), covered.sum()
            best, gain = None, 0.0
            for name, column, cuts in zip(names, rows.T, bounds):
                for at_least in (True, False):
                    inside = (column[covered] >= cuts[:, None]) if at_least else (
                        column[covered] <= cuts[:, None])
                    n1, p1 = inside.sum(1), inside[:, bad[covered]].sum(1)
                    gains = p1 * (np.log2((p1 + 1e-9) / np.maximum(n1, 1)) - np.log2(p / n))
                    k = int(np.argmax(gains))
                    if gains[k] > gain + 1e-9:
                        best, gain = Test(name, at_least, float(cuts[k])), gains[k]
            if best is None:
                break
            rule.append(best)
            covered &= holds(best)

        def worth(tests: list[Test]) -> float:
            inside = left & ~grow
            for test in tests:
                inside = inside & holds(test)
            p, n = (inside & bad).sum(), inside.sum()
            return (2 * p - n) / (n + 1)

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        inside = left.copy()
        for test in rule:
            inside &= holds(test)
        if (inside & bad).sum() < min_precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[list[Test]], measures: dict[str, Column]) -> Column:
    """The decision list as a condition: false where a rule fires, else true."""
    chain = None
    for rule in rules:
        fires = F.lit(True)
        for test in rule:
            fires = fires & test.column(measures)
        chain = F.when(fires, False) if chain is None else chain.when(fires, False)
    return F.lit(True) if chain is None else chain.otherwise(True)


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Texts under 50 words, or with more than half of their words repeated."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[list[Test]]:
    """Rules from the ``quality`` labels of at most ``rows`` documents.

    Documents that fail the base rules are left out.
    """
    named = measures("features.")
    sample = (labelled_sample(docs, labels, "quality", F.lit(True), rows, counts_column(F.col("text")))
              .where(~fails_base(F.col("features.n_words"), F.col("features.n_repeat_words")))
              .select("label", *[c.alias(name) for name, c in named.items()]).toArrow())
    table = np.column_stack([sample[name].to_numpy() for name in named])
    return learn_rules(list(named), table, sample["label"].to_numpy() == 0)


def judged(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """(doc_id, counts, base_failed, kept) of every document; other columns are ignored."""
    counted = docs.select("doc_id", counts_column(F.col("text")).alias("c")).select("doc_id", "c.*")
    failed = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules, measures()))
