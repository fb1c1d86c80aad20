"""Repaired conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import heapq
import random
import re

from pyspark.sql import functions as F

from eventlens.llm import conversations


def _cheapest(turns):
    """(cost, audit, repaired) by trying all edits, cheapest and ASCII-least first.

    ``turns`` are (role, text, must go, cut off).
    """
    queue, done = [(0, "", "", 0, ())], set()
    while True:
        cost, audit, roles, at, out = heapq.heappop(queue)
        # Two ways to the same place differ only in their past, so the first one wins.
        place = at, roles[-1:], not roles
        if place in done:
            continue
        done.add(place)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        steps = [("I", r, 2, at, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, must_go, cut_off = turns[at]
            steps.append(("D", "", 3, at + 1, None))
            if not must_go:
                steps.append(("K", role, cut_off, at + 1, (role, text)))
                steps += [("R", r, 2 + cut_off, at + 1, (r, text)) for r in ("user", "assistant")]
        for letter, role, extra, to, line in steps:
            new = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(queue, (cost + extra, audit + letter, new, to, out + ((line,) if line else ())))


def _checked(rows):
    """What is expected for the turns (turn, role, text) of one conversation."""
    import hashlib

    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, marked, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        core = text.rstrip("\t\n\x0b\x0c\r ")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else \
            "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), int(fault == "truncated")))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *faults.values(), sum(p not in ("su", "ua", "au") for p in pairs), *_cheapest(marked))


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["Why so?", "It is.", "Because", " ", "", "Yes!\n", "no dot \x85", "É.", None, "ok", "Fine. "]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system",
                                                              "tool", None]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 9))] for i in range(400)}
    talks[None] = [(0, "user", "Why so?"), (1, "assistant", "It is.")]
    talks[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1500) if i % 7]
    rows = [(i, *turn) for i, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn(
        "at", F.lit("clash"))
    got = {r.conv_id: r for r in conversations.repaired(turns).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        if i == 1000:
            continue
        have = (got[i].gaps, got[i].blank, got[i].duplicate, got[i].truncated, got[i].illegal, got[i].cost,
                got[i].audit, [tuple(r) for r in got[i].repaired])
        assert have == _checked(talk), (i, talk)
    assert len(got[1000].audit) >= 1285 and re.fullmatch("(ua)+", "".join(r.role[0] for r in got[1000].repaired))
    assert conversations.repaired(turns.limit(0)).count() == 0
