"""Per-partition classification against a plain Python pass over the same rows."""

from __future__ import annotations

import re

from eventlens.operators import agents
from eventlens.plans import web as web_jobs


def _expected(agent):
    if agent is None or agent == "-":
        return None
    for name, pattern in agents.FAMILY_PATTERNS:
        if re.search(pattern, agent):
            return name
    return "other"


def test_matches_row_by_row_classification(spark, sf001):
    got = {r.line_id: (r.agent, r.family)
           for r in web_jobs.map_partition_batches(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/web_access.parquet").collect()
    assert len(got) == len(lines)
    for row in lines:
        parts = row.line.split("\t")
        agent = parts[6] if len(parts) > 6 else None
        assert got[row.line_id] == (agent, _expected(agent))


def test_setup_runs_once_per_partition(spark):
    calls = spark.sparkContext.accumulator(0)

    def setup():
        calls.add(1)
        return agents.compile_families()

    rows = spark.createDataFrame([(i, "curl/7" if i % 2 else "-") for i in range(100)],
                                 "line_id long, agent string").repartition(4)
    from eventlens.operators.partitions import map_partitions
    out = map_partitions(rows, setup, agents.classify, agents.AGENT_SCHEMA).collect()
    assert len(out) == 100 and calls.value == 4
