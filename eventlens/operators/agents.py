"""Client families of web requests, classified once per partition.

The classifier compiles its pattern set once per partition (see
``partitions.map_partitions``) and matches a whole Arrow batch of agent
strings at a time.  The first matching family wins; an agent of ``-`` or a
line without an agent field has no family, and any other agent is ``other``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import field, split_fields
from eventlens.operators.partitions import map_partitions

# Client families and the patterns that identify them, tried in this order.
FAMILY_PATTERNS = [
    ("game_client", r"^GameClient/"),
    ("command_line", r"^(curl|Wget|python-requests)/"),
    ("crawler", r"(?i)(bot|spider|crawl)"),
    ("browser", r"^Mozilla/"),
]

AGENT_SCHEMA = "line_id bigint, agent string, family string"


def compile_families() -> list[tuple[str, re.Pattern]]:
    return [(name, re.compile(pattern)) for name, pattern in FAMILY_PATTERNS]


def classify(families: list[tuple[str, re.Pattern]], batch: pd.DataFrame) -> pd.DataFrame:
    agents = batch["agent"]
    family = pd.Series([None] * len(batch), index=batch.index, dtype=object)
    known = agents.notna() & (agents != "-")
    family[known] = "other"
    pending = known.copy()
    for name, pattern in families:
        hit = pending & agents.fillna("").str.contains(pattern)
        family[hit] = name
        pending &= ~hit
    return pd.DataFrame({"line_id": batch["line_id"], "agent": agents, "family": family})


def agent_families(lines: DataFrame) -> DataFrame:
    """(line_id, agent, family) for every access-log line."""
    agents = lines.select("line_id", field(split_fields("line", "\t"), 6).alias("agent"))
    return map_partitions(agents, compile_families, classify, AGENT_SCHEMA)


def family_counts(families: DataFrame) -> DataFrame:
    return families.groupBy("family").agg(F.count("*").alias("requests"))
