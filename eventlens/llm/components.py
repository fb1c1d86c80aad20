"""Connected components of an edge table by repeated contraction.

Every vertex joins its neighbour of lowest random order, edges are renamed to
the chosen vertices, and loops and repeats fall away.  The edge table shrinks
by a constant factor a pass, so even long chains need few passes.  Each pass is written to the
shared folder; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, which has bigint columns a, b.

    ``component`` is one of the component's nodes.  Nodes without an edge to
    another node are left out.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct(), "links")
    chosen = None
    turn = 0
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("v"))
        both = links.select("a", order("b").alias("o")).union(
            links.select(F.col("b").alias("a"), order("a").alias("o")))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("o").alias("o"))
                      .select("node", F.least("o", order("node"))["v"].alias("into")), "steps")
        left = step.toDF("a", "a2")
        right = step.toDF("b", "b2")
        renamed = links.join(left, "a").join(right, "b").where("a2 <> b2")
        links = stored(renamed.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                       .distinct(), "links")
        if chosen is None:
            chosen = step.toDF("node", "component")
        else:
            chosen = (chosen.join(step.toDF("component", "into"), "component", "left")
                      .select("node", F.coalesce("into", "component").alias("component")))
        turn += 1
    if chosen is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return stored(chosen, "components")
