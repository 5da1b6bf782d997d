"""Connected components of a graph that may be larger than any one machine.

Two steps alternate until nothing changes: every node hangs its smaller
neighbours on the smallest of them, then its larger neighbours on the smallest
node it knows. Each round is a few aggregates and joins over the links, so no
component is ever gathered in one task. Both sides of each join are written
tables, which lets Spark split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.workspace import store


def _rehang(links: DataFrame, *, larger: bool) -> DataFrame:
    """One step over links (node, near): ``larger`` chooses which neighbours
    move to the smallest node known at ``node``."""
    least = store(links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least")), "component-least")
    moved = links.join(least, "node")
    if larger:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        moved = moved.select(F.explode(F.array(
            F.struct(F.col("near").alias("node"), F.col("least").alias("near")),
            F.struct(F.col("node"), F.col("least").alias("near")))).alias("link")).select("link.*")
    return moved.where(F.col("node") != F.col("near")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (two integer columns, any
    names) connects to another one.

    Returns (node, component), component being the smallest node reachable.
    Links with a null end, links of a node to itself and repeated links change
    nothing; without links the result is empty.
    """
    a, b = (F.col(c).cast("bigint") for c in links.columns[:2])
    links = store(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "component-links")
    seen = None
    while True:
        small = store(_rehang(links, larger=False), "component-small")
        both = small.select(F.explode(F.array(
            F.struct("node", "near"),
            F.struct(F.col("near").alias("node"), F.col("node").alias("near")))).alias("link")).select("link.*")
        links = store(_rehang(both, larger=True), "component-links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == seen:
            smallest = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return links.select("node", F.col("near").alias("component")).unionByName(smallest)
        seen = state
