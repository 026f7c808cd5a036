"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """``high``, ``low``: every node of ``links`` (columns ``a``, ``b``) but each component's smallest, with that smallest.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    edges never grows and long chains halve.  Each step reduces by partial
    aggregation and joins back from stored tables, so a hub may have any number
    of neighbours.
    """
    edges = written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .where("high > low").distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select("low", "high"))
        smallest = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "smallest")
        upward = written(both.join(smallest, "node").where("other > node")
                         .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "upward")
        smallest = written(upward.groupBy("high").agg(F.min("low").alias("least")), "smallest")
        downward = upward.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = written(downward.select("e.*").where("high > low").distinct(), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges
