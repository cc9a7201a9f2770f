"""Connected components of a large graph by alternating stars, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Each pass hangs every node's larger neighbours on its smallest one, then does the
    same for the smaller neighbours. Trees flatten into stars in few passes, whatever the
    order of the rows. The passes end when a pass changes nothing.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy(F.col("u").alias("k")).agg(F.least(F.min("v"), F.col("k")).alias("low"))
        large = (both.join(low, F.col("u") == F.col("k")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("low"))
        small = (large.join(low, F.col("u") == F.col("k")).where("v <> low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = stored(small.union(low).distinct(), "edges")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
