"""Selecting winners, ties and standings from score tables.

Top-1 is a hash aggregate (``max`` of a struct) instead of a sorted window, so
it combines map-side and never sorts an election's candidates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_candidate(scores: DataFrame, key: str = "election_id") -> DataFrame:
    """Highest score per election, ties to the lowest candidate_id: key, candidate_id, name, score."""
    best = F.max(F.struct(F.col("score"), (-F.col("candidate_id")).alias("neg_id"),
                          F.col("candidate_id"), F.col("name"))).alias("best")
    return (scores.groupBy(key).agg(best)
            .select(key, "best.candidate_id", "best.name", "best.score"))


def tied_leaders(scores: DataFrame, key: str = "election_id") -> DataFrame:
    """Every candidate sharing the top score of its election, with n_tied."""
    tops = (scores.groupBy(key).agg(F.max("score").alias("_top")))
    leaders = scores.join(tops, key).where(F.col("score") == F.col("_top")).drop("_top")
    counts = leaders.groupBy(key).agg(F.count(F.lit(1)).alias("n_tied"))
    return leaders.join(counts, key).select(key, "candidate_id", "name", "score", "n_tied")


def standings(scores: DataFrame, key: str = "election_id") -> DataFrame:
    """Competition ranking: place = 1 + candidates of the election with a strictly higher score."""
    w = Window.partitionBy(key).orderBy(F.desc("score"))
    return scores.withColumn("place", F.rank().over(w).cast("long"))


def top_k(scores: DataFrame, k: int, key: str = "election_id") -> DataFrame:
    """First k candidates per election by score descending, then candidate_id."""
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.asc("candidate_id"))
    return (scores.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select(key, "position", "candidate_id", "name", "score"))
