"""Preference graphs as edge tables and the scores read off them.

A support graph has an edge a->b weighted N(a, b); a pair that nobody
supports has no edge. Margin, weak- and strict-dominance graphs derive from it
with one aggregate each. Scores always start from the declared candidates, so a
candidate without edges gets 0 instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .positional import attach_scores


def margins(support: DataFrame, key: str = "election_id") -> DataFrame:
    """M(a, b) = N(a, b) - N(b, a) in both directions for every pair with an edge either way."""
    both = support.select(key, F.inline(F.array(
        F.struct(F.col("src").alias("s"), F.col("dst").alias("d"), F.col("weight").alias("w")),
        F.struct(F.col("dst").alias("s"), F.col("src").alias("d"), (-F.col("weight")).alias("w")))))
    return (both.groupBy(key, F.col("s").alias("src"), F.col("d").alias("dst"))
            .agg(F.sum("w").alias("weight")))


def weak_dominance(support: DataFrame, key: str = "election_id") -> DataFrame:
    """Margin edges with weight >= 0: a tie keeps both directions at 0."""
    return margins(support, key).where(F.col("weight") >= 0)


def strict_dominance(support: DataFrame, key: str = "election_id") -> DataFrame:
    """Margin edges with weight > 0: one edge per decided pair, winner to loser."""
    return margins(support, key).where(F.col("weight") > 0)


def _endpoint_sums(edges: DataFrame, key: str, value) -> DataFrame:
    """Sum ``value`` leaving each vertex minus the same value entering it."""
    stacked = edges.select(key, F.inline(F.array(
        F.struct(F.col("src").alias("candidate_id"), value.alias("v")),
        F.struct(F.col("dst").alias("candidate_id"), (-value).alias("v")))))
    return stacked.groupBy(key, "candidate_id").agg(F.sum("v").alias("score"))


def net_support(candidates: DataFrame, support: DataFrame, key: str = "election_id") -> DataFrame:
    """Support given minus support received, for every declared candidate."""
    return attach_scores(candidates, _endpoint_sums(support, key, F.col("weight")), key)


def degree_balance(candidates: DataFrame, graph: DataFrame, key: str = "election_id") -> DataFrame:
    """Out-degree minus in-degree of the graph as given, ignoring weights."""
    return attach_scores(candidates, _endpoint_sums(graph, key, F.lit(1).cast("long")), key)


def copeland(candidates: DataFrame, support: DataFrame, key: str = "election_id") -> DataFrame:
    """Head-to-head wins minus losses by margin; ties and uncompared pairs count 0."""
    wins = (margins(support, key)
            .groupBy(key, F.col("src").alias("candidate_id"))
            .agg(F.sum(F.signum("weight").cast("long")).alias("score")))
    return attach_scores(candidates, wins, key)


def simpson(candidates: DataFrame, support: DataFrame, sizes: DataFrame,
            key: str = "election_id") -> DataFrame:
    """Maximin score: least N(a, b) over all other declared b, a missing edge counting 0.

    No pair grid is needed: a candidate with fewer than n - 1 outgoing edges has a
    missing opponent, and support is never negative, so its score is 0.
    """
    out = (support.groupBy(key, F.col("src").alias("candidate_id"))
           .agg(F.min("weight").alias("least"), F.count(F.lit(1)).alias("n_out")))
    scored = (out.join(sizes.select(key, "n_candidates"), key)
              .select(key, "candidate_id",
                      F.when(F.col("n_out") >= F.col("n_candidates") - 1, F.col("least"))
                      .otherwise(F.least(F.col("least"), F.lit(0).cast("long"))).alias("score")))
    return attach_scores(candidates, scored, key)


def simpson_existing_edges(candidates: DataFrame, support: DataFrame,
                           key: str = "election_id") -> DataFrame:
    """Least outgoing edge weight, only for candidates that have an outgoing edge."""
    out = (support.groupBy(key, F.col("src").alias("candidate_id"))
           .agg(F.min("weight").alias("score")))
    return candidates.join(out, [key, "candidate_id"]).select(key, "candidate_id", "name", "score")


def scored_dominance(dominance: DataFrame, scores: DataFrame, key: str = "election_id") -> DataFrame:
    """Dominance edges carrying each endpoint's score: key, src, dst, margin, src_score, dst_score."""
    s = scores.select(key, "candidate_id", "score")
    return (dominance
            .join(s.select(key, F.col("candidate_id").alias("src"), F.col("score").alias("src_score")),
                  [key, "src"], "left")
            .join(s.select(key, F.col("candidate_id").alias("dst"), F.col("score").alias("dst_score")),
                  [key, "dst"], "left")
            .select(key, "src", "dst", F.col("weight").alias("margin"), "src_score", "dst_score"))
