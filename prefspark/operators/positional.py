"""Positional scoring: every rule that depends only on where a candidate sits on a ballot.

One ``posexplode`` of the (already de-duplicated) rankings feeds a single
hash aggregate keyed by (election, candidate). Partial aggregation runs before
the shuffle, so even an election holding a third of all ballots ships at most
one partial row per candidate and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import points_borda
from .profile import Profile

# Positional rules and the tally column holding each one's score.
RULE_COLUMNS = {
    "borda": "borda",
    "plurality": "plurality",
    "anti_plurality": "anti_plurality",
    "non_first_support": "non_first",
}


def ballot_positions(ballots: DataFrame, key: str = "election_id") -> DataFrame:
    """One row per ballot and distinct candidate: pos among distinct candidates, k the ballot length."""
    return ballots.select(
        key, "ballot_id", "weight", "n_candidates",
        F.size("ranking").cast("long").alias("k"),
        F.posexplode("ranking").alias("pos", "candidate_id"),
    ).withColumn("pos", F.col("pos").cast("long"))


def positional_tallies(profile: Profile) -> DataFrame:
    """Per (key, candidate): Borda, plurality, anti-plurality, non-first support and listing totals.

    Unused columns are pruned by the optimizer, so a caller that selects one score
    pays for one sum.
    """
    key = profile.key
    w, pos, k, n = F.col("weight"), F.col("pos"), F.col("k"), F.col("n_candidates")
    zero = F.lit(0).cast("long")
    return (ballot_positions(profile.ballots, key)
            .groupBy(key, "candidate_id")
            .agg(F.sum(points_borda(w, k, pos)).alias("borda"),
                 F.sum(F.when(pos == 0, w).otherwise(zero)).alias("plurality"),
                 F.sum(F.when(pos < n - 1, w).otherwise(zero)).alias("anti_plurality"),
                 F.sum(F.when(pos > 0, w).otherwise(zero)).alias("non_first"),
                 F.sum(w).alias("listed_weight"),
                 F.count(F.lit(1)).alias("listed_ballots")))


def attach_scores(candidates: DataFrame, scores: DataFrame, key: str,
                  score_col: str = "score") -> DataFrame:
    """Left-join scores onto every declared candidate; a candidate without one scores 0."""
    return (candidates.join(scores.select(key, "candidate_id", F.col(score_col).alias("_s")),
                            [key, "candidate_id"], "left")
            .select(key, "candidate_id", "name", F.coalesce("_s", F.lit(0).cast("long")).alias("score")))


def rule_scores(profile: Profile, rule: str) -> DataFrame:
    """Scores of a positional rule for every declared candidate: key, candidate_id, name, score."""
    tallies = positional_tallies(profile)
    return attach_scores(profile.candidates, tallies, profile.key, RULE_COLUMNS[rule])


def position_matrix(profile: Profile) -> DataFrame:
    """Weight and ballot count placing each candidate at each 0-based position."""
    key = profile.key
    return (ballot_positions(profile.ballots, key)
            .groupBy(key, "candidate_id", "pos")
            .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n_ballots")))
