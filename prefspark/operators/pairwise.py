"""Pairwise support between candidates.

``above(a, b)`` is the weight of ballots listing both a and b with a earlier.
Listing all ranked/unranked pairs of every ballot costs O(k*n) rows per ballot,
so support is computed instead as

    N(a, b) = listed(a) - above(b, a)

(a ballot listing a prefers it to b unless it lists b earlier). That costs
O(k^2) rows per ballot, aggregated map-side, plus one grid of candidate pairs per
election. The grid is salted by candidate so a large election is spread over
several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profile import Profile

GRID_CHUNK = 256  # candidates per salt bucket of the pair grid


def ranked_pairs(ballots: DataFrame, key: str = "election_id") -> DataFrame:
    """above(a, b) > 0 for every pair a listed before b: key, src, dst, weight."""
    pairs = (ballots.select(key, "weight", "ranking", F.posexplode("ranking").alias("pos", "src"))
             .select(key, "weight", "src",
                     F.explode(F.slice("ranking", F.col("pos") + 2, F.size("ranking"))).alias("dst")))
    return (pairs.groupBy(key, "src", "dst").agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") > 0))


def listed_weight(ballots: DataFrame, key: str = "election_id") -> DataFrame:
    """Weight of ballots listing each candidate: key, candidate_id, listed."""
    return (ballots.select(key, "weight", F.explode("ranking").alias("candidate_id"))
            .groupBy(key, "candidate_id").agg(F.sum("weight").alias("listed")))


def candidate_pairs(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame,
                    chunk: int = GRID_CHUNK) -> DataFrame:
    """All (left row, right row) combinations within an election, distinct candidates only.

    ``left`` has columns key, a, ...; ``right`` key, b, ...; ``sizes`` key, n_candidates.
    Left rows are spread over ceil(n / chunk) salt buckets and right rows are copied
    to each bucket, so no task builds more than about chunk * n pairs.
    """
    buckets = sizes.select(key, F.greatest(F.lit(1), F.ceil(F.col("n_candidates") / F.lit(chunk)))
                           .cast("int").alias("_nb"))
    lhs = (left.join(buckets, key)
           .withColumn("_salt", F.pmod(F.xxhash64("a"), F.col("_nb")).cast("int")).drop("_nb"))
    rhs = (right.join(buckets, key)
           .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).drop("_nb"))
    return lhs.join(rhs, [key, "_salt"]).where(F.col("a") != F.col("b")).drop("_salt")


def _support_parts(profile: Profile):
    key = profile.key
    listed = listed_weight(profile.ballots, key).where(F.col("listed") > 0)
    above = ranked_pairs(profile.ballots, key)
    grid = candidate_pairs(
        listed.select(key, F.col("candidate_id").alias("a"), "listed"),
        profile.candidates.select(key, F.col("candidate_id").alias("b")),
        key, profile.elections)
    return key, grid, above


def pairwise_support(profile: Profile) -> DataFrame:
    """N(a, b) > 0 for declared a != b: key, src, dst, weight."""
    key, grid, above = _support_parts(profile)
    against = above.select(key, F.col("dst").alias("a"), F.col("src").alias("b"),
                           F.col("weight").alias("b_above_a"))
    return (grid.join(against, [key, "a", "b"], "left")
            .select(key, F.col("a").alias("src"), F.col("b").alias("dst"),
                    (F.col("listed") - F.coalesce("b_above_a", F.lit(0))).alias("weight"))
            .where(F.col("weight") > 0))


def pairwise_unranked(profile: Profile) -> DataFrame:
    """Weight of ballots listing a and omitting declared b, when positive: key, src, dst, weight."""
    key, grid, above = _support_parts(profile)
    a_b = above.select(key, F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("ab"))
    b_a = above.select(key, F.col("dst").alias("a"), F.col("src").alias("b"), F.col("weight").alias("ba"))
    both = F.coalesce("ab", F.lit(0)) + F.coalesce("ba", F.lit(0))
    return (grid.join(a_b, [key, "a", "b"], "left").join(b_a, [key, "a", "b"], "left")
            .select(key, F.col("a").alias("src"), F.col("b").alias("dst"),
                    (F.col("listed") - both).alias("weight"))
            .where(F.col("weight") > 0))
