"""Validation of raw ballots and pairwise counts against elections and candidates.

A ballot row is checked against its election's format and declared candidate
set. The checks are row-local once the election's attributes are attached, and
copies of a ballot are equal, so the verdict is taken before de-duplication:
only kept rows are shuffled, already in their cleaned form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PAIRWISE, RANKED_FORMATS, clean_name, normalized_format
from ..sources.tables import ElectionData
from .joins import DEFAULT_TUNING, JoinTuning, hot_keys, join_dimension, joined_parts

# Rejection reasons of a ballot, in the order they are checked.
BALLOT_REASONS = ("unknown_election", "wrong_format", "null_weight", "negative_weight",
                  "null_ranking", "null_candidate", "undeclared_candidate")

# Rejection reasons of a pairwise-count row, in the order they are checked.
PAIRWISE_REASONS = ("unknown_election", "wrong_format", "null_weight", "negative_weight",
                    "same_candidate", "undeclared_candidate")


def declared_candidates(data: ElectionData) -> DataFrame:
    """One row per distinct (election_id, candidate_id) with its cleaned name.

    Rows equal in the key are copies, so any copy's name is the name.
    """
    return (data.candidates
            .select("election_id", "candidate_id", clean_name("name").alias("name"))
            .dropDuplicates(["election_id", "candidate_id"]))


def election_context(data: ElectionData) -> DataFrame:
    """One row per election: format, closing time and its declared candidate ids.

    ``cands`` is the sorted array of declared ids (empty when none) and
    ``n_candidates`` its size. One row per election keeps this small enough to
    broadcast in most deployments; ``join_dimension`` handles the rest.
    """
    cand_sets = (data.candidates.select("election_id", "candidate_id")
                 .groupBy("election_id")
                 .agg(F.array_sort(F.collect_set("candidate_id")).alias("cands")))
    return (data.elections
            .select("election_id", normalized_format("ballot_format").alias("format"), "closed_at")
            .join(cand_sets, "election_id", "left")
            .select("election_id", "format", "closed_at",
                    F.coalesce("cands", F.array().cast("array<bigint>")).alias("cands"))
            .withColumn("n_candidates", F.size("cands").cast("long")))


def ballot_verdict(ranking: Column, weight: Column, fmt: Column, cands: Column) -> Column:
    """First rejection reason of a ballot, or null when it is kept."""
    return (F.when(fmt.isNull(), F.lit("unknown_election"))
            .when(fmt == PAIRWISE, F.lit("wrong_format"))
            .when(weight.isNull(), F.lit("null_weight"))
            .when(weight < 0, F.lit("negative_weight"))
            .when(ranking.isNull(), F.lit("null_ranking"))
            .when(F.exists(ranking, lambda x: x.isNull()), F.lit("null_candidate"))
            .when(F.size(F.array_except(ranking, cands)) > 0, F.lit("undeclared_candidate")))


def _judged(joined: DataFrame) -> DataFrame:
    return joined.select(
        "ballot_id", "election_id", "weight",
        F.array_distinct("ranking").alias("ranking"),
        F.col("ranking").alias("raw_ranking"),
        "cast_at", "received_at", "format", "closed_at", "n_candidates",
        ballot_verdict(F.col("ranking"), F.col("weight"), F.col("format"), F.col("cands")).alias("reason"),
    )


def judged_ballots(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Every ballot row with its election attributes and verdict (``reason`` null = kept).

    Copies are not yet removed. ``ranking`` is cleaned to first occurrences.
    """
    return _judged(join_dimension(data.ballots, election_context(data), "election_id", "left", tuning))


ELECTION_SHARES = 64  # tasks that the ballots of a large election are dealt to
BALLOT_COLUMNS = ("ballot_id", "election_id", "weight", "ranking", "cast_at", "received_at",
                  "format", "closed_at", "n_candidates")


def election_share(ballots: DataFrame, tuning: JoinTuning = DEFAULT_TUNING) -> Column:
    """Which of an election's tasks a ballot is dealt to: one of several in a large election, else 0."""
    large = hot_keys(ballots, "election_id", tuning)
    return F.when(F.col("election_id").isin(large), F.pmod(F.xxhash64("ballot_id"), F.lit(ELECTION_SHARES))).otherwise(0)


def valid_ballots(data: ElectionData, formats=RANKED_FORMATS, tuning: JoinTuning = DEFAULT_TUNING,
                  columns=BALLOT_COLUMNS) -> DataFrame:
    """Kept ballots, each ballot_id once, of elections whose format is in ``formats``.

    ``columns`` are those wanted, ballot_id and election_id among them: ``ranking`` has first
    occurrences only, ``raw_ranking`` is as stored, ``n_candidates`` are declared in the election.

    Rows sharing a ballot_id are identical copies, so a distinct over the columns removes
    them. For that, rows are brought together by election, a large one in several tasks.
    Counts per election then shrink to few rows before they are shuffled in turn.
    """
    share = election_share(data.ballots, tuning)
    parts = []
    for joined, by_election in joined_parts(data.ballots, election_context(data), "election_id", "left", tuning):
        kept = _judged(joined).where(F.col("reason").isNull() & F.col("format").isin(*formats)).select(*columns)
        if by_election:
            parts.append(kept.distinct())
        else:
            parts.append(kept.withColumn("_share", share).repartition("election_id", "_share").distinct().drop("_share"))
    return reduce(DataFrame.unionByName, parts)


def rejected_ballots(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Each rejected ballot_id once, with election_id and reason."""
    return (judged_ballots(data, tuning).where(F.col("reason").isNotNull())
            .select("ballot_id", "election_id", "reason").distinct())


def judged_pairwise_counts(data: ElectionData) -> DataFrame:
    """Every pairwise_counts row with the first reason that makes it unusable (null = valid)."""
    ctx = election_context(data).select("election_id", "format", "cands")
    joined = join_dimension(data.pairwise_counts, ctx, "election_id", "left")
    fmt, w, src, dst, cands = (F.col(c) for c in ("format", "weight", "src", "dst", "cands"))
    reason = (F.when(fmt.isNull(), F.lit("unknown_election"))
              .when(fmt != PAIRWISE, F.lit("wrong_format"))
              .when(w.isNull(), F.lit("null_weight"))
              .when(w < 0, F.lit("negative_weight"))
              .when(src == dst, F.lit("same_candidate"))
              .when(~F.array_contains(cands, src) | ~F.array_contains(cands, dst),
                    F.lit("undeclared_candidate")))
    return joined.select("election_id", "src", "dst", "weight", reason.alias("reason"))
