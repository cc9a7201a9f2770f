"""Data-quality reports, profile summaries and Condorcet-style analyses of every election."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ALL_FORMATS, RANKED_FORMATS, clean_name, normalized_format
from ..operators import graph as G
from ..operators import pairwise as P
from ..operators import positional as R
from ..operators.joins import DEFAULT_TUNING, JoinTuning, join_dimension
from ..operators.profile import election_scope
from ..operators.validation import judged_ballots, valid_ballots
from ..sources.tables import ElectionData
from .elections import KEY, copeland, ranked_profile, support_graph

LONG_NAME_CHARS = 200  # names longer than this (after trimming) are flagged


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


# ---------------------------------------------------------------- data quality

def case_folded(name: Column) -> Column:
    """Full case folding, so that ``Straße`` equals ``STRASSE`` but dotless ``ı`` stays apart from ``i``.

    The second replacement also stands between the two conversions, which the optimizer
    would otherwise merge into one.
    """
    return F.lower(F.translate(F.upper(F.translate(name, "ı", "\ue000")), "\ue000", "ı"))


def validate_candidates(data: ElectionData) -> DataFrame:
    """Candidates whose name is missing, shared (ignoring case) within the election, or too long."""
    cands = (data.candidates.select(KEY, "candidate_id", clean_name("name").alias("name"))
             .dropDuplicates([KEY, "candidate_id"])
             .withColumn("folded", case_folded(F.col("name"))))
    shared = (cands.where(F.length("name") > 0)
              .groupBy(KEY, "folded").agg(F.count(F.lit(1)).alias("holders"))
              .where(F.col("holders") > 1))
    problem = (F.when(F.col("name").isNull() | (F.length("name") == 0), F.lit("missing_name"))
               .when(F.col("holders").isNotNull(), F.lit("duplicate_name"))
               .when(F.length("name") > LONG_NAME_CHARS, F.lit("long_name")))
    return (cands.join(shared, [KEY, "folded"], "left")
            .select(KEY, "candidate_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def _ballot_facts(data: ElectionData, tuning: JoinTuning) -> DataFrame:
    """One row per ballot_id of a known election: verdict, weight and lateness.

    Copies of a ballot are identical, so a distinct over these columns is exact
    and stays a hash aggregate.
    """
    judged = judged_ballots(data, tuning).where(F.col("format").isNotNull())
    return judged.select("ballot_id", KEY, "reason", "weight", "received_at", "closed_at").distinct()


def election_integrity_report(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Per election: declared vs. actual candidates and ballots kept, rejected, redelivered and late."""
    facts = _ballot_facts(data, tuning)
    counts = (facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_ballots"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.count(F.when(F.col("received_at") > F.col("closed_at"), 1)).alias("n_late")))
    rows = data.ballots.groupBy(KEY).agg(F.count(F.lit(1)).alias("ballot_rows"))
    n_cands = (data.candidates.select(KEY, "candidate_id").distinct()
               .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_candidates")))
    return (data.elections.select(KEY, normalized_format("ballot_format").alias("format"), "n_declared")
            .join(n_cands, KEY, "left").join(counts, KEY, "left").join(rows, KEY, "left")
            .select(KEY, "format", "n_declared", _zero("n_candidates"),
                    (F.col("n_declared") != F.coalesce("n_candidates", F.lit(0))).alias("count_mismatch"),
                    _zero("ballot_rows"), _zero("n_ballots"), _zero("n_valid"), _zero("n_rejected"),
                    (F.coalesce("ballot_rows", F.lit(0)) - F.coalesce("n_ballots", F.lit(0)))
                    .cast("long").alias("n_redelivered"),
                    _zero("n_late")))


def late_ballot_report(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Ballots received after their election closed, per election."""
    late = _ballot_facts(data, tuning).where(F.col("received_at") > F.col("closed_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("closed_at")).cast("long")
    return (late.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("weight"))), F.lit(0).cast("long"))
        .alias("late_weight"),
        F.max(F.floor(delay / F.lit(1_000_000)).cast("long")).alias("max_delay_seconds"),
        F.max("received_at").alias("last_received_at")))


# ---------------------------------------------------------------- profile views

def profile_summary(data: ElectionData) -> DataFrame:
    """Per soc/soi election: candidates, valid ballots, voters and distinct positive-weight orders."""
    profile = ranked_profile(data)
    b = profile.ballots
    totals = b.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_ballots"), F.sum("weight").alias("total_weight"))
    orders = (b.where(F.col("weight") > 0).groupBy(KEY, "ranking").agg(F.lit(1).alias("one"))
              .groupBy(KEY).agg(F.count(F.lit(1)).alias("distinct_orders")))
    return (profile.elections.select(KEY, "n_candidates")
            .join(totals, KEY, "left").join(orders, KEY, "left")
            .select(KEY, "n_candidates", _zero("n_ballots"), _zero("total_weight"), _zero("distinct_orders")))


def ranked_support(data: ElectionData) -> DataFrame:
    """Weight and number of valid ballots listing each declared candidate at all."""
    profile = ranked_profile(data)
    t = R.positional_tallies(profile).select(KEY, "candidate_id", "listed_weight", "listed_ballots")
    return (profile.candidates.select(KEY, "candidate_id").join(t, [KEY, "candidate_id"], "left")
            .select(KEY, "candidate_id", _zero("listed_weight"), _zero("listed_ballots"))
            .withColumn("never_listed", F.col("listed_ballots") == 0))


def compress_ballots(data: ElectionData) -> DataFrame:
    """Equal rankings of an election merged into one weighted order (empty and zero-weight kept)."""
    return (ranked_profile(data).ballots.groupBy(KEY, "ranking")
            .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n_ballots")))


def position_matrix(data: ElectionData) -> DataFrame:
    return R.position_matrix(ranked_profile(data))


def ballot_length_distribution(data: ElectionData) -> DataFrame:
    """Valid ballots and their weight by number of distinct candidates ranked."""
    return (ranked_profile(data).ballots
            .groupBy(KEY, F.size("ranking").cast("long").alias("k"))
            .agg(F.count(F.lit(1)).alias("n_ballots"), F.sum("weight").alias("weight")))


# ---------------------------------------------------------------- head to head

def head_to_head_matrix(data: ElectionData) -> DataFrame:
    """Every ordered pair of distinct declared candidates with N both ways, margin and outcome."""
    g = support_graph(data)
    grid = P.candidate_pairs(g.candidates.select(KEY, F.col("candidate_id").alias("a")),
                             g.candidates.select(KEY, F.col("candidate_id").alias("b")), KEY, g.sizes)
    e = g.edges
    fwd = e.select(KEY, F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("n_for"))
    bwd = e.select(KEY, F.col("dst").alias("a"), F.col("src").alias("b"), F.col("weight").alias("n_against"))
    m = F.col("n_for") - F.col("n_against")
    return (grid.join(fwd, [KEY, "a", "b"], "left").join(bwd, [KEY, "a", "b"], "left")
            .select(KEY, "a", "b", _zero("n_for"), _zero("n_against"))
            .withColumn("margin", m)
            .withColumn("outcome", F.when(m > 0, "win").when(m < 0, "loss").otherwise("tie")))


def _copeland_with_sizes(data: ElectionData) -> DataFrame:
    sizes = election_scope(data, ALL_FORMATS).select(KEY, "n_candidates")
    return copeland(data).join(sizes, KEY)


def condorcet_winner(data: ElectionData) -> DataFrame:
    """The candidate beating every other declared candidate by margin (Copeland score n - 1)."""
    c = _copeland_with_sizes(data)
    return c.where(F.col("score") == F.col("n_candidates") - 1).select(KEY, "candidate_id", "name")


def condorcet_loser(data: ElectionData) -> DataFrame:
    """The candidate losing to every other declared candidate (elections with two or more)."""
    c = _copeland_with_sizes(data)
    return (c.where((F.col("n_candidates") >= 2) & (F.col("score") == -(F.col("n_candidates") - 1)))
            .select(KEY, "candidate_id", "name"))


def smith_set(data: ElectionData) -> DataFrame:
    """Smallest non-empty set of candidates that each beat every outsider by margin.

    Its members have the highest Copeland scores. Wins and losses among the first ``m``
    candidates cancel out, so their scores add up to ``m * (n - m)`` exactly when each of
    them beats every candidate after them. The smallest such ``m`` is the set's size.
    """
    order = Window.partitionBy(KEY).orderBy(F.desc("score"), F.asc("candidate_id"))
    m, n = F.col("m"), F.col("n_candidates")
    ranked = (_copeland_with_sizes(data).withColumn("m", F.row_number().over(order).cast("long"))
              .withColumn("total", F.sum("score").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    closed = F.when(F.col("total") == m * (n - m), m)
    return (ranked.withColumn("set_size", F.min(closed).over(Window.partitionBy(KEY)))
            .where(m <= F.col("set_size")).select(KEY, "candidate_id", "set_size"))


# ---------------------------------------------------------------- sketches

def approx_distinct_orders(data: ElectionData) -> DataFrame:
    """Distinct positive-weight rankings per soc/soi election.

    The count is exact: partial aggregates merge equal rankings before the shuffle, so it
    costs about as much as a sketch, whose hash collisions would show in small elections.
    """
    return profile_summary(data).select(KEY, F.col("distinct_orders").alias("estimated_orders"))


def approx_median_position(data: ElectionData) -> DataFrame:
    """Weighted median position of every listed candidate, from the position histogram.

    The histogram has at most n positions per candidate, so the median is taken
    exactly from it without ever sorting ballots.
    """
    profile = ranked_profile(data)
    hist = (R.ballot_positions(profile.ballots.where(F.col("weight") > 0), KEY)
            .groupBy(KEY, "candidate_id", "pos").agg(F.sum("weight").alias("w")))
    by_pos = Window.partitionBy(KEY, "candidate_id").orderBy("pos")
    cum = (hist.withColumn("le", F.sum("w").over(by_pos.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("w").over(Window.partitionBy(KEY, "candidate_id"))))
    return (cum.where(2 * F.col("le") >= F.col("total"))
            .groupBy(KEY, "candidate_id").agg(F.min("pos").alias("median_pos")))


def approx_frequent_orders(data: ElectionData, support: float = 0.01) -> DataFrame:
    """Rankings carrying at least ``support`` of their election's positive weight, with weights.

    The per-ranking sums are partial-aggregated before the shuffle, so a popular
    order in a huge election costs one row per map task.
    """
    b = ranked_profile(data).ballots.where(F.col("weight") > 0)
    per_order = b.groupBy(KEY, "ranking").agg(F.sum("weight").alias("est_weight"))
    totals = b.groupBy(KEY).agg(F.sum("weight").alias("total"))
    return (join_dimension(per_order, totals, KEY, "inner")
            .where(F.col("est_weight") >= F.lit(support) * F.col("total"))
            .select(KEY, "ranking", "est_weight"))


def clean_ballot_tables(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING):
    """(kept, rejected): the clean ballot table and the quarantine with reasons."""
    kept = valid_ballots(data, RANKED_FORMATS, tuning, ("ballot_id", KEY, "weight", "ranking", "cast_at", "received_at"))
    rejected = (judged_ballots(data, tuning).where(F.col("reason").isNotNull())
                .select("ballot_id", KEY, "reason").distinct())
    return kept, rejected
