"""Jobs over the election service tables: scores, graphs and winners of every election.

Each function takes an :class:`ElectionData` and returns a lazy DataFrame; the
caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ALL_FORMATS, COMPLETE, INCOMPLETE, RANKED_FORMATS
from ..operators import graph as G
from ..operators import pairwise as P
from ..operators import positional as R
from ..operators import winners as W
from ..operators.joins import DEFAULT_TUNING, JoinTuning
from ..operators.profile import Profile, election_profile, election_scope, scoped_candidates
from ..operators.validation import judged_pairwise_counts, valid_ballots
from ..session import stored
from ..sources.tables import ElectionData

KEY = "election_id"
SCORE_COLUMNS = [KEY, "candidate_id", "name", "score"]
EDGE_COLUMNS = [KEY, "src", "dst", "weight"]


# ---------------------------------------------------------------- validation

def clean_ballots(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Each usable ballot once, ranking reduced to first occurrences."""
    return valid_ballots(data, RANKED_FORMATS, tuning,
                         ("ballot_id", "election_id", "weight", "ranking", "cast_at", "received_at"))


def ballot_positions(data: ElectionData) -> DataFrame:
    """One row per valid ballot and distinct candidate: pos and first raw index."""
    ballots = valid_ballots(data, columns=("election_id", "ballot_id", "weight", "ranking", "raw_ranking"))
    return (ballots.select(KEY, "ballot_id", "weight", "raw_ranking",
                           F.posexplode("ranking").alias("pos", "candidate_id"))
            .select(KEY, "ballot_id", "weight", "candidate_id", F.col("pos").cast("long").alias("pos"),
                    (F.array_position("raw_ranking", F.col("candidate_id")) - 1).alias("first_index")))


def pairwise_counts_graph(data: ElectionData) -> DataFrame:
    """Support graph of pwg elections from their valid submitted counts (repeats add up)."""
    return (judged_pairwise_counts(data).where(F.col("reason").isNull())
            .groupBy(KEY, "src", "dst").agg(F.sum("weight").alias("weight")))


def pairwise_count_rejects(data: ElectionData) -> DataFrame:
    """Invalid pairwise_counts rows with the first reason that applies."""
    return judged_pairwise_counts(data).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- ballot rules

def ranked_profile(data: ElectionData, formats=RANKED_FORMATS) -> Profile:
    return election_profile(data, formats)


def ballot_rule_scores(data: ElectionData, rule: str, formats) -> DataFrame:
    """Positional rule scores for every declared candidate of elections in ``formats``."""
    return R.rule_scores(ranked_profile(data, formats), rule)


def borda_complete(data):
    return ballot_rule_scores(data, "borda", (COMPLETE,))


def borda_incomplete(data):
    return ballot_rule_scores(data, "borda", (INCOMPLETE,))


def plurality_complete(data):
    return ballot_rule_scores(data, "plurality", (COMPLETE,))


def plurality_incomplete(data):
    return ballot_rule_scores(data, "plurality", (INCOMPLETE,))


def non_first_support(data):
    return ballot_rule_scores(data, "non_first_support", (COMPLETE,))


def anti_plurality_complete(data):
    return ballot_rule_scores(data, "anti_plurality", (COMPLETE,))


def anti_plurality_incomplete(data):
    return ballot_rule_scores(data, "anti_plurality", (INCOMPLETE,))


def borda_scores(data: ElectionData) -> DataFrame:
    """Borda scores of soc and soi elections together (each by its own definition, which coincide)."""
    return ballot_rule_scores(data, "borda", RANKED_FORMATS)


# ---------------------------------------------------------------- pairwise graphs

def pairwise_ranked(data: ElectionData) -> DataFrame:
    return P.ranked_pairs(ranked_profile(data).ballots, KEY).select(*EDGE_COLUMNS)


def pairwise_unranked(data: ElectionData) -> DataFrame:
    return P.pairwise_unranked(ranked_profile(data)).select(*EDGE_COLUMNS)


def pairwise_support(data: ElectionData) -> DataFrame:
    return P.pairwise_support(ranked_profile(data)).select(*EDGE_COLUMNS)


@dataclass(frozen=True)
class SupportGraph:
    """Support edges of every election (ballots for soc/soi, counts for pwg) and its vertices."""

    candidates: DataFrame  # election_id, candidate_id, name
    edges: DataFrame  # election_id, src, dst, weight
    sizes: DataFrame  # election_id, format, n_candidates


def validated(data: ElectionData) -> ElectionData:
    """``data`` with its valid ballots stored, for jobs that read them several times."""
    if data.kept is None:
        columns = (KEY, "ballot_id", "weight", "ranking", "n_candidates", "format")
        data = replace(data, kept=stored(valid_ballots(data, columns=columns), "kept-ballots"))
    return data


def counted(data: ElectionData) -> ElectionData:
    """``data`` with its valid ballots and support graphs stored."""
    data = validated(data)
    if data.support is None:
        data = replace(data, support=stored(support_graph(data).edges, "support"))
    return data


def support_graph(data: ElectionData) -> SupportGraph:
    scope = election_scope(data, ALL_FORMATS)
    if data.support is not None:
        return SupportGraph(scoped_candidates(data, scope), data.support, scope)
    edges = (P.pairwise_support(ranked_profile(data)).select(*EDGE_COLUMNS)
             .unionByName(pairwise_counts_graph(data).select(*EDGE_COLUMNS)))
    return SupportGraph(scoped_candidates(data, scope), edges, scope)


def pairwise_margins(data):
    return G.margins(support_graph(data).edges, KEY).select(*EDGE_COLUMNS)


def weak_dominance(data):
    return G.weak_dominance(support_graph(data).edges, KEY).select(*EDGE_COLUMNS)


def strict_dominance(data):
    return G.strict_dominance(support_graph(data).edges, KEY).select(*EDGE_COLUMNS)


def remove_scores(data: ElectionData) -> DataFrame:
    """Candidate vertices: one row per declared candidate, name trimmed, no score."""
    from ..operators.validation import declared_candidates
    return declared_candidates(data).select(KEY, "candidate_id", "name")


def weak_dominance_scored(data):
    g = support_graph(data)
    scores = G.net_support(g.candidates, g.edges, KEY)
    return G.scored_dominance(G.weak_dominance(g.edges, KEY), scores, KEY)


def strict_dominance_scored(data):
    g = support_graph(data)
    scores = G.net_support(g.candidates, g.edges, KEY)
    return G.scored_dominance(G.strict_dominance(g.edges, KEY), scores, KEY)


# ---------------------------------------------------------------- graph rules

def net_support(data):
    g = support_graph(data)
    return G.net_support(g.candidates, g.edges, KEY)


def degree_balance(data):
    g = support_graph(data)
    return G.degree_balance(g.candidates, g.edges, KEY)


def copeland(data):
    g = support_graph(data)
    return G.copeland(g.candidates, g.edges, KEY)


def simpson_scores(data):
    g = support_graph(data)
    return G.simpson(g.candidates, g.edges, g.sizes, KEY)


def simpson_scores_existing_edges(data):
    g = support_graph(data)
    return G.simpson_existing_edges(g.candidates, g.edges, KEY)


# ---------------------------------------------------------------- winners

def winner_from_scores(data):
    """Borda winner of every soc and soi election."""
    return W.top_candidate(borda_scores(data), KEY)


def winner_from_graph(data):
    """Net-support winner of every election."""
    return W.top_candidate(net_support(data), KEY)


def simpson_winner(data):
    return W.top_candidate(simpson_scores(data), KEY)


def copeland_winner(data):
    return W.top_candidate(copeland(data), KEY)


def tied_winners(data):
    return W.tied_leaders(copeland(data), KEY)


def standings(data):
    return W.standings(borda_scores(data), KEY).select(*SCORE_COLUMNS, "place")


def top_k_candidates(data, k: int = 3):
    return W.top_k(borda_scores(data), k, KEY)


def winning_margin(data):
    """Borda winner, runner-up and the gap between them, per soc and soi election."""
    top2 = W.top_k(borda_scores(data), 2, KEY)
    first = top2.where(F.col("position") == 1).select(
        KEY, F.col("candidate_id").alias("winner_id"), F.col("score").alias("winner_score"))
    second = top2.where(F.col("position") == 2).select(
        KEY, F.col("candidate_id").alias("runner_up_id"), F.col("score").alias("runner_up_score"))
    return (first.join(second, KEY, "left")
            .withColumn("margin", F.col("winner_score") - F.col("runner_up_score")))


def winners_all_rules(data: ElectionData) -> DataFrame:
    """Winner of every election under each rule: plurality, borda, anti_plurality, net_support,
    copeland and simpson. Ballot rules cover soc and soi elections; graph rules all elections.
    """
    data = counted(data)
    return rule_winners(ranked_profile(data), support_graph(data))


def rule_winners(profile: Profile, g: SupportGraph) -> DataFrame:
    """Winners under the three ballot rules of ``profile`` and the three graph rules of ``g``."""
    key = profile.key
    tallies = R.positional_tallies(profile)
    parts = []
    for rule in ("plurality", "borda", "anti_plurality"):
        scores = R.attach_scores(profile.candidates, tallies, key, R.RULE_COLUMNS[rule])
        parts.append(W.top_candidate(scores, key).withColumn("rule", F.lit(rule)))
    for rule, scores in (("net_support", G.net_support(g.candidates, g.edges, key)),
                         ("copeland", G.copeland(g.candidates, g.edges, key)),
                         ("simpson", G.simpson(g.candidates, g.edges, g.sizes, key))):
        parts.append(W.top_candidate(scores, key).withColumn("rule", F.lit(rule)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, "rule", "candidate_id", "name", "score")
