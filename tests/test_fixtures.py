"""Scores, graphs and winners of small hand-checked elections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prefspark.functions.columns import RANKED_FORMATS
from prefspark.operators import graph as G
from prefspark.operators.validation import rejected_ballots
from prefspark.plans import elections as E
from prefspark.plans import reports as Rp

from .fixtures import EXPECTED, PROFILES, SUPPORT, WEAK, fixture_data


@pytest.fixture(scope="module")
def data(spark):
    return fixture_data(spark)


def _by_election(df):
    out = {}
    for r in df.orderBy("election_id", "candidate_id").collect():
        out.setdefault(r["election_id"], []).append(r["score"])
    return out


def _edges(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["election_id"], set()).add((r["src"], r["dst"], r["weight"]))
    return out


@pytest.mark.parametrize("rule", ["plurality", "borda", "anti_plurality", "non_first_support"])
def test_ballot_rules(data, rule):
    assert _by_election(E.ballot_rule_scores(data, rule, RANKED_FORMATS)) == EXPECTED[rule]


@pytest.mark.parametrize("rule,fn", [("net_support", E.net_support), ("copeland", E.copeland),
                                     ("simpson", E.simpson_scores), ("degree_balance", E.degree_balance)])
def test_graph_rules(data, rule, fn):
    assert _by_election(fn(data)) == EXPECTED[rule]


def test_support_and_dominance(data):
    support = _edges(E.pairwise_support(data))
    for eid, edges in SUPPORT.items():
        assert support[eid] == edges
    weak = _edges(E.weak_dominance(data))
    strict = _edges(E.strict_dominance(data))
    for eid, edges in WEAK.items():
        assert weak[eid] == edges
        assert strict.get(eid, set()) == {e for e in edges if e[2] > 0}


def test_ranked_plus_unranked_is_support(data):
    ranked, unranked, support = (_edges(f(data)) for f in (E.pairwise_ranked, E.pairwise_unranked,
                                                           E.pairwise_support))
    for eid in support:
        total = {}
        for src, dst, w in ranked.get(eid, set()) | unranked.get(eid, set()):
            total[(src, dst)] = total.get((src, dst), 0) + w
        assert {(s, d, w) for (s, d), w in total.items()} == support[eid]


def test_pairwise_counts_graph_sums_valid_rows(data):
    assert _edges(E.pairwise_counts_graph(data))[8] == {(1, 2, 6), (1, 3, 4), (2, 1, 3), (2, 3, 7),
                                                        (3, 1, 5), (3, 2, 2)}


def test_rejections(data):
    reasons = {r["ballot_id"]: r["reason"] for r in rejected_ballots(data).collect()}
    assert reasons == {900: "undeclared_candidate", 901: "negative_weight", 902: "null_weight",
                       903: "null_candidate", 904: "null_ranking", 905: "wrong_format",
                       906: "unknown_election"}
    kept = E.clean_ballots(data)
    assert kept.where("ballot_id = 101").count() == 1
    assert kept.where("ballot_id = 907").count() == 1


def test_winners_break_ties_by_lowest_id(data):
    winners = {r["election_id"]: (r["candidate_id"], r["score"]) for r in E.copeland_winner(data).collect()}
    assert winners[1] == (2, 3) and winners[3] == (1, 0) and winners[5] == (1, 0)
    simpson = {r["election_id"]: r["candidate_id"] for r in E.simpson_winner(data).collect()}
    assert simpson[1] == 2 and simpson[7] == 1


def test_names_are_trimmed(data):
    names = {(r["election_id"], r["candidate_id"]): r["name"] for r in E.remove_scores(data).collect()}
    assert names[(1, 1)] == "A" and len(names) == sum(p[1] for p in PROFILES.values()) + 3


def test_ballot_positions_keep_first_raw_index(data):
    rows = E.ballot_positions(data).where("ballot_id = 114").orderBy("pos").collect()
    assert [(r["candidate_id"], r["pos"], r["first_index"]) for r in rows] == [(1, 0, 0), (2, 1, 1), (3, 2, 3)]


def test_condorcet_and_smith(data):
    cw = {r["election_id"]: r["candidate_id"] for r in Rp.condorcet_winner(data).collect()}
    assert cw.get(1) == 2 and 3 not in cw and 5 not in cw and cw.get(4) == 1
    smith = {}
    for r in Rp.smith_set(data).collect():
        smith.setdefault(r["election_id"], set()).add(r["candidate_id"])
    assert smith[1] == {2} and smith[3] == {1, 2, 3} and smith[5] == {1, 2} and smith[8] == {1, 2, 3}
    loser = {r["election_id"]: r["candidate_id"] for r in Rp.condorcet_loser(data).collect()}
    assert loser.get(1) == 1 and loser.get(4) == 3


def test_scored_dominance_carries_net_support(data):
    rows = E.strict_dominance_scored(data).where("election_id = 1").collect()
    net = dict(zip([1, 2, 3, 4], EXPECTED["net_support"][1]))
    for r in rows:
        assert r["src_score"] == net[r["src"]] and r["dst_score"] == net[r["dst"]] and r["margin"] > 0


def test_simpson_existing_edges_ignores_missing(data):
    got = {(r["election_id"], r["candidate_id"]): r["score"]
           for r in E.simpson_scores_existing_edges(data).where("election_id = 4").collect()}
    assert got == {(4, 1): 5, (4, 2): 5}


def test_margins_are_antisymmetric(data):
    m = {(r["election_id"], r["src"], r["dst"]): r["weight"] for r in E.pairwise_margins(data).collect()}
    assert all(m[(e, d, s)] == -w for (e, s, d), w in m.items())


def test_net_support_equals_borda_identity_on_complete_ballots(data):
    borda = EXPECTED["borda"]
    for eid in (1, 3, 4, 5, 7):
        n = PROFILES[eid][1]
        total = sum(w for w, _ in PROFILES[eid][2])
        assert EXPECTED["net_support"][eid] == [2 * b - (n + 1) * total for b in borda[eid]]


def test_graph_scores_sum_to_zero(data):
    for fn in (E.net_support, E.copeland, E.degree_balance):
        sums = fn(data).groupBy("election_id").agg(F.sum("score").alias("s")).collect()
        assert all(r["s"] == 0 for r in sums)
