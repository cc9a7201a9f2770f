"""Consensus rankings against all permutations, and blocs of voters against their definition."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from prefspark.plans import consensus as Cs
from prefspark.plans import elections as E
from prefspark.plans import reports as Rp
from prefspark.sources.tables import ElectionData

from .fixtures import fixture_data


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [fixture_data(spark), ElectionData.from_folder(spark, f"{data_root}/sf0.001"),
            ElectionData.from_folder(spark, f"{data_root}/odd")]


def least_possible(against):
    """A bound that no ranking goes below: the smaller side of each pair, and cycles that cost more.

    Cycles of three share no pair; each one goes against at least its smallest margin.
    """
    margin = against - against.T
    bound, free = int(np.minimum(against, against.T).sum()) // 2, np.ones(against.shape, dtype=bool)
    cycles = [(min(margin[b, a], margin[c, b], margin[a, c]), a, b, c) for a, b, c in permutations(range(len(margin)), 3)
              if a < b and a < c and margin[b, a] > 0 and margin[c, b] > 0 and margin[a, c] > 0]
    for gain, a, b, c in sorted(cycles, reverse=True):
        pairs = ((a, b), (b, c), (a, c))
        if all(free[p] and free[p[::-1]] for p in pairs):
            bound += int(gain)
            for p in pairs:
                free[p] = False
    return bound


def test_small_rankings_are_the_best_of_all():
    draw = np.random.default_rng(5)
    for n in (1, 2, 3, 5, 6, 7):
        for _ in range(8):
            against = draw.integers(0, 6, (n, n))  # few values, so that many rankings tie
            best = min((Cs.disagreement(against, np.array(p)), p) for p in permutations(range(n)))
            assert Cs.consensus(np.arange(n) * 3, against, 5, 1) == ([3 * c for c in best[1]], best[0])
            tiers = [np.sort(t) for t in Cs.tiers(against)]  # ranking tier by tier is as good
            order = np.concatenate([t[Cs.best_order(against[np.ix_(t, t)])] for t in tiers])
            assert Cs.disagreement(against, order) == best[0]


def test_search_finds_the_best_order_of_twelve():
    draw = np.random.default_rng(6)
    for _ in range(5):
        against = draw.integers(0, 1000, (12, 12))
        assert Cs.disagreement(against, np.array(Cs.searched_order(against, 50, 1))) == Cs.disagreement(
            against, np.array(Cs.best_order(against)))


def test_consensus_of_every_election(tables):
    for data in tables[:2]:
        support, cands = defaultdict(dict), defaultdict(list)
        graph = E.support_graph(data)
        for r in graph.edges.collect():
            support[r["election_id"]][r["src"], r["dst"]] = r["weight"]
        for r in graph.candidates.collect():
            cands[r["election_id"]].append(r["candidate_id"])
        got = {r["election_id"]: r for r in Cs.kemeny_young(data).collect()}
        assert set(got) == set(cands)
        for e, row in got.items():
            ranking = row["ranking"]
            assert sorted(ranking) == sorted(cands[e])
            against = np.array([[support[e].get((b, a), 0) for b in ranking] for a in ranking])
            order = np.arange(len(ranking))
            assert row["disagreement"] == Cs.disagreement(against, order)
            if len(ranking) > Cs.EXACT_SIZE:
                assert row["disagreement"] <= 1.01 * least_possible(against)
                for at in order:
                    for to in order:
                        assert Cs.disagreement(against, np.insert(np.delete(order, at), to, at)) >= row["disagreement"]
        for r in Rp.condorcet_winner(data).collect():
            assert got[r["election_id"]]["ranking"][0] == r["candidate_id"]
        for r in Rp.condorcet_loser(data).collect():
            assert got[r["election_id"]]["ranking"][-1] == r["candidate_id"]


def test_small_elections_are_ranked_tier_by_tier(monkeypatch):
    """Only candidates that do not all beat the later ones need to be compared in every order."""
    sizes, best_order = [], Cs.best_order
    monkeypatch.setattr(Cs, "best_order", lambda part: sizes.append(len(part)) or best_order(part))
    against = np.tril(np.full((12, 12), 5), -1)
    against[0, 2], against[2, 0] = 5, 0  # 0 beats 1, 1 beats 2, and 2 beats 0
    ranking, cost = Cs.consensus(np.arange(12), against, 10, 1)
    assert (ranking, cost) == ([0, 1, 2, *range(3, 12)], 5) and sorted(sizes) == [1] * 9 + [3]
