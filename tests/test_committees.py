"""Committees, chances to win and spoilers against plain recounts of every small election."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement
from math import factorial, prod

import numpy as np
import pytest
from prefspark.plans import elections as E
from prefspark.plans import robustness as Rb
from prefspark.sources.tables import ElectionData

from .fixtures import fixture_data
from .test_runoff import _profiles


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [fixture_data(spark), ElectionData.from_folder(spark, f"{data_root}/sf0.001")]


def committee(cands, ballots, seats=3):
    """Round by round, one ballot after the other, with values in hundred-thousandths."""
    race, elected = set(cands), []
    pile = [[weight, 100_000, [c for c in ranking]] for weight, ranking in ballots if ranking]
    quota = (sum(b[0] for b in pile) // (seats + 1) + 1) * 100_000
    while race and len(elected) < seats:
        total, tops = dict.fromkeys(race, 0), []
        for weight, value, ranking in pile:
            tops.append(next((c for c in ranking if c in race), None))
            if tops[-1] is not None:
                total[tops[-1]] += weight * value
        order = sorted(race, key=lambda c: (-total[c], c))
        if len(race) <= seats - len(elected):
            return elected + order
        if total[order[0]] >= quota:
            for ballot, top in zip(pile, tops):
                if top == order[0]:
                    ballot[1] = ballot[1] * (total[top] - quota) // total[top]
            elected.append(order[0])
            race.remove(order[0])
        else:
            race.remove(min(race, key=lambda c: (total[c], -c)))
    return elected


def borda_winner(cands, ballots):
    score = dict.fromkeys(cands, 0)
    for weight, ranking in ballots:
        for at, c in enumerate(ranking):
            score[c] += weight * (len(ranking) - at)
    return min(cands, key=lambda c: (-score[c], c))


def chances(cands, ballots):
    """Exact chances to win, from every way to draw the voters."""
    ballots = [(w, r) for w, r in ballots if w > 0]
    voters = sum(w for w, _ in ballots)
    found = dict.fromkeys(cands, 0.0)
    for drawn in combinations_with_replacement(range(len(ballots)), voters):
        counts = [drawn.count(i) for i in range(len(ballots))]
        ways = factorial(voters) // prod(map(factorial, counts))
        found[borda_winner(cands, [(n, r) for n, (_, r) in zip(counts, ballots)])] += ways * prod(
            (w / voters) ** n for n, (w, _) in zip(counts, ballots))
    return found


def test_confidence_matches_exact_chances(spark, tables):
    t = dt.datetime(2026, 1, 1)  # elections made up for the test, one with empty ballots and one with none
    profiles = {1: [(1, [1, 2]), (1, []), (1, [2])], 2: [(3, [3, 1]), (2, [1, 2, 3]), (2, [2])], 3: [],
                4: [(10 ** 9, [2, 3, 1]), (5, [1])], 5: [(1, []), (1, [3])]}
    ballots = [(10 * e + i, e, w, r, t, t) for e, rows in profiles.items() for i, (w, r) in enumerate(rows)]
    data = ElectionData(
        spark.createDataFrame([(e, "", "soi", 3, t, t) for e in profiles], tables[0].elections.schema),
        spark.createDataFrame([(e, c, "") for e in profiles for c in (1, 2, 3)], tables[0].candidates.schema),
        spark.createDataFrame(ballots, tables[0].ballots.schema), tables[0].pairwise_counts)
    got = {}
    for r in Rb.winner_confidence(data).collect():
        got.setdefault(r["election_id"], {})[r["candidate_id"]] = r["win_share"]
    for e, rows in profiles.items():
        want = {1: 0.0, 2: 1.0, 3: 0.0} if e == 4 else chances((1, 2, 3), rows)
        assert got[e] == pytest.approx(want, abs=0.04) and sum(got[e].values()) == pytest.approx(1)


def test_confidence_from_sums_agrees_with_redraws(tables):
    """The poll with most ballots, by its sums of points and by drawn counts of orders."""
    data = tables[1]
    poll = data.ballots.groupBy("election_id").count().orderBy("count", ascending=False).first()[0]
    data = ElectionData(*(table.where(f"election_id = {poll}") for table in (
        data.elections, data.candidates, data.ballots, data.pairwise_counts)))
    drawn, summed = ({r["candidate_id"]: r["win_share"] for r in Rb.winner_confidence(data, task_cells=cells).collect()}
                     for cells in (10 ** 9, 0))
    assert summed == pytest.approx(drawn, abs=0.06)


def rule_winners(cands, ballots, support):
    """Winner under each rule, from full scores of the candidates given."""
    n = lambda a, b: support.get((a, b), 0)
    scores = {"net_support": {a: sum(n(a, b) - n(b, a) for b in cands if b != a) for a in cands},
              "copeland": {a: sum((n(a, b) > n(b, a)) - (n(a, b) < n(b, a)) for b in cands) for a in cands},
              "simpson": {a: min((n(a, b) for b in cands if b != a), default=0) for a in cands}}
    if ballots is not None:
        for rule in Rb.RULES[:3]:
            scores[rule] = dict.fromkeys(cands, 0)
        for weight, ranking in ballots:
            ranking = [c for c in ranking if c in cands]
            for at, c in enumerate(ranking):
                scores["plurality"][c] += weight * (at == 0)
                scores["borda"][c] += weight * (len(ranking) - at)
                scores["anti_plurality"][c] += weight * (at < len(cands) - 1)
    return {rule: min(cands, key=lambda c: (-score[c], c)) for rule, score in scores.items()}


def test_spoilers_match_elections_held_again(tables):
    for data in tables:
        _, ballots = _profiles(data)
        graph = E.support_graph(data)
        ranked = {r["election_id"] for r in graph.sizes.where("format != 'pwg'").collect()}
        cands, support = {}, {}
        for r in graph.candidates.collect():
            cands.setdefault(r["election_id"], set()).add(r["candidate_id"])
        for r in graph.edges.collect():
            support.setdefault(r["election_id"], {})[r["src"], r["dst"]] = r["weight"]
        want = set()
        for e, ids in cands.items():
            votes = ballots.get(e, []) if e in ranked else None
            before = rule_winners(ids, votes, support.get(e, {}))
            for c in ids if len(ids) > 1 else ():
                for rule, winner in rule_winners(ids - {c}, votes, support.get(e, {})).items():
                    if c != before[rule] != winner:
                        want.add((e, rule, c, before[rule], winner))
        got = [tuple(r) for r in Rb.spoiler_report(data).collect()]
        assert len(got) == len(set(got)) and set(got) == want
        assert want or data is not tables[1]


def test_only_close_races_are_drawn():
    """Candidates far behind need no draws, and orders that differ only in their places are one."""
    points = np.array([[4.0, 3, 2, 1], [3, 4, 2, 1], [4, 3, 1, 2], [3, 4, 1, 2]])
    close, leads, voters = Rb.close_race(points, np.array([300, 290, 200, 205]))
    assert close.tolist() == [0, 1] and leads.tolist() == [[0, -1], [0, 1]] and voters.tolist() == [500, 495]
    close, _, _ = Rb.close_race(points, np.array([900, 100, 900, 100]))
    assert close.tolist() == [0]
