"""Lead history against a replay of the ballots, moment by moment."""

from __future__ import annotations

from collections import defaultdict

import pytest

from prefspark.operators.validation import valid_ballots
from prefspark.plans.history import lead_history
from prefspark.sources.tables import ElectionData

from .fixtures import fixture_data


def replay(ballots):
    """Stretches (from, until, leader, weight cast, weight for the leader) of one election."""
    votes, stretches = defaultdict(int), []
    for moment in sorted({b["received_at"] for b in ballots}):
        for b in ballots:
            if b["received_at"] == moment:
                votes[b["ranking"][0]] += b["weight"]
        leader = min(votes, key=lambda c: (-votes[c], c))
        if not stretches or stretches[-1][1] != leader:
            stretches.append((moment, leader))
    out = []
    for (start, leader), end in zip(stretches, [s for s, _ in stretches[1:]] + [None]):
        cast = [b for b in ballots if b["cast_at"] and b["cast_at"] >= start and (end is None or b["cast_at"] < end)]
        out.append((start, end, leader, sum(b["weight"] for b in cast), sum(b["weight"] for b in cast if b["ranking"][0] == leader)))
    return out


@pytest.mark.parametrize("bucket_ballots", [60, 100_000])
def test_history_matches_replay(spark, data_root, bucket_ballots):
    for data in (fixture_data(spark), ElectionData.from_folder(spark, f"{data_root}/sf0.001")):
        ballots = defaultdict(list)
        for b in valid_ballots(data).where("weight > 0 and size(ranking) > 0").collect():
            ballots[b["election_id"]].append(b)
        got = defaultdict(list)
        for r in sorted(lead_history(data, bucket_ballots).collect(), key=lambda r: (r["election_id"], r["led_from"])):
            got[r["election_id"]].append(tuple(r)[1:])
        assert set(got) == set(ballots)
        for election, rows in ballots.items():
            if len(rows) < 800:
                assert got[election] == replay(rows)
