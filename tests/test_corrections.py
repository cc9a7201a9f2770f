"""Tallies with corrected and withdrawn ballots equal a plain recount, whatever the order of batches."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

from prefspark.plans.corrections import TallyStore
from prefspark.sources.tables import ElectionData

CANDIDATES = {1: [1, 2, 3, 4], 2: [5, 6, 7]}


def small_data(spark) -> ElectionData:
    elections = spark.createDataFrame([(1, " SOC"), (2, "soi"), (3, "pwg")], "election_id long, ballot_format string").selectExpr(
        "*", "timestamp'2024-01-01' AS closed_at")
    candidates = spark.createDataFrame([(e, c, "x") for e, ids in CANDIDATES.items() for c in ids] * 2,
                                       "election_id long, candidate_id long, name string")
    return ElectionData(elections, candidates, None, None)


def made_up_changes(seed: int) -> list[tuple]:
    """Versions of 60 invented ballots, some of them invalid, withdrawn or moved to the other election."""
    draw, rows = random.Random(seed), []
    for ballot in range(60):
        for version in range(1, draw.randint(1, 4) + 1):
            election = draw.choice([1, 1, 2, 3, 9])
            ids = CANDIDATES.get(election, [1])
            ranking = draw.choice([None, [], [99], [ids[0], None]] + [draw.choices(ids, k=3) for _ in range(12)])
            rows.append((ballot, version, election, draw.choice([None, -1, 0, 1, 2, 3, 4_000_000_000]), ranking, draw.random() < 0.1))
    return rows


def recount(changes: list[tuple]) -> list[tuple]:
    scores, firsts = Counter(), Counter()
    for _, _, election, weight, ranking, withdrawn in {row[0]: row for row in sorted(changes, key=lambda r: r[:2])}.values():
        ids = CANDIDATES.get(election)
        if withdrawn or not ids or weight is None or weight < 0 or ranking is None or not set(ranking) <= set(ids):
            continue
        order = list(dict.fromkeys(ranking))
        for place, c in enumerate(order):
            scores[election, c] += weight * (len(order) - place)
            firsts[election, c] += weight * (place == 0)
    return sorted((e, c, scores[e, c], firsts[e, c]) for e, ids in CANDIDATES.items() for c in ids)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_batches_equals_a_recount(spark, seed):
    data, changes, draw = small_data(spark), made_up_changes(seed), random.Random(seed)
    batches = {b: [] for b in range(5)}
    for row in changes:
        batches[draw.randrange(5)].append(row)
    order = draw.sample(range(5), 5)
    store = TallyStore(tempfile.mkdtemp(prefix="tallies-"), parts=3, merge_after=2)
    seen = []
    for batch in [*order, order[1], order[4]]:
        store.apply(data, spark.createDataFrame(batches[batch], "ballot_id long, version int, election_id long, weight long, "
                                                "ranking array<long>, withdrawn boolean"), batch)
        seen += batches[batch]
        if batch in order[2:]:
            assert sorted(map(tuple, store.scores(data).collect())) == recount(seen)
    # The same changes under a new number change nothing either.
    store.apply(data, spark.createDataFrame(changes, "ballot_id long, version int, election_id long, weight long, "
                                            "ranking array<long>, withdrawn boolean"), 77)
    assert sorted(map(tuple, store.scores(data).collect())) == recount(changes)


def test_an_empty_store_has_zero_scores(spark):
    rows = TallyStore(tempfile.mkdtemp(prefix="tallies-")).scores(small_data(spark)).collect()
    assert len(rows) == 7 and {(r["score"], r["first_votes"]) for r in rows} == {(0, 0)}
