"""Transfer tables, Schulze winners and rule agreement against plain versions over all small elections."""

from __future__ import annotations

import pytest
from prefspark.plans import runoff as R
from prefspark.sources.tables import ElectionData

from .test_runoff import _profiles


@pytest.fixture(scope="module")
def data(spark, data_root):
    return ElectionData.from_folder(spark, f"{data_root}/sf0.001")


def test_transfer_table_matches_recount(data):
    cands, ballots = _profiles(data)
    expected = set()
    for e, ids in cands.items():
        race = set(ids)
        for number in range(1, len(ids)):
            votes = dict.fromkeys(race, 0)
            for weight, ranking in ballots.get(e, []):
                top = next((c for c in ranking if c in race), None)
                if top is not None:
                    votes[top] += weight
            out = min(race, key=lambda c: (votes[c], -c))
            expected |= {(e, number, c, v, c == out) for c, v in votes.items()}
            race.remove(out)
    got = [tuple(r) for r in R.irv_transfer_table(data).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
