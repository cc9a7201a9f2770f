"""Jobs that need the valid ballots several times judge them only once."""

from __future__ import annotations

import pytest

from prefspark import jobs
from prefspark.operators.joins import JoinTuning
from prefspark.operators.validation import valid_ballots
from prefspark.sources.tables import ElectionData


@pytest.mark.parametrize("job", [jobs.winners_all_rules, jobs.schulze_winner, jobs.irv_transfer_table, jobs.voter_blocs])
def test_results_follow_from_stored_ballots(spark, data_root, job):
    read = job(spark, f"{data_root}/sf0.001").inputFiles()
    assert not [file for file in read if "/ballots.parquet" in file]


def test_a_large_election_is_dealt_out_without_reading_ballots_twice(spark):
    ballots = [(b % 1000, 1 if b % 1000 < 900 else 2, 1, [1, 2], None, None) for b in range(1500)]
    data = ElectionData(
        spark.createDataFrame([(1, "soc", None), (2, "soc", None)], "election_id long, ballot_format string, closed_at timestamp"),
        spark.createDataFrame([(e, c, "x") for e in (1, 2) for c in (1, 2)], "election_id long, candidate_id long, name string"),
        spark.createDataFrame(ballots, "ballot_id long, election_id long, weight long, ranking array<long>, "
                                       "cast_at timestamp, received_at timestamp"), None)
    kept = valid_ballots(data, tuning=JoinTuning(sample_fraction=1.0, hot_share=0.8))
    assert sorted(row["ballot_id"] for row in kept.collect()) == list(range(1000))
    plan = kept._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "hashpartitioning(election_id" in plan
