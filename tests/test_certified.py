"""Results of closed elections, published from a stream that is stopped and started again."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from prefspark.sources.tables import ElectionData
from prefspark.streaming.certified import certify_results, running_totals

BALLOT = "ballot_id long, election_id long, weight long, ranking array<long>, cast_at timestamp, received_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def test_results_come_out_at_closing_time_and_are_corrected(spark):
    elections = spark.createDataFrame([(1, "soc", day(3)), (2, " SOI", day(9)), (3, "soi", day(2)), (4, "pwg", day(2))],
                                      "election_id long, ballot_format string, closed_at timestamp")
    candidates = spark.createDataFrame([(e, c, None) for e in (1, 2, 3, 4) for c in (1, 2, 3)],
                                       "election_id long, candidate_id long, name string")
    folder, arriving = tempfile.mkdtemp(prefix="certified-"), tempfile.mkdtemp(prefix="arriving-")

    def arrive(*ballots: tuple) -> dict:
        rows = [(b, e, w, r, None, day(at)) for b, e, w, r, at in ballots]
        spark.createDataFrame(rows, BALLOT).coalesce(1).write.mode("append").parquet(arriving)
        return results(close_all=False)

    def results(close_all: bool) -> dict:
        data = ElectionData(elections, candidates, spark.read.schema(BALLOT).parquet(arriving), None)
        rows = certify_results(spark, data, arriving, folder, close_all=close_all).collect()
        assert len(rows) == len({r["election_id"] for r in rows})
        return {r["election_id"]: tuple(r)[1:] for r in rows}

    assert arrive((1, 1, 2, [2, 1, 3], 1), (2, 2, 1, [3], 1)) == {}
    # The clock passes the end of elections 1 and 3. Late, repeated and invalid ballots do not count.
    closed = arrive((3, 1, 9, [3, 1, 2], 4), (1, 1, 2, [2, 1, 3], 1), (4, 1, 5, [7], 2), (5, 1, 0, [1, 1, 2], 2))
    assert closed == {1: (2, 2, 2, 6), 3: (0, 0, None, None)}
    # A timely ballot that is read late corrects the result; election 2 stays open.
    corrected = arrive((6, 1, 3, [1, 2, 3], 2))
    assert corrected == {1: (3, 5, 1, 13), 3: (0, 0, None, None)}
    everything = {**corrected, 2: (1, 1, 3, 1)}
    assert results(close_all=True) == everything == results(close_all=True)
    # Ballots can still come after all elections were closed at once.
    assert arrive((7, 2, 4, [1, 3], 5)) == {**everything, 2: (2, 5, 1, 8)}


def test_ballots_of_an_election_are_counted_together(spark, data_root):
    data = ElectionData.from_folder(spark, f"{data_root}/sf0.001")
    plan = running_totals(data.ballots, data)._jdf.queryExecution().toString()
    assert "hashpartitioning(election_id" in plan and "_share" in plan
