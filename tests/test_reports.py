"""Reports on small made-up elections: exact counts, case folding, republishing and odd archive headers."""

from __future__ import annotations

import pytest

from prefspark.plans import reports as R
from prefspark.sources.preflib import PreflibArchive
from prefspark.sources.tables import ElectionData

from .fixtures import fixture_data


@pytest.fixture(scope="module")
def data(spark):
    return fixture_data(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_distinct_orders_and_medians(data):
    assert rows(R.approx_distinct_orders(data)) == rows(R.profile_summary(data).select("election_id", "distinct_orders"))
    medians = {(e, c): m for e, c, m in rows(R.approx_median_position(data))}
    assert [medians[1, c] for c in (1, 2, 3, 4)] == [3, 1, 1, 2]
    assert (5, [1, 2], 1) in rows(R.approx_frequent_orders(data))


def test_names_are_compared_by_case_folding(spark, data):
    names = ["Straße", "STRASSE", "kızıl", "kizil", " Ünal", "üNAL\t", None]
    cands = spark.createDataFrame([(1, k, n) for k, n in enumerate(names)], "election_id long, candidate_id long, name string")
    found = R.validate_candidates(ElectionData(data.elections, cands, data.ballots, data.pairwise_counts))
    assert rows(found) == [(1, k, "duplicate_name") for k in (0, 1, 4, 5)] + [(1, 6, "missing_name")]


def test_a_header_that_declares_too_much_only_spoils_its_file(spark):
    lines = {"a.soc": ["2", "1,A", "2,B", "1,1,1", "1,1,2"], "b.soc": ["3000000000", "1,A", "1,1,1", "1,1"]}
    table = spark.createDataFrame([(f, k, t) for f, ls in lines.items() for k, t in enumerate(ls)],
                                  "file_path string, line_no long, line string")
    assert [r.file_path for r in PreflibArchive(table).valid_files.collect()] == ["a.soc"]
