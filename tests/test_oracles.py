"""Every job with reference SQL must return exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from prefspark import jobs
from prefspark.plans.oracles import ORACLE_SQL

from .helpers import assert_same, duck_rows

# Jobs that write tables or run streams are covered in their own tests.
SKIP = {"publish_results", "streaming_ballot_ingest"}
NAMES = sorted(n for n in ORACLE_SQL if n not in SKIP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, path)
    want = duck_rows(path, ORACLE_SQL[name])
    assert_same(got, want, f"{name}@{folder}")
