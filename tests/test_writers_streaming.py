"""Jobs that write tables or run streams: results equal the batch jobs and reruns change nothing."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from prefspark import jobs
from prefspark.operators.joins import JoinTuning, join_dimension
from prefspark.operators.validation import election_context
from prefspark.plans import elections as E
from prefspark.sources.tables import ElectionData
from prefspark.streaming import ballots as S

from .helpers import spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _same(a, b):
    assert spark_rows(a) == spark_rows(b.select(*a.columns))


@pytest.mark.parametrize("stream_job,batch_job", [
    ("streaming_ballot_ingest", "clean_ballots"),
    ("streaming_pairwise_support", "pairwise_support"),
])
def test_streams_equal_batch(spark, folder, stream_job, batch_job):
    first = spark_rows(getattr(jobs, stream_job)(spark, folder))
    assert first == spark_rows(getattr(jobs, batch_job)(spark, folder))
    assert spark_rows(getattr(jobs, stream_job)(spark, folder)) == first


@pytest.mark.parametrize("stream_job,rule", [("streaming_plurality_tally", "plurality"),
                                             ("streaming_borda_tally", "borda")])
def test_tallies_equal_batch_scores(spark, folder, stream_job, rule):
    data = ElectionData.from_folder(spark, folder)
    batch = (E.ballot_rule_scores(data, rule, ("soc", "soi")).where("score <> 0")
             .select("election_id", "candidate_id", "score"))
    got = getattr(jobs, stream_job)(spark, folder).where("score <> 0")
    assert spark_rows(got) == spark_rows(batch)


def test_turnout_windows(spark, folder):
    data = ElectionData.from_folder(spark, folder)
    got = jobs.streaming_turnout_windows(spark, folder)
    b = (data.ballots.join(data.elections.select("election_id"), "election_id", "left_semi")
         .where("cast_at is not null").dropDuplicates(["ballot_id"]))
    want = (b.groupBy("election_id", F.date_trunc("hour", "cast_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_ballots"),
                 F.sum(F.when(F.col("weight") >= 0, F.col("weight")).otherwise(0)).alias("total_weight")))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_split_join_path_matches_broadcast(spark, folder):
    """With broadcasting disabled, hot elections take the split path and nothing changes."""
    data = ElectionData.from_folder(spark, folder)
    ctx = election_context(data)
    tuning = JoinTuning(broadcast_rows=0, sample_fraction=1.0, hot_share=0.05, min_sample_rows=10)
    split = join_dimension(data.ballots, ctx, "election_id", "left", tuning)
    plain = data.ballots.join(ctx, "election_id", "left")
    _same(split.select("ballot_id", "election_id", "format", "n_candidates"),
          plain.select("ballot_id", "election_id", "format", "n_candidates"))
    kept = E.clean_ballots(data, tuning)
    _same(kept, E.clean_ballots(data))


def test_plans_stay_in_the_jvm(spark, folder):
    """Headline jobs use no Python evaluation and no cartesian products."""
    for name in ("borda_incomplete", "pairwise_support", "copeland", "smith_set", "elect_simpson_soi"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, f"{name} uses {node}"


def test_pairwise_stream_reads_each_ballot_once(spark, folder):
    """The stream keeps two states: the ballots seen and the pairs counted."""
    work = tempfile.mkdtemp(prefix="pairwise-stream-")
    S.pairwise_support_tally(spark, ElectionData.from_folder(spark, folder), f"{folder}/ballots.parquet", work)
    assert sorted(path.rsplit("/", 1)[1] for path in glob.glob(f"{work}/_checkpoint/state/*")) == ["0", "1"]
