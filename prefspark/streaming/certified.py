"""Results that come out when an election closes, while ballots of all elections keep arriving.

The stream's clock is the latest arrival time that it has seen. Spark's state store keeps each
ballot once and the running Borda points of every candidate. A batch stores the totals that it
changed, by the day on which their election closes, so that publishing reads only the days of
the elections that are due. Each batch has its own folder in both tables, and a batch that is
repeated after a stop replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import RANKED_FORMATS, points_borda
from ..operators.joins import broadcast_small
from ..operators.validation import ballot_verdict, election_context
from ..sources.tables import ElectionData
from .ballots import _run, _use_rocksdb, ballot_stream, by_election

# Running totals. Rows without a candidate hold an election's ballots and weight, and the row
# without an election holds the stream's clock.
TOTALS = "election_id long, candidate_id long, n long, amount long, clock timestamp, step long, closes date"
RESULTS = "election_id long, n_ballots long, total_weight long, candidate_id long, score long, step long"


def running_totals(stream: DataFrame, data: ElectionData) -> DataFrame:
    """Totals of the valid ballots that arrived before their election closed, each ballot once."""
    judged = stream.join(broadcast_small(election_context(data)), "election_id", "left")
    reason = ballot_verdict(F.col("ranking"), F.col("weight"), F.col("format"), F.col("cands"))
    ballots = judged.select(
        "ballot_id", "election_id", "weight", F.array_distinct("ranking").alias("ranking"), "received_at",
        F.to_date("closed_at").alias("closes"),
        (reason.isNull() & F.col("format").isin(*RANKED_FORMATS) & (F.col("received_at") <= F.col("closed_at"))).alias("counts"),
    ).dropDuplicates(["ballot_id"])

    def entry(election, closes, candidate, amount):
        return F.struct(election.cast("long").alias("election_id"), closes.cast("date").alias("closes"),
                        candidate.cast("long").alias("candidate_id"), amount.cast("long").alias("amount"))

    none, election, closes = F.lit(None), F.col("election_id"), F.col("closes")
    places = F.transform("ranking", lambda c, i: entry(election, closes, c, points_borda(F.col("weight"), F.size("ranking"), i)))
    clock = F.array(entry(none, none, none, F.lit(0)))
    entries = F.when(F.col("counts"), F.concat(clock, F.array(entry(election, closes, none, F.col("weight"))), places)).otherwise(clock)
    return (by_election(ballots, data).select("received_at", F.inline(entries)).groupBy("election_id", "closes", "candidate_id")
            .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"), F.max("received_at").alias("clock")))


def latest(log: DataFrame, *keys: str) -> DataFrame:
    """Each key's row from the last step that wrote one."""
    values = [c for c in log.columns if c not in (*keys, "step")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "step").alias("row")).select(*keys, "row.*")


def publish(data: ElectionData, folder: str, step: int, now: dt.datetime | None) -> None:
    """Write the results of elections that closed by ``now`` (null: of all), and corrections of earlier ones."""
    spark = data.elections.sparkSession
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals").where(F.col("step") <= step)
    published = spark.read.schema(RESULTS).parquet(f"{folder}/results").where(F.col("step") < step).select("election_id").distinct()
    changed = totals.where((F.col("step") == step) & F.col("election_id").isNotNull()).select("election_id").distinct()
    closed = F.lit(True) if now is None else F.col("closed_at") <= F.lit(now)
    elections = (election_context(data).where(F.col("format").isin(*RANKED_FORMATS))
                 .select("election_id", F.to_date("closed_at").alias("closes"), closed.alias("closed"))
                 .join(published.withColumn("published", F.lit(True)), "election_id", "left")
                 .join(changed.withColumn("changed", F.lit(True)), "election_id", "left"))
    due = elections.where((F.col("published").isNull() & F.col("closed")) | (F.col("published") & F.col("changed")))
    due.select("election_id", "closes").write.mode("overwrite").parquet(f"{folder}/due/step={step}")
    due = spark.read.parquet(f"{folder}/due/step={step}")

    days = [row["closes"] for row in due.select("closes").distinct().collect()]
    current = latest(totals.where(F.col("closes").isin(days)).join(due.select("election_id"), "election_id", "left_semi")
                     .select("election_id", "candidate_id", "n", "amount", "step"), "election_id", "candidate_id")
    whole, listed = F.col("candidate_id").isNull(), F.col("candidate_id").isNotNull() & (F.col("amount") > 0)
    best = F.max(F.when(listed, F.struct("amount", (-F.col("candidate_id")).alias("minus_id"))))
    found = current.groupBy("election_id").agg(F.max(F.when(whole, F.col("n"))).alias("n"),
                                               F.max(F.when(whole, F.col("amount"))).alias("weight"), best.alias("best"))
    (due.join(found, "election_id", "left")
     .select("election_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_ballots"),
             F.coalesce("weight", F.lit(0).cast("long")).alias("total_weight"),
             (-F.col("best.minus_id")).alias("candidate_id"), F.col("best.amount").alias("score"))
     .write.mode("overwrite").parquet(f"{folder}/results/step={step}"))


def certify_results(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str,
                    max_files_per_trigger: int | None = None, close_all: bool = True) -> DataFrame:
    """Process all ballots that have arrived and return the published results, one row per election.

    A timely ballot that is read after its election's result came out corrects that result.
    ``close_all`` then publishes the elections that the stream's clock has not closed; leave
    it off while more ballots are to come.
    """
    _use_rocksdb(spark)
    spark.createDataFrame([], TOTALS).drop("step").write.mode("ignore").partitionBy("closes").parquet(f"{folder}/totals/step=-1")
    spark.createDataFrame([], RESULTS).drop("step").write.mode("ignore").parquet(f"{folder}/results/step=-1")

    def clock() -> tuple:
        log = spark.read.schema(TOTALS).parquet(f"{folder}/totals").where(F.col("closes").isNull())
        return log.agg(F.max("clock"), F.coalesce(F.max("step"), F.lit(-2))).first()

    def sink(batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id  # odd steps are left for closing all elections between two batches
        batch.write.mode("overwrite").partitionBy("closes").parquet(f"{folder}/totals/step={step}")
        now = clock()[0]
        if now is not None:
            publish(data, folder, step, now)

    stream = ballot_stream(spark, ballots_path, data.ballots.schema, max_files_per_trigger)
    _run(running_totals(stream, data), f"{folder}/_checkpoint", sink, "update")
    if close_all:
        publish(data, folder, clock()[1] + 1, None)
    return latest(spark.read.schema(RESULTS).parquet(f"{folder}/results"), "election_id")
