"""Structured Streaming jobs over arriving ballots.

Arriving ballot rows are validated against static election and candidate
tables (a stream-static join, broadcast while they are small), de-duplicated by ``ballot_id`` in the
state store (no watermark: a redelivered ballot counts once however late it
comes), and then tallied with stateful aggregations.

Sinks use ``foreachBatch`` and write each micro-batch into its own
``batch_id=<n>`` partition with overwrite, so a batch replayed after a restart
replaces its own output instead of appending it twice. Tallies are written as
an upsert log (changed rows per batch); the current state of a key is its row
from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import RANKED_FORMATS
from ..operators import pairwise as P
from ..operators.joins import broadcast_small
from ..operators.validation import ballot_verdict, election_context, election_share
from ..sources.tables import ElectionData

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ballot_stream(spark: SparkSession, ballots_path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ballots table read as a stream of files.

    ``ballots_path`` is a folder of arriving Parquet files, one file, or ``folder/pattern``
    where the last part is a file-name glob selecting the ballot files in it. A batch takes
    all files that have arrived unless ``max_files_per_trigger`` says less.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ballots_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(ballots_path)
    folder, _, pattern = ballots_path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def judged_stream(stream: DataFrame, data: ElectionData) -> DataFrame:
    """Stream rows with their verdict, each ballot_id once (state-store de-duplication)."""
    ctx = broadcast_small(election_context(data))
    return (stream.join(ctx, "election_id", "left")
            .select("ballot_id", "election_id", "weight",
                    F.array_distinct("ranking").alias("ranking"), "cast_at", "received_at",
                    "format", "n_candidates",
                    ballot_verdict(F.col("ranking"), F.col("weight"), F.col("format"), F.col("cands"))
                    .alias("reason"))
            .dropDuplicates(["ballot_id"]))


def by_election(stream: DataFrame, data: ElectionData) -> DataFrame:
    """Bring a stream's ballots together by election, a large one in several tasks.

    Removing copies spreads them by ballot_id, so that each task holds few ballots of an
    election. Brought together, their counts shrink to few rows before these are shuffled.
    """
    return stream.withColumn("_share", election_share(data.ballots)).repartition("election_id", "_share").drop("_share")


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, STATE_STORE)


def _run(query_df: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> None:
    q = (query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))
    return write


def ingest(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str) -> DataFrame:
    """Validate the ballot stream into ``clean`` and ``quarantine`` tables; return the clean table."""
    _use_rocksdb(spark)
    judged = judged_stream(ballot_stream(spark, ballots_path, data.ballots.schema), data)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.where(F.col("reason").isNull() & F.col("format").isin(*RANKED_FORMATS))
         .select("ballot_id", "election_id", "weight", "ranking", "cast_at", "received_at")
         .write.mode("overwrite").parquet(f"{folder}/clean/batch_id={batch_id}"))
        (batch.where(F.col("reason").isNotNull()).select("ballot_id", "election_id", "reason")
         .write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    _run(judged, f"{folder}/_checkpoint", sink)
    return (spark.read.parquet(f"{folder}/clean")
            .select("ballot_id", "election_id", "weight", "ranking", "cast_at", "received_at"))


def latest_state(log: DataFrame, keys: list) -> DataFrame:
    """Current value of each key in an upsert log: its row from the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def _tally(spark, data, ballots_path, folder, explode_fn, keys, aggs) -> DataFrame:
    _use_rocksdb(spark)
    judged = judged_stream(ballot_stream(spark, ballots_path, data.ballots.schema), data)
    valid = judged.where(F.col("reason").isNull() & F.col("format").isin(*RANKED_FORMATS))
    tallies = explode_fn(by_election(valid, data)).groupBy(*keys).agg(*aggs)
    _run(tallies, f"{folder}/_checkpoint", _batch_writer(f"{folder}/updates"), "update")
    return latest_state(spark.read.parquet(f"{folder}/updates"), keys)


def plurality_tally(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str) -> DataFrame:
    """Running weight of valid ballots ranking each candidate first."""
    def firsts(v):
        return v.where(F.size("ranking") > 0).select("election_id", F.col("ranking")[0].alias("candidate_id"),
                                                      "weight")
    return _tally(spark, data, ballots_path, folder, firsts, ["election_id", "candidate_id"],
                  [F.sum("weight").alias("score")])


def borda_tally(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str) -> DataFrame:
    """Running Borda points (first of k earns k, last earns 1) of every listed candidate."""
    def points(v):
        return (v.select("election_id", "weight", F.size("ranking").alias("k"),
                         F.posexplode("ranking").alias("pos", "candidate_id"))
                .select("election_id", "candidate_id",
                        (F.col("weight") * (F.col("k") - F.col("pos")).cast("long")).alias("points")))
    return _tally(spark, data, ballots_path, folder, points, ["election_id", "candidate_id"],
                  [F.sum("points").alias("score")])


def pairwise_support_tally(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str) -> DataFrame:
    """Running pairwise support graph.

    The stream keeps two sufficient statistics in one keyed aggregate: listed(a)
    (rows with dst = src) and above(a, b). Each candidate of a ballot is paired with itself
    and all later ones, so one pass gives both. Support is derived from their current state
    as N(a, b) = listed(a) - above(b, a) over declared pairs.
    """
    def stats(v):
        return (v.select("election_id", "weight", "ranking", F.posexplode("ranking").alias("pos", "src"))
                .select("election_id", "src",
                        F.explode(F.slice("ranking", F.col("pos") + 1, F.size("ranking"))).alias("dst"),
                        "weight"))
    state = _tally(spark, data, ballots_path, folder, stats, ["election_id", "src", "dst"],
                   [F.sum("weight").alias("weight")])
    ctx = election_context(data).where(F.col("format").isin(*RANKED_FORMATS))
    cands = (data.candidates.select("election_id", "candidate_id").distinct()
             .join(ctx.select("election_id"), "election_id", "left_semi")
             .withColumn("name", F.lit(None).cast("string")))
    listed = state.where(F.col("dst") == F.col("src")).select("election_id", F.col("src").alias("candidate_id"),
                                                    F.col("weight").alias("listed"))
    above = state.where(F.col("dst") != F.col("src"))
    grid = P.candidate_pairs(listed.where(F.col("listed") > 0)
                             .select("election_id", F.col("candidate_id").alias("a"), "listed"),
                             cands.select("election_id", F.col("candidate_id").alias("b")),
                             "election_id", ctx.select("election_id", "n_candidates"))
    against = above.select("election_id", F.col("dst").alias("a"), F.col("src").alias("b"),
                           F.col("weight").alias("b_above_a"))
    return (grid.join(against, ["election_id", "a", "b"], "left")
            .select("election_id", F.col("a").alias("src"), F.col("b").alias("dst"),
                    (F.col("listed") - F.coalesce("b_above_a", F.lit(0))).alias("weight"))
            .where(F.col("weight") > 0))


def turnout_windows(spark: SparkSession, data: ElectionData, ballots_path: str, folder: str) -> DataFrame:
    """Hourly turnout by cast time: distinct ballots and their non-negative weight, late ones included."""
    _use_rocksdb(spark)
    known = broadcast_small(data.elections.select("election_id"))
    stream = (ballot_stream(spark, ballots_path, data.ballots.schema)
              .join(known, "election_id", "left_semi")
              .where(F.col("cast_at").isNotNull())
              .dropDuplicates(["ballot_id"]))
    counts = (stream.groupBy("election_id", F.window("cast_at", "1 hour").getField("start").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n_ballots"),
                   F.sum(F.when(F.col("weight") >= 0, F.col("weight")).otherwise(F.lit(0))).alias("total_weight")))
    _run(counts, f"{folder}/_checkpoint", _batch_writer(f"{folder}/updates"), "update")
    return latest_state(spark.read.parquet(f"{folder}/updates"), ["election_id", "window_start"])

