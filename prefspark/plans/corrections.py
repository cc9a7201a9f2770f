"""Tallies that stay right while voters correct and withdraw their ballots.

A :class:`TallyStore` keeps two things in a folder: the newest version of every ballot, and
what each batch of changes added to or took from the candidates' scores. A batch reads only
the stored ballots that it changes, takes their old effect back and adds the new one, so
nothing is recounted. Batches may come in any order and more than once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import RANKED_FORMATS, points_borda
from ..operators.joins import join_dimension
from ..operators.profile import election_scope, scoped_candidates
from ..operators.validation import ballot_verdict, election_context
from ..sources.tables import ElectionData

BALLOT = "part int, ballot_id long, version long, election_id long, weight long, ranking array<long>"
CHANGED = f"{BALLOT}, old_version long, old_election_id long, old_weight long, old_ranking array<long>"
TALLY = "election_id long, candidate_id long, score long, first_votes long"


def newest_versions(ballots: DataFrame) -> DataFrame:
    """The highest version of every ballot."""
    return (ballots.groupBy("part", "ballot_id")
            .agg(F.max(F.struct("version", "election_id", "weight", "ranking")).alias("newest"))
            .select("part", "ballot_id", "newest.*"))


def tally_effects(ballots: DataFrame) -> DataFrame:
    """Borda points and first votes that ``ballots`` give each candidate; a null ranking gives none."""
    votes = ballots.select("election_id", "weight", F.size("ranking").alias("k"),
                           F.posexplode("ranking").alias("pos", "candidate_id"))
    return votes.groupBy("election_id", "candidate_id").agg(
        F.sum(points_borda(F.col("weight"), F.col("k"), F.col("pos"))).alias("score"),
        F.sum(F.when(F.col("pos") == 0, F.col("weight")).otherwise(F.lit(0))).alias("first_votes"))


@dataclass(frozen=True)
class TallyStore:
    """Stored ballots and tallies below ``folder``.

    Ballots are spread by id over ``parts`` folders, and a batch reads only those that hold
    its own ballots; choose many for large stores. Once more than ``merge_after`` batches
    lie beside the merged state, they are merged into a new one. A step counts only when its
    last table is complete, so a batch that was stopped half-way is simply applied again.
    Older states stay in the folder until they are cleared by age. One writer at a time.
    """

    folder: str
    parts: int = 16
    merge_after: int = 8

    def apply(self, data: ElectionData, changes: DataFrame, batch: int) -> None:
        """Apply one batch: ballot_id, version, election_id, weight, ranking and withdrawn.

        Only a ballot's highest version counts, and only if it is valid and no withdrawal.
        Versions below a stored one change nothing.
        """
        spark = changes.sparkSession
        states, applied = self._states(spark)
        if batch in applied:
            return
        target = f"{self.folder}/batches/{batch}"
        judged = join_dimension(changes, election_context(data).select("election_id", "format", "cands"), "election_id")
        reason = ballot_verdict(F.col("ranking"), F.col("weight"), F.col("format"), F.col("cands"))
        counts = reason.isNull() & F.col("format").isin(*RANKED_FORMATS) & ~F.col("withdrawn")
        arrived = judged.select(F.pmod(F.xxhash64("ballot_id"), F.lit(self.parts)).cast("int").alias("part"), "ballot_id",
                                F.col("version").cast("long").alias("version"), "election_id", "weight",
                                F.when(counts, F.array_distinct("ranking")).alias("ranking"))
        newest_versions(arrived).write.mode("overwrite").parquet(f"{target}/arrived")
        arrived = spark.read.parquet(f"{target}/arrived")

        touched = [row["part"] for row in arrived.select("part").distinct().collect()]
        before = newest_versions(self._ballots(spark, states).where(F.col("part").isin(touched))
                                 .join(arrived.select("part", "ballot_id"), ["part", "ballot_id"], "left_semi"))
        before = before.select("part", "ballot_id", *(F.col(c).alias(f"old_{c}") for c in ("version", "election_id", "weight", "ranking")))
        changed = (arrived.join(before, ["part", "ballot_id"], "left")
                   .where(F.col("old_version").isNull() | (F.col("old_version") < F.col("version"))))
        self._write_ballots(changed, f"{target}/ballots")

        changed = spark.read.schema(CHANGED).parquet(f"{target}/ballots")
        taken_back = changed.select(F.col("old_election_id").alias("election_id"), (-F.col("old_weight")).alias("weight"),
                                    F.col("old_ranking").alias("ranking"))
        effects = tally_effects(changed.select("election_id", "weight", "ranking").unionByName(taken_back))
        effects.write.mode("overwrite").parquet(f"{target}/tallies")
        if len(states) > self.merge_after:
            self._merge(spark)

    def tallies(self, spark: SparkSession) -> DataFrame:
        """Current Borda score and first votes of every candidate that a ballot ever named."""
        states, _ = self._states(spark)
        if not states:
            return spark.createDataFrame([], TALLY)
        return (spark.read.schema(TALLY).parquet(*(f"{s}/tallies" for s in states)).groupBy("election_id", "candidate_id")
                .agg(F.sum("score").alias("score"), F.sum("first_votes").alias("first_votes")))

    def scores(self, data: ElectionData) -> DataFrame:
        """Current tallies of every declared candidate of the soc and soi elections, 0 where nothing counts."""
        candidates = scoped_candidates(data, election_scope(data, RANKED_FORMATS)).drop("name")
        zero = F.lit(0).cast("long")
        return (candidates.join(self.tallies(data.elections.sparkSession), ["election_id", "candidate_id"], "left")
                .select("election_id", "candidate_id", F.coalesce("score", zero).alias("score"),
                        F.coalesce("first_votes", zero).alias("first_votes")))

    def _ballots(self, spark: SparkSession, states: list[str]) -> DataFrame:
        stored = spark.createDataFrame([], BALLOT)
        for state in states:
            stored = stored.unionByName(spark.read.schema(BALLOT).parquet(f"{state}/ballots"))
        return stored

    def _write_ballots(self, ballots: DataFrame, path: str) -> None:
        ballots.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)

    def _merge(self, spark: SparkSession) -> None:
        states, applied = self._states(spark)
        target = f"{self.folder}/merged/{len(applied):012d}-{uuid.uuid4().hex}"
        self._write_ballots(newest_versions(self._ballots(spark, states)), f"{target}/ballots")
        self.tallies(spark).write.parquet(f"{target}/tallies")
        spark.createDataFrame([(b,) for b in applied], "batch long").write.parquet(f"{target}/batches")

    def _states(self, spark: SparkSession) -> tuple[list[str], set[int]]:
        """Folders that make up the current state, the merged one first, and all applied batches."""
        merged = sorted(self._complete(spark, "merged", "batches"))[-1:]
        within = {row["batch"] for m in merged for row in spark.read.parquet(f"{self.folder}/merged/{m}/batches").collect()}
        later = {int(b) for b in self._complete(spark, "batches", "tallies")} - within
        return ([f"{self.folder}/merged/{m}" for m in merged] + [f"{self.folder}/batches/{b}" for b in sorted(later)],
                within | later)

    def _complete(self, spark: SparkSession, kind: str, last_table: str) -> list[str]:
        """Names of the ``kind`` folders whose last table was written to its end."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}/*/{last_table}/_SUCCESS")
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [f.getPath().getParent().getParent().getName() for f in found or []]
