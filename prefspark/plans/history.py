"""Who led an election at which time, and how people voted meanwhile.

An election is cut along its time into buckets of a bounded number of ballots. Each bucket
starts from the votes of all earlier ones, so that many tasks replay one large election.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_TUNING, JoinTuning, join_dimension
from ..operators.validation import valid_ballots
from ..session import materialize
from ..sources.tables import ElectionData
from .elections import KEY

CHANGES = f"{KEY} long, bucket long, at long, candidate_id long"


def lead_changes(key: tuple, before: pd.DataFrame, votes: pd.DataFrame) -> pd.DataFrame:
    """Leader after each moment of one bucket at which it changed, the first moment included.

    ``before`` has the votes of earlier buckets, ``votes`` those of this one by moment.
    """
    total = dict(zip(before["candidate_id"].tolist(), before["weight"].tolist()))
    leader = min(total, key=lambda c: (-total[c], c), default=None)
    votes = votes.sort_values("at")
    moments, candidates, weights = (votes[c].tolist() for c in ("at", "candidate_id", "weight"))
    changes, shown = [], None
    for i, (at, candidate, weight) in enumerate(zip(moments, candidates, weights)):
        total[candidate] = total.get(candidate, 0) + weight
        if leader is None or (total[candidate], -candidate) > (total[leader], -leader):
            leader = candidate
        if leader != shown and (i + 1 == len(moments) or moments[i + 1] != at):  # all votes of this moment are in
            changes.append((at, leader))
            shown = leader
    return pd.DataFrame([(*key, *change) for change in changes], columns=[KEY, "bucket", "at", "candidate_id"])


def votes_by_stretch(key: tuple, stretches: pd.DataFrame, casts: pd.DataFrame) -> pd.DataFrame:
    """Weight cast in each stretch of a bucket, and the part of it for the leader at that time."""
    stretches = stretches.sort_values("at")
    starts, leaders = stretches["at"].to_numpy(), stretches["candidate_id"].to_numpy()
    stretch = np.searchsorted(starts, casts["at"].to_numpy(), "right") - 1
    casts = casts[stretch >= 0]
    stretch, weight = stretch[stretch >= 0], casts["weight"].to_numpy()
    sums = np.zeros((2, len(starts)), dtype=np.int64)
    np.add.at(sums[0], stretch, weight)
    np.add.at(sums[1], stretch, np.where(casts["candidate_id"].to_numpy() == leaders[stretch], weight, 0))
    return pd.DataFrame({KEY: key[0], "at": starts, "cast_weight": sums[0], "leader_weight": sums[1]})


def lead_history(data: ElectionData, bucket_ballots: int = 100_000, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """One row per unbroken stretch of time in which an election had the same leader.

    A ballot counts for its first candidate from the moment it was received; ties favour the
    lower id. ``cast_weight`` is the weight of ballots cast during the stretch, whenever they
    arrived, and ``leader_weight`` the part of it for the leader.
    """
    ballots = valid_ballots(data, tuning=tuning).where((F.col("weight") > 0) & (F.size("ranking") > 0)).select(
        KEY, F.get("ranking", F.lit(0)).alias("candidate_id"), "weight",
        F.unix_micros("received_at").alias("received"), F.unix_micros("cast_at").alias("cast"))
    ballots = materialize(ballots)
    spans = materialize(ballots.groupBy(KEY).agg(F.min("received").alias("first"), F.max("received").alias("last"),
                                                 F.ceil(F.count("*") / bucket_ballots).alias("buckets")))

    def by_moment(moment: str) -> DataFrame:
        """Votes by moment and candidate. Moments after the last bucket belong to it, those before the first to that."""
        bucket: Column = F.floor((F.col("at") - F.col("first")) / (F.col("last") - F.col("first") + 1) * F.col("buckets"))
        votes = (ballots.where(F.col(moment).isNotNull()).groupBy(KEY, F.col(moment).alias("at"), "candidate_id")
                 .agg(F.sum("weight").alias("weight")))
        return (join_dimension(votes, spans, KEY, "inner", tuning)
                .select(KEY, F.greatest(F.least(bucket, F.col("buckets") - 1), F.lit(0)).cast("long").alias("bucket"),
                        "at", "candidate_id", "weight"))

    votes = by_moment("received")
    sums = votes.groupBy(KEY, "bucket", "candidate_id").agg(F.sum("weight").alias("weight"))
    every = spans.select(KEY, F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"))
    later = sums.select(KEY, F.col("bucket").alias("earlier"), "candidate_id", "weight").join(every, KEY).where("earlier < bucket")
    before = (later.groupBy(KEY, "bucket", "candidate_id").agg(F.sum("weight").alias("weight"))
              .toDF("of", "part", "candidate_id", "weight"))
    found = materialize(before.groupBy("of", "part").cogroup(votes.groupBy(KEY, "bucket")).applyInPandas(lead_changes, CHANGES))

    in_time = Window.partitionBy(KEY).orderBy("at")
    changes = (found.withColumn("previous", F.lag("candidate_id").over(in_time))
               .where("previous is null or previous != candidate_id").drop("previous"))
    changes = materialize(changes.withColumn("until", F.lead("at").over(in_time)))
    last = changes.groupBy(KEY, "bucket").agg(F.max(F.struct("at", "candidate_id")).alias("last"))
    carried = F.last("last", True).over(Window.partitionBy(KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    running = (every.join(last, [KEY, "bucket"], "left").withColumn("running", carried).where("running is not null")
               .select(KEY, "bucket", "running.*"))
    stretches = changes.drop("until").select(KEY, "bucket", "at", "candidate_id").unionByName(running).toDF("of", "part", "at", "candidate_id")
    cast = (stretches.groupBy("of", "part").cogroup(by_moment("cast").groupBy(KEY, "bucket"))
            .applyInPandas(votes_by_stretch, f"{KEY} long, at long, cast_weight long, leader_weight long")
            .groupBy(KEY, "at").agg(F.sum("cast_weight").alias("cast_weight"), F.sum("leader_weight").alias("leader_weight")))
    return (changes.join(cast, [KEY, "at"], "left")
            .select(KEY, F.timestamp_micros("at").alias("led_from"), F.timestamp_micros("until").alias("led_until"), "candidate_id",
                    F.coalesce("cast_weight", F.lit(0).cast("long")).alias("cast_weight"),
                    F.coalesce("leader_weight", F.lit(0).cast("long")).alias("leader_weight")))
