"""Skew-aware joins of a large fact table with a table holding one row per key.

Ballots are heavily skewed by election: one poll may hold a third of all rows.
A plain shuffle join would send that whole election to one task. The join here

* broadcasts the dimension when a bounded probe proves it small in rows and bytes,
  which removes the shuffle of the fact table altogether, and otherwise
* finds the hot keys from a sample of the fact table (a list whose length is
  bounded by ``1 / hot_share``), joins the rows of those keys against a
  broadcast of just their dimension rows, and shuffle-joins only the cold rest.

Every fact row is kept; the sample only decides which keys take which path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinTuning:
    broadcast_rows: int = 200_000  # dimension rows that may be broadcast whole
    broadcast_bytes: int = 64_000_000  # and their size, written as JSON
    sample_fraction: float = 0.01  # share of fact rows inspected to find hot keys
    hot_share: float = 0.002  # a key holding this share of the sample is hot
    min_sample_rows: int = 1000  # below this the fact table is too small to split


DEFAULT_TUNING = JoinTuning()


def fits_broadcast(df: DataFrame, tuning: JoinTuning = DEFAULT_TUNING) -> bool:
    """True when ``df`` provably stays within the limits on rows and bytes (a bounded probe)."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, n_bytes = df.limit(tuning.broadcast_rows + 1).agg(F.count("*"), size).first()
    return rows <= tuning.broadcast_rows and (n_bytes or 0) <= tuning.broadcast_bytes


def broadcast_small(df: DataFrame, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """``df``, marked for broadcasting if it is small enough."""
    return F.broadcast(df) if fits_broadcast(df, tuning) else df


def hot_keys(fact: DataFrame, key: str, tuning: JoinTuning = DEFAULT_TUNING) -> list:
    """Keys that hold at least ``hot_share`` of a sample of ``fact`` (at most 1/hot_share keys)."""
    sample = fact.select(key).sample(fraction=tuning.sample_fraction, seed=17)
    counts = sample.groupBy(key).count()
    total_row = counts.agg(F.sum("count").alias("n")).collect()[0]
    total = total_row["n"] or 0
    if total < tuning.min_sample_rows:
        return []
    threshold = max(1, int(total * tuning.hot_share))
    rows = counts.where(F.col("count") >= threshold).select(key).collect()
    return [r[0] for r in rows]


def joined_parts(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                 tuning: JoinTuning = DEFAULT_TUNING) -> list[tuple[DataFrame, bool]]:
    """``fact`` joined with ``dim`` (unique on ``key``) in parts, each with whether it was shuffled by ``key``."""
    if fits_broadcast(dim, tuning):
        return [(fact.join(F.broadcast(dim), key, how), False)]
    hot = hot_keys(fact, key, tuning)
    if not hot:
        return [(fact.join(dim, key, how), True)]
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return [(fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how), False),
            (fact.where(~is_hot).join(dim.where(~is_hot), key, how), True)]


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Join ``fact`` with ``dim`` (unique on ``key``) without a skewed shuffle."""
    return reduce(DataFrame.unionByName, (part for part, _ in joined_parts(fact, dim, key, how, tuning)))
