"""Parquet sources of the election service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ELECTION_TABLES = ("elections", "candidates", "ballots", "pairwise_counts", "preflib_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ElectionData:
    """The raw tables of one deployment: elections, candidates, ballots and pairwise counts.

    ``kept`` (valid ballots) and ``support`` (edges of all support graphs) are set where they
    were stored for several steps; see ``validated`` and ``counted`` in ``plans.elections``.
    """

    elections: DataFrame
    candidates: DataFrame
    ballots: DataFrame
    pairwise_counts: DataFrame
    kept: DataFrame | None = None
    support: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ElectionData":
        return cls(
            elections=read_table(spark, folder, "elections"),
            candidates=read_table(spark, folder, "candidates"),
            ballots=read_table(spark, folder, "ballots"),
            pairwise_counts=read_table(spark, folder, "pairwise_counts"),
        )


def read_preflib_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy ballot-file archive as (file_path, line_no, line) rows."""
    return read_table(spark, folder, "preflib_lines")
