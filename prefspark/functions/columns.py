"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ballot formats: complete rankings, incomplete rankings, pairwise counts.
COMPLETE, INCOMPLETE, PAIRWISE = "soc", "soi", "pwg"
RANKED_FORMATS = (COMPLETE, INCOMPLETE)
ALL_FORMATS = (COMPLETE, INCOMPLETE, PAIRWISE)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_format(c: str | Column) -> Column:
    """Ballot format trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col(c)))


def clean_name(c: str | Column) -> Column:
    """Display name with surrounding spaces and tabs removed; null stays null."""
    return F.trim(col(c), F.lit(" \t"))


def points_borda(weight: Column, k: Column, pos: Column) -> Column:
    """Borda points of one ballot entry: first of k earns k, last earns 1."""
    return weight * (k - pos).cast("long")
