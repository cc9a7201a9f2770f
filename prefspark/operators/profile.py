"""A preference profile: declared candidates plus valid weighted ballots, per election.

The same operators score elections of the service tables (keyed by
``election_id``) and legacy ballot files (keyed by ``file_path``), so a profile
names its key column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import RANKED_FORMATS
from ..sources.tables import ElectionData
from .joins import DEFAULT_TUNING, JoinTuning
from .validation import declared_candidates, election_context, valid_ballots


@dataclass(frozen=True)
class Profile:
    """``candidates``: key, candidate_id, name (one row per declared candidate).
    ``ballots``: key, ballot_id, weight, ranking (distinct ids), n_candidates.
    ``elections``: key, n_candidates, one row per election in scope.
    """

    key: str
    candidates: DataFrame
    ballots: DataFrame
    elections: DataFrame


def election_scope(data: ElectionData, formats) -> DataFrame:
    """Elections whose normalized format is in ``formats``, with declared-candidate counts."""
    return (election_context(data).where(F.col("format").isin(*formats))
            .select("election_id", "format", "n_candidates"))


def scoped_candidates(data: ElectionData, scope: DataFrame) -> DataFrame:
    return declared_candidates(data).join(scope.select("election_id"), "election_id", "left_semi")


def election_profile(data: ElectionData, formats=RANKED_FORMATS,
                     tuning: JoinTuning = DEFAULT_TUNING) -> Profile:
    """Profile of the service tables restricted to elections of the given formats."""
    scope = election_scope(data, formats)
    columns = ("election_id", "ballot_id", "weight", "ranking", "n_candidates")
    ballots = (valid_ballots(data, formats, tuning, columns) if data.kept is None
               else data.kept.where(F.col("format").isin(*formats)).select(*columns))
    return Profile("election_id", scoped_candidates(data, scope), ballots, scope)
