"""Jobs over the legacy ballot-file archive: parse, validate, score and load it.

Every file is an election keyed by its ``file_path``. The same positional,
pairwise and graph operators as for the service tables score it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import COMPLETE, INCOMPLETE, PAIRWISE
from ..operators import graph as G
from ..operators import pairwise as P
from ..operators import positional as R
from ..operators import winners as W
from ..operators.joins import join_dimension
from ..operators.profile import Profile
from ..session import stored
from ..sources.preflib import KEY, PreflibArchive
from .elections import SupportGraph, rule_winners

RULES = ("borda", "copeland", "net_support", "simpson")


def _files_of(archive: PreflibArchive, fmt: str) -> DataFrame:
    return archive.valid_files.where(F.col("format") == fmt)


def file_profile(archive: PreflibArchive, *formats: str) -> Profile:
    """Profile of the valid ``.soc`` and/or ``.soi`` files: candidates, ballots with distinct ids."""
    files = archive.valid_files.where(F.col("format").isin(*formats))
    sizes = (archive.candidates.join(files.select(KEY), KEY, "left_semi")
             .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_candidates")))
    candidates = archive.candidates.join(files.select(KEY), KEY, "left_semi")
    ballots = (join_dimension(archive.ballots(formats), sizes, KEY, "inner", archive.tuning)
               .select(KEY, "ballot_id", "weight", F.array_distinct("ranking").alias("ranking"), "n_candidates"))
    return Profile(KEY, candidates, ballots, sizes)


def read_candidates(archive: PreflibArchive) -> DataFrame:
    return archive.candidates


def read_ballots(archive: PreflibArchive) -> DataFrame:
    return archive.ballots((COMPLETE, INCOMPLETE))


def read_support(archive: PreflibArchive, fmt: str) -> DataFrame:
    """Support graph of the valid files of a ballot format: file_path, src, dst, weight."""
    return P.pairwise_support(file_profile(archive, fmt)).select(KEY, "src", "dst", "weight")


def read_pwg(archive: PreflibArchive) -> DataFrame:
    return archive.pairwise.select(KEY, "src", "dst", "weight")


def _file_graph(archive: PreflibArchive, fmt: str):
    """(candidates, support edges, sizes) of the valid files of one format."""
    if fmt == PAIRWISE:
        files = _files_of(archive, fmt)
        candidates = archive.candidates.join(files.select(KEY), KEY, "left_semi")
        sizes = candidates.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_candidates"))
        return candidates, read_pwg(archive), sizes
    profile = file_profile(archive, fmt)
    return profile.candidates, P.pairwise_support(profile), profile.elections


def file_scores(archive: PreflibArchive, fmt: str, rule: str) -> DataFrame:
    """Scores of every declared candidate of every valid file of ``fmt`` under ``rule``."""
    if rule == "borda":
        return R.rule_scores(file_profile(archive, fmt), "borda")
    candidates, edges, sizes = _file_graph(archive, fmt)
    if rule == "copeland":
        return G.copeland(candidates, edges, KEY)
    if rule == "net_support":
        return G.net_support(candidates, edges, KEY)
    if rule == "simpson":
        return G.simpson(candidates, edges, sizes, KEY)
    raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")


def elect(archive: PreflibArchive, fmt: str, rule: str) -> DataFrame:
    """Winner of every valid file of one format: file_path, candidate_id, name, score."""
    return W.top_candidate(file_scores(archive, fmt, rule), KEY).select(KEY, "candidate_id", "name", "score")


def winners_all_rules(archive: PreflibArchive) -> DataFrame:
    """Winner of every valid file under each rule; pairwise files have only the graph rules.

    All rules read the same candidates, ballots and support graphs, so these are stored once.
    """
    candidates = stored(archive.candidates, "file-candidates")
    profile = file_profile(archive, COMPLETE, INCOMPLETE)
    profile = replace(profile, ballots=stored(profile.ballots, "file-ballots"))
    edges = stored(P.pairwise_support(profile).select(KEY, "src", "dst", "weight").unionByName(read_pwg(archive)), "file-support")
    sizes = candidates.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_candidates"))
    ranked = archive.valid_files.where(F.col("format").isin(COMPLETE, INCOMPLETE)).select(KEY)
    profile = replace(profile, candidates=candidates.join(ranked, KEY, "left_semi"))
    return rule_winners(profile, SupportGraph(candidates, edges, sizes))


def skipped_files(archive: PreflibArchive, fmt: str | None = None) -> DataFrame:
    """Stretches of failing lines of invalid files (optionally of one extension), for the skip log."""
    p = archive.problem_log
    if fmt is not None:
        p = p.where(F.lower(F.col(KEY)).endswith("." + fmt))
    return p
