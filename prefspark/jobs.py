"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds ``elections``, ``candidates``, ``ballots``, ``pairwise_counts``
and ``preflib_lines`` as ``<name>.parquet``. Jobs that write tables (clean
ballots, published results, archive loads, exports, streams) put them under
``spark.checkpoint.dir``, in a folder that is stable for the same input so a
rerun finds and replaces earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .plans import archive as A
from .plans import blocs as B
from .plans import committees as Cm
from .plans import comparisons as C
from .plans import consensus as Cs
from .plans import elections as E
from .plans import history as H
from .plans import purchases as Pu
from .plans import reports as Rp
from .plans import robustness as Rb
from .plans import runoff as R
from .plans import writers as Wr
from .session import job_folder
from .sources.preflib import PreflibArchive
from .sources.tables import ElectionData, read_preflib_lines, read_table
from .sources.text_files import read_ballot_folder
from .streaming import ballots as S
from .streaming import certified as Ct


def _data(spark: SparkSession, folder: str) -> ElectionData:
    return ElectionData.from_folder(spark, folder)


def _archive(spark: SparkSession, folder: str) -> PreflibArchive:
    return PreflibArchive(read_preflib_lines(spark, folder))


# ---------------------------------------------------------------- validation

def clean_ballots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean ballot table and the quarantine; return the clean table."""
    return Wr.write_clean_ballots(_data(spark, folder), job_folder(spark, "clean_ballots", folder))


def ballot_positions(spark, folder):
    return E.ballot_positions(_data(spark, folder))


def pairwise_counts_graph(spark, folder):
    """Support graph of pwg elections; invalid count rows go to a quarantine table."""
    return Wr.write_pairwise_quarantine(_data(spark, folder), job_folder(spark, "pairwise_counts", folder))


def validate_candidates(spark, folder):
    return Rp.validate_candidates(_data(spark, folder))


def election_integrity_report(spark, folder):
    return Rp.election_integrity_report(_data(spark, folder))


def late_ballot_report(spark, folder):
    return Rp.late_ballot_report(_data(spark, folder))


# ---------------------------------------------------------------- ballot rules

def borda_complete(spark, folder):
    return E.borda_complete(_data(spark, folder))


def borda_incomplete(spark, folder):
    return E.borda_incomplete(_data(spark, folder))


def plurality_complete(spark, folder):
    return E.plurality_complete(_data(spark, folder))


def plurality_incomplete(spark, folder):
    return E.plurality_incomplete(_data(spark, folder))


def non_first_support(spark, folder):
    return E.non_first_support(_data(spark, folder))


def anti_plurality_complete(spark, folder):
    return E.anti_plurality_complete(_data(spark, folder))


def anti_plurality_incomplete(spark, folder):
    return E.anti_plurality_incomplete(_data(spark, folder))


# ---------------------------------------------------------------- pairwise and graphs

def pairwise_ranked(spark, folder):
    return E.pairwise_ranked(_data(spark, folder))


def pairwise_unranked(spark, folder):
    return E.pairwise_unranked(_data(spark, folder))


def pairwise_support(spark, folder):
    return E.pairwise_support(_data(spark, folder))


def pairwise_margins(spark, folder):
    return E.pairwise_margins(_data(spark, folder))


def weak_dominance(spark, folder):
    return E.weak_dominance(_data(spark, folder))


def strict_dominance(spark, folder):
    return E.strict_dominance(_data(spark, folder))


def remove_scores(spark, folder):
    return E.remove_scores(_data(spark, folder))


def weak_dominance_scored(spark, folder):
    return E.weak_dominance_scored(_data(spark, folder))


def strict_dominance_scored(spark, folder):
    return E.strict_dominance_scored(_data(spark, folder))


def net_support(spark, folder):
    return E.net_support(_data(spark, folder))


def degree_balance(spark, folder):
    return E.degree_balance(_data(spark, folder))


def copeland(spark, folder):
    return E.copeland(_data(spark, folder))


def simpson_scores(spark, folder):
    return E.simpson_scores(_data(spark, folder))


def simpson_scores_existing_edges(spark, folder):
    return E.simpson_scores_existing_edges(_data(spark, folder))


def head_to_head_matrix(spark, folder):
    return Rp.head_to_head_matrix(_data(spark, folder))


def condorcet_winner(spark, folder):
    return Rp.condorcet_winner(_data(spark, folder))


def condorcet_loser(spark, folder):
    return Rp.condorcet_loser(_data(spark, folder))


def smith_set(spark, folder):
    return Rp.smith_set(_data(spark, folder))


# ---------------------------------------------------------------- winners

def winner_from_scores(spark, folder):
    return E.winner_from_scores(_data(spark, folder))


def winner_from_graph(spark, folder):
    return E.winner_from_graph(_data(spark, folder))


def simpson_winner(spark, folder):
    return E.simpson_winner(_data(spark, folder))


def copeland_winner(spark, folder):
    return E.copeland_winner(_data(spark, folder))


def tied_winners(spark, folder):
    return E.tied_winners(_data(spark, folder))


def winners_all_rules(spark, folder):
    return E.winners_all_rules(_data(spark, folder))


def publish_results(spark, folder):
    """Write every election's winners partitioned by election, replacing only changed elections."""
    return Wr.publish_results(_data(spark, folder), job_folder(spark, "publish_results", folder))


def standings(spark, folder):
    return E.standings(_data(spark, folder))


def top_k_candidates(spark, folder):
    return E.top_k_candidates(_data(spark, folder), 3)


def winning_margin(spark, folder):
    return E.winning_margin(_data(spark, folder))


# ---------------------------------------------------------------- profile views

def profile_summary(spark, folder):
    return Rp.profile_summary(_data(spark, folder))


def ranked_support(spark, folder):
    return Rp.ranked_support(_data(spark, folder))


def compress_ballots(spark, folder):
    return Rp.compress_ballots(_data(spark, folder))


def position_matrix(spark, folder):
    return Rp.position_matrix(_data(spark, folder))


def ballot_length_distribution(spark, folder):
    return Rp.ballot_length_distribution(_data(spark, folder))


def approx_distinct_orders(spark, folder):
    return Rp.approx_distinct_orders(_data(spark, folder))


def approx_median_position(spark, folder):
    return Rp.approx_median_position(_data(spark, folder))


def approx_frequent_orders(spark, folder):
    return Rp.approx_frequent_orders(_data(spark, folder))


# ---------------------------------------------------------------- legacy archive

def read_candidates(spark, folder):
    return A.read_candidates(_archive(spark, folder))


def read_ballots(spark, folder):
    return A.read_ballots(_archive(spark, folder))


def read_soc(spark, folder):
    return A.read_support(_archive(spark, folder), "soc")


def read_soi(spark, folder):
    return A.read_support(_archive(spark, folder), "soi")


def read_pwg(spark, folder):
    return A.read_pwg(_archive(spark, folder))


def validate_preflib_files(spark, folder):
    return _archive(spark, folder).problems


def _elect(spark: SparkSession, folder: str, fmt: str, rule: str) -> DataFrame:
    """Winner of every valid file of one format; the skipped files' failing lines are logged."""
    archive = _archive(spark, folder)
    log = job_folder(spark, f"elect_{rule}_{fmt}", folder)
    A.skipped_files(archive, fmt).write.mode("overwrite").parquet(f"{log}/skipped")
    return A.elect(archive, fmt, rule)


def elect_borda_soc(spark, folder):
    return _elect(spark, folder, "soc", "borda")


def elect_borda_soi(spark, folder):
    return _elect(spark, folder, "soi", "borda")


def elect_copeland_soc(spark, folder):
    return _elect(spark, folder, "soc", "copeland")


def elect_copeland_soi(spark, folder):
    return _elect(spark, folder, "soi", "copeland")


def elect_copeland_pwg(spark, folder):
    return _elect(spark, folder, "pwg", "copeland")


def elect_net_support_soc(spark, folder):
    return _elect(spark, folder, "soc", "net_support")


def elect_net_support_soi(spark, folder):
    return _elect(spark, folder, "soi", "net_support")


def elect_net_support_pwg(spark, folder):
    return _elect(spark, folder, "pwg", "net_support")


def elect_simpson_soc(spark, folder):
    return _elect(spark, folder, "soc", "simpson")


def elect_simpson_soi(spark, folder):
    return _elect(spark, folder, "soi", "simpson")


def elect_simpson_pwg(spark, folder):
    return _elect(spark, folder, "pwg", "simpson")


def ingest_preflib_files(spark, folder):
    """Load the archive into election tables; a rerun loads only files not yet committed."""
    return Wr.ingest_archive(_archive(spark, folder), job_folder(spark, "ingest_preflib_files", folder))


def export_preflib_files(spark, folder):
    """Write soc/soi elections as text files, each run to a folder of its own, and return their lines."""
    return Wr.write_export(_data(spark, folder),
                           f"{job_folder(spark, 'export_preflib_files', folder)}/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- streaming

def _ballots_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/ballots.parquet"


def streaming_ballot_ingest(spark, folder):
    return S.ingest(spark, _data(spark, folder), _ballots_path(folder),
                    job_folder(spark, "streaming_ballot_ingest", folder))


def streaming_plurality_tally(spark, folder):
    return S.plurality_tally(spark, _data(spark, folder), _ballots_path(folder),
                             job_folder(spark, "streaming_plurality_tally", folder))


def streaming_borda_tally(spark, folder):
    return S.borda_tally(spark, _data(spark, folder), _ballots_path(folder),
                         job_folder(spark, "streaming_borda_tally", folder))


def streaming_pairwise_support(spark, folder):
    return S.pairwise_support_tally(spark, _data(spark, folder), _ballots_path(folder),
                                    job_folder(spark, "streaming_pairwise_support", folder))


def streaming_turnout_windows(spark, folder):
    return S.turnout_windows(spark, _data(spark, folder), _ballots_path(folder),
                             job_folder(spark, "streaming_turnout_windows", folder))


def certify_results(spark, folder):
    """Results of all soc/soi elections, each published when its election closed."""
    return Ct.certify_results(spark, _data(spark, folder), _ballots_path(folder), job_folder(spark, "certify_results", folder))


# ---------------------------------------------------------------- iterative rules

def instant_runoff(spark, folder):
    """Instant-runoff elimination round and final place of every soc/soi candidate."""
    return Cm.instant_runoff(_data(spark, folder))


def elect_committee(spark, folder):
    """Three seats in every soc/soi election by single transferable vote."""
    return Cm.elect_committee(_data(spark, folder))


def plackett_luce_strengths(spark, folder):
    """Maximum-likelihood Plackett-Luce strengths of every soc/soi election."""
    return R.plackett_luce(_data(spark, folder))


def irv_transfer_table(spark, folder):
    """Votes of every remaining candidate in each instant-runoff round."""
    return R.irv_transfer_table(_data(spark, folder))


# ---------------------------------------------------------------- comparing rules

def schulze_winner(spark, folder):
    return C.schulze_winner(_data(spark, folder))


def kemeny_young_small(spark, folder):
    """Kemeny-Young consensus ranking of every election, and how much support it goes against."""
    return Cs.kemeny_young(_data(spark, folder))


def voter_blocs(spark, folder):
    """Three blocs of voters with similar preferences in every soc/soi election."""
    return B.voter_blocs(_data(spark, folder))


def rule_agreement(spark, folder):
    """How often each two voting rules elect the same candidate."""
    return C.rule_agreement(_data(spark, folder))


# ---------------------------------------------------------------- how firm results are

def lead_history(spark, folder):
    """Who led each soc/soi election at which time, and how people voted meanwhile."""
    return H.lead_history(_data(spark, folder))


def winner_confidence(spark, folder):
    """Every candidate's chance to be the Borda winner if the voters were polled anew."""
    return Rb.winner_confidence(_data(spark, folder))


def spoiler_report(spark, folder):
    """Losing candidates whose withdrawal would change an election's winner, under every rule."""
    return Rb.spoiler_report(_data(spark, folder))


# ---------------------------------------------------------------- preferences read from orders

def rank_suppliers(spark, folder):
    """All suppliers, ranked by beatpaths over what customers order."""
    return Pu.rank_suppliers(*(read_table(spark, folder, t) for t in ("supplier", "orders", "lineitem")))


def winners_by_region(spark, folder):
    """The brand that customers prefer in every nation, every region and overall."""
    return Pu.winners_by_region(*(read_table(spark, folder, t)
                                  for t in ("customer", "orders", "lineitem", "part", "nation", "region")))


# ---------------------------------------------------------------- text files on disk

def score_ballot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Winner of every valid ballot text file below ``folder`` under each rule.

    Invalid files are skipped; their failing lines are listed in a log table.
    """
    archive = PreflibArchive(read_ballot_folder(spark, folder))
    A.skipped_files(archive).write.mode("overwrite").parquet(f"{job_folder(spark, 'score_ballot_folder', folder)}/skipped")
    return A.winners_all_rules(archive)
