"""How firm results are: chances to win if voters were polled anew, and losers who decide elections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import RANKED_FORMATS
from ..operators import pairwise as P
from ..operators import positional as R
from ..operators.rounds import by_candidate, numbered_orders, padded
from ..session import materialize
from ..sources.tables import ElectionData
from .elections import KEY, counted, ranked_profile, support_graph

# ---------------------------------------------------------------- redrawn electorates


def borda_points(places: np.ndarray, n: int) -> np.ndarray:
    """Points of each candidate (column) on each order (row): the first of k earns k, the last 1."""
    points = np.zeros((len(places), n + 1))  # the last column takes the ends of short orders
    points[np.arange(len(places))[:, None], places] = (places >= 0).sum(axis=1)[:, None] - np.arange(places.shape[1])
    return points[:, :n]


def _shares(scores: np.ndarray) -> np.ndarray:
    """Share of the rows that each column wins, ties going to the first."""
    return np.bincount(scores.argmax(axis=1), minlength=scores.shape[1]) / len(scores)


def close_race(points: np.ndarray, weights: np.ndarray, risk: float = 1e-6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates who may win if the voters are redrawn, their leads over the first of them, and voters with each lead.

    All others overtake the leader with a probability below ``risk``, by Bernstein's inequality.
    Orders that treat the candidates left alike are merged, most voters first.
    """
    scores, voters = weights @ points, weights.sum()
    leader = points[:, [scores.argmax()]]
    gaps = scores.max() - scores
    spread = weights @ (leader - points) ** 2 - gaps ** 2 / voters
    furthest = np.abs(leader - points).max(axis=0) + gaps / voters
    close = np.flatnonzero(gaps ** 2 <= -2 * np.log(risk) * (spread + furthest * gaps / 3))
    close = np.union1d(close, scores.argmax())
    leads, order = np.unique(points[:, close] - points[:, close[:1]], axis=0, return_inverse=True)
    merged = np.zeros(len(leads), dtype=np.int64)
    np.add.at(merged, order.ravel(), weights.astype(np.int64))
    first = np.argsort(-merged, kind="stable")
    return close, leads[first], merged[first]


def winner_confidence(data: ElectionData, redraws: int = 3000, task_cells: int = 1_000_000) -> DataFrame:
    """Each candidate's chance to be the Borda winner if as many voters were drawn anew from all voters.

    Voters are never drawn one by one. Only candidates in a close race with the leader need draws,
    and how many voters give them each lead is one multinomial draw, whatever the weights. An election with more than ``task_cells`` orders
    times candidates is described by the sums and products of its points, added up where the
    ballots are: its scores are then as good as normal, because thousands of voters differ
    from any single order. Sampling errors of the shares are about 0.01. Without ballots the
    lowest id wins. Results depend on the ballots alone, as each election has its own seed.
    """
    profile = ranked_profile(data)
    orders = numbered_orders(profile, task_cells, least_size=0)

    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        weights, n = rows["weight"].to_numpy(), len(rows["ids"].iloc[0])
        shares, voters = np.zeros(n), int(weights.sum())
        close, leads, weights = close_race(borda_points(padded(rows["places"]), n), weights) if voters else ([0], [], [])
        if len(close) == 1:
            shares[close] = 1
            return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "result": [shares]})
        draw, step = np.random.default_rng(abs(int(rows[KEY].iloc[0]))), max(1, 4_000_000 // len(leads))
        for at in range(0, redraws, step):
            size = min(step, redraws - at)
            shares[close] += _shares(draw.multinomial(voters, weights / voters, size) @ leads) * size / redraws
        return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "result": [shares]})

    def add_up(frames):
        for frame in frames:
            for election, rows in frame.groupby(KEY):
                points, weights = borda_points(padded(rows["places"]), int(rows["n"].iloc[0])), rows["weight"].to_numpy(float)
                yield pd.DataFrame({KEY: [election], "voters": [weights.sum()], "points": [weights @ points],
                                    "products": [((points * weights[:, None]).T @ points).ravel()]})

    def redraw_sums(rows: pd.DataFrame) -> pd.DataFrame:
        voters, points, products = rows["voters"].sum(), *(np.sum(rows[c].tolist(), axis=0) for c in ("points", "products"))
        spread = products.reshape(len(points), -1) - np.outer(points, points / voters)
        draw = np.random.default_rng(abs(int(rows[KEY].iloc[0])))
        scores = draw.multivariate_normal(points, spread, redraws, check_valid="ignore", method="eigh")
        return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "result": [_shares(scores)]})

    schema = f"{KEY} long, result array<double>"
    small = orders.where("not large").groupBy(KEY).applyInPandas(redraw, schema)
    large = (orders.where("large").select(KEY, F.size("ids").alias("n"), "places", "weight")
             .mapInPandas(add_up, f"{KEY} long, voters double, points array<double>, products array<double>")
             .groupBy(KEY).applyInPandas(redraw_sums, schema))
    return by_candidate(small.unionByName(large), profile, "win_share")


# ---------------------------------------------------------------- spoilers

RULES = ("plurality", "borda", "anti_plurality", "net_support", "copeland", "simpson")


def _shared_places(ballots: DataFrame) -> DataFrame:
    """What candidate a's ballot scores owe to c's candidacy: election, a, c and three weights.

    ``above``: ballots that list both, a first. ``next``: ballots with c first and a second.
    ``spared``: ballots that place only c below a, so that without c, a is last.
    """
    later = F.slice("ranking", F.col("i") + 2, F.size("ranking"))
    pairs = (ballots.select(KEY, "weight", "ranking", "n_candidates", F.posexplode("ranking").alias("i", "src"))
             .select(KEY, "weight", "n_candidates", "i", "src", F.posexplode(later).alias("j", "dst")))
    when = lambda condition: F.sum(F.when(condition, F.col("weight")).otherwise(0))
    sums = pairs.groupBy(KEY, "src", "dst").agg(
        F.sum("weight").alias("above"), when((F.col("i") == 0) & (F.col("j") == 0)).alias("next"),
        when(F.col("i") == F.col("n_candidates") - 2).alias("spared"))
    zero = F.lit(0).cast("long")
    return sums.select(KEY, F.inline(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("c"), "above", zero.alias("next"), "spared"),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("c"), zero.alias("above"), "next", zero.alias("spared")))))


def _unlisted_last(ballots: DataFrame, candidates: DataFrame) -> DataFrame:
    """The same for ballots that leave out one candidate c, who then shares no place with the last listed one."""
    total = candidates.groupBy(KEY).agg(F.sum("candidate_id").alias("all_ids"))
    short = (ballots.where((F.size("ranking") == F.col("n_candidates") - 1) & (F.size("ranking") > 0))
             .groupBy(KEY, F.element_at("ranking", -1).alias("a"),
                      F.aggregate("ranking", F.lit(0).cast("long"), lambda s, c: s + c).alias("listed"))
             .agg(F.sum("weight").alias("spared")))
    zero = F.lit(0).cast("long")
    return short.join(total, KEY).select(KEY, "a", (F.col("all_ids") - F.col("listed")).alias("c"),
                                         zero.alias("above"), zero.alias("next"), "spared")


def spoiler_report(data: ElectionData) -> DataFrame:
    """Losing candidates whose withdrawal would change the winner, for each election and rule.

    Rules are those of ``winners_all_rules``. No election is held again: every score without c
    is the full score less what it owes to c, and that is one weight per pair of candidates,
    gathered in one pass over the ballots. Only the weakest opponent under ``simpson`` needs
    the second weakest, should it be c. Ties go to the lowest id.
    """
    data = counted(data)
    profile, graph = ranked_profile(data), support_graph(data)
    every = graph.candidates.select(KEY, "candidate_id")
    grid = P.candidate_pairs(every.withColumnRenamed("candidate_id", "a"), every.withColumnRenamed("candidate_id", "b"),
                             KEY, graph.sizes).withColumnRenamed("b", "c")
    edges = graph.edges.select(KEY, F.inline(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("weight").alias("n_for"), F.lit(0).cast("long").alias("n_against")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("c"), F.lit(0).cast("long").alias("n_for"), F.col("weight").alias("n_against")))))
    parts = (grid.unionByName(edges, True).unionByName(_shared_places(profile.ballots), True)
             .unionByName(_unlisted_last(profile.ballots, profile.candidates), True))
    amounts = ("n_for", "n_against", "above", "next", "spared")
    pairs = materialize(parts.groupBy(KEY, "a", "c").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts)))

    lead = F.col("n_for") - F.col("n_against")
    sign = F.signum(lead).cast("long")
    of_pairs = pairs.groupBy(KEY, "a").agg(
        F.sum(lead).alias("net_support"), F.sum(sign).alias("copeland"),
        F.slice(F.array_sort(F.collect_list(F.struct("n_for", "c"))), 1, 2).alias("weakest"))
    tallies = R.positional_tallies(profile).select(KEY, F.col("candidate_id").alias("a"), *RULES[:3])
    full = materialize(of_pairs.join(tallies, [KEY, "a"], "left").withColumn("simpson", F.get("weakest", F.lit(0))["n_for"])
                       .fillna(0, list(RULES[:3])))

    def winners(scores: DataFrame, keys: list[str], score: dict[str, Column]) -> DataFrame:
        best = [F.max(F.struct(value, -F.col("a"))).alias(rule) for rule, value in score.items()]
        return scores.groupBy(*keys).agg(*best).select(*keys, *((-F.col(rule)["col2"]).alias(rule) for rule in score))

    now = winners(full, [KEY], {rule: F.col(rule) for rule in RULES})
    changed = {"plurality": F.col("plurality") + F.col("next"), "borda": F.col("borda") - F.col("above"),
               "anti_plurality": F.col("anti_plurality") - F.col("spared"), "net_support": F.col("net_support") - lead,
               "copeland": F.col("copeland") - sign,
               "simpson": F.when(F.get("weakest", F.lit(0))["c"] == F.col("c"), F.get("weakest", F.lit(1))["n_for"])
               .otherwise(F.col("simpson"))}
    without = winners(pairs.join(full, [KEY, "a"]), [KEY, "c"], changed)
    told = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(f"now.{rule}").alias("winner_id"),
                              F.col(f"without.{rule}").alias("new_winner_id")) for rule in RULES))
    ranked = F.col("format").isin(*RANKED_FORMATS) | ~F.col("rule").isin(*RULES[:3])
    return (without.alias("without").join(now.alias("now"), KEY).join(graph.sizes.select(KEY, "format"), KEY)
            .select(KEY, "format", F.col("c").alias("candidate_id"), F.inline(told))
            .where(ranked & (F.col("candidate_id") != F.col("winner_id")) & (F.col("winner_id") != F.col("new_winner_id")))
            .select(KEY, "rule", "candidate_id", "winner_id", "new_winner_id"))
