"""Instant-runoff transfer tables and Plackett-Luce strengths.

Ballots are first merged into weighted distinct orders. An election whose orders are few
enough is fitted in one task; a larger one goes through distributed passes over all its
orders, with its state checkpointed after each.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import pairwise as P
from ..operators.joins import DEFAULT_TUNING, JoinTuning, join_dimension
from ..operators.profile import Profile
from ..session import materialize
from ..sources.tables import ElectionData
from .committees import instant_runoff
from .elections import KEY, ranked_profile, validated


def weighted_orders(profile: Profile) -> DataFrame:
    """Distinct rankings of each election with positive total weight."""
    return (profile.ballots.where(F.col("weight") > 0)
            .groupBy(KEY, "ranking").agg(F.sum("weight").alias("weight")))


# ---------------------------------------------------------------- instant runoff

def irv_transfer_table(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING) -> DataFrame:
    """Votes of every remaining candidate in each instant-runoff round.

    A ballot supports a candidate from the round after all candidates before it have left.
    Given the elimination order, each ballot's contributions are therefore known at once,
    and a running sum over the rounds gives the votes.
    """
    data = validated(data)
    order = materialize(instant_runoff(data))
    sizes = order.groupBy(KEY).agg(F.count(F.lit(1)).cast("int").alias("n"))
    state = order.join(sizes, KEY).select(KEY, "candidate_id", "eliminated_in", "n",
                                          F.coalesce("eliminated_in", "n").alias("left_in"))
    exits = state.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("candidate_id", "left_in"))).alias("exits"))
    orders = join_dimension(weighted_orders(ranked_profile(data)), exits, KEY, "inner", tuning)
    rounds = orders.select(KEY, "ranking", "weight", F.transform("ranking", lambda c: F.col("exits")[c]).alias("left_in"))
    spans = F.transform("ranking", lambda c, i: F.struct(
        c.alias("candidate_id"), F.get("left_in", i).alias("until"),
        (F.coalesce(F.array_max(F.slice("left_in", F.lit(1), i)), F.lit(0)) + 1).alias("round")))
    gained = (rounds.select(KEY, "weight", F.inline(F.filter(spans, lambda s: s["round"] <= s["until"])))
              .groupBy(KEY, "candidate_id", "round").agg(F.sum("weight").alias("gained")))
    so_far = Window.partitionBy(KEY, "candidate_id").orderBy("round")
    last = F.least("left_in", F.col("n") - 1)
    return (state.where("n > 1")
            .select(KEY, "candidate_id", "eliminated_in", F.explode(F.sequence(F.lit(1), last)).alias("round"))
            .join(gained, [KEY, "candidate_id", "round"], "left")
            .select(KEY, "round", "candidate_id", F.coalesce(F.sum("gained").over(so_far), F.lit(0)).alias("votes"),
                    F.coalesce(F.col("round") == F.col("eliminated_in"), F.lit(False)).alias("eliminated")))


# ---------------------------------------------------------------- Plackett-Luce

def _strongly_connected(edges: DataFrame, cands: DataFrame) -> DataFrame:
    """Elections whose support graph (edge a->b when N(a,b) > 0) is strongly connected.

    Forward and backward reachability from each election's lowest candidate id
    grow by one edge step per round until nothing changes; the graph is strongly
    connected when both reach every declared candidate.
    """
    roots = cands.groupBy(KEY).agg(F.min("candidate_id").alias("candidate_id"))
    n = cands.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    full = []
    for src, dst in (("src", "dst"), ("dst", "src")):
        reach = materialize(roots)
        size = reach.count()
        while True:
            step = (reach.join(edges.select(KEY, F.col(src).alias("candidate_id"), F.col(dst).alias("nxt")),
                               [KEY, "candidate_id"])
                    .select(KEY, F.col("nxt").alias("candidate_id")))
            reach = materialize(reach.unionByName(step).distinct())
            new_size = reach.count()
            if new_size == size:
                break
            size = new_size
        counted = reach.groupBy(KEY).agg(F.count(F.lit(1)).alias("reached"))
        full.append(counted.join(n, KEY).where(F.col("reached") == F.col("n")).select(KEY))
    return full[0].join(full[1], KEY)


PARTIAL = "election_id long, ll double, gradient array<double>, curvature array<double>"
STATE = ("election_id long, theta array<double>, trial array<double>, step array<double>, ll double, slope double, "
         "share double, done boolean")
STATE_COLUMNS = [column.split()[0] for column in STATE.split(", ")]
SPREAD = 300  # log-strengths further apart do not share a scale


def _stages(places: pd.Series, n: int, step: int = 5000):
    """Rows that choose at each stage, their choices, and the candidates left to the others then.

    Rows come in parts. Each stage yields (rows, choice, left), where ``left`` has a row of
    zeros and ones for each of them.
    """
    for at in range(0, len(places), step):
        part = places.iloc[at: at + step]
        sizes = part.map(len).to_numpy()
        chosen = np.full((len(part), sizes.max()), -1)
        chosen[np.arange(chosen.shape[1]) < sizes[:, None]] = np.concatenate(part.tolist())
        left = np.ones((len(part), n))
        for k in range(chosen.shape[1]):
            on = np.flatnonzero(chosen[:, k] >= 0)
            left[on, chosen[on, k]] = 0
            yield at + on, chosen[on, k], left[on]


def _likelihood(theta: np.ndarray, weights: np.ndarray, places: pd.Series) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``theta`` with gradient and Hessian.

    What speaks against a choice is summed over the candidates left, never taken as a
    difference from one. So a few ordinary votes still count beside billions of foregone ones.
    Strengths too far apart for one scale are taken relative to the strongest candidate of each
    choice. A point that leaves a choice no chance at all has likelihood minus infinity.
    """
    theta = theta - theta.max()
    strength, n = np.exp(theta), len(theta)
    ll, gradient, curvature = 0.0, np.zeros(n), np.zeros((n, n))
    for on, choice, left in _stages(places, n):
        if theta.min() > -SPREAD:
            weight, own, others = weights[on], strength[choice], left * strength
        else:
            top = np.maximum(theta[choice], np.where(left > 0, theta, -np.inf).max(axis=1))
            weight, own = weights[on], np.exp(theta[choice] - top)
            others = left * np.exp(np.minimum(theta - top[:, None], 0))
        if not own.all():
            return float("-inf"), gradient, curvature
        rest = others.sum(axis=1)
        total = own + rest
        chance = others / total[:, None]
        ll -= weight @ np.log1p(rest / own)
        gradient += np.bincount(choice, weight * rest / total, n) - weight @ chance
        spread = weight @ (chance * (1 - chance)) + np.bincount(choice, weight * own * rest / total ** 2, n)
        chance[np.arange(len(on)), choice] = own / total
        both = (chance * weight[:, None]).T @ chance
        np.fill_diagonal(both, -spread)
        curvature += both
    return ll, gradient, curvature


def _likelihood_sums(frames):
    """Log-likelihood of the trial points with gradient and Hessian, summed per batch and election."""
    for frame in frames:
        out = []
        for election, rows in frame.groupby(KEY):
            ll, gradient, curvature = _likelihood(np.array(rows["trial"].iloc[0]), rows["weight"].to_numpy(float), rows["places"])
            out.append((election, ll, gradient, curvature.ravel()))
        yield pd.DataFrame(out, columns=[KEY, "ll", "gradient", "curvature"])


def _has_maximum(places: pd.Series, n: int) -> bool:
    """Whether chains of 'chosen ahead of' lead from every candidate to every other."""
    reach = np.eye(n)
    for _, choice, left in _stages(places, n):
        reach += np.eye(n)[choice].T @ left
    for _ in range(n.bit_length()):
        reach = np.minimum(reach @ reach, 1)
    return bool((reach > 0).all())


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """The fit of one election from all its orders; no row where there is no maximum."""
    n, weights = int(rows["n"].iloc[0]), rows["weight"].to_numpy(float)
    state = pd.DataFrame([(rows[KEY].iloc[0], *np.zeros((3, n)), float("-inf"), 0.0, 1.0, False)], columns=STATE_COLUMNS)
    if not _has_maximum(rows["places"], n):
        return state[[KEY, "trial"]].iloc[:0]
    while not state["done"].iloc[0]:
        ll, gradient, curvature = _likelihood(state["trial"].iloc[0], weights, rows["places"])
        sums = state.rename(columns={"ll": "old_ll"}).assign(ll=ll, gradient=[gradient], curvature=[curvature.ravel()])
        state = _newton_step(sums).set_axis(STATE_COLUMNS, axis=1)
    return state[[KEY, "trial"]]


def _newton_step(rows: pd.DataFrame) -> pd.DataFrame:
    """One election's next trial point from the sums at its last one.

    A trial that lowers the likelihood halves the step. Otherwise it becomes the new point
    and a full Newton step follows. Sums of a likelihood carry a rounding error, ``slack``. A
    step that promises less gain than that is the last one: it is taken without a trial, since
    close to the maximum every Newton step squares the error that is left.
    """
    old = rows.iloc[0]
    ll, theta, trial, step = rows["ll"].sum(), *(np.array(old[c]) for c in ("theta", "trial", "step"))
    slack = 1e-12 * abs(ll)
    if not (np.isfinite(ll) and ll >= old["old_ll"] + 1e-4 * old["share"] * old["slope"] - slack):
        share = old["share"] / 2
        return pd.DataFrame([(old[KEY], theta, theta + share * step, step, old["old_ll"], old["slope"], share, False)])
    gradient, n = np.sum(rows["gradient"].tolist(), axis=0), len(trial)
    curvature = np.sum(rows["curvature"].tolist(), axis=0).reshape(n, n)
    free = np.arange(n) != trial.argmax()  # strengths have no scale, so the largest stays
    scale = 1 / np.sqrt(np.maximum(-np.diag(curvature)[free], 1e-300))
    new = np.zeros(n)
    new[free] = scale * np.linalg.lstsq(-curvature[np.ix_(free, free)] * scale * scale[:, None],
                                        gradient[free] * scale, rcond=None)[0]
    slope = gradient @ new
    return pd.DataFrame([(old[KEY], trial, trial + new, new, ll, slope, 1.0, slope <= slack)])


def _fit_in_passes(places: DataFrame, fit: DataFrame, profile: Profile, tuning: JoinTuning) -> list[DataFrame]:
    """Fits of elections too large for one task; each table has those that ended in the same pass."""
    own = fit.select(KEY)
    cands = profile.candidates.join(own, KEY, "left_semi")
    ballots = join_dimension(profile.ballots.where("weight > 0"), own, KEY, "inner", tuning)
    edges = P.pairwise_support(Profile(KEY, cands, ballots, profile.elections))
    places = materialize(places)
    zeros = F.transform("ids", lambda _: F.lit(0.0))
    state = materialize(fit.join(_strongly_connected(edges, cands.select(KEY, "candidate_id")), KEY).select(
        KEY, zeros.alias("theta"), zeros.alias("trial"), zeros.alias("step"), F.lit(float("-inf")).alias("ll"),
        F.lit(0.0).alias("slope"), F.lit(1.0).alias("share"), F.lit(False).alias("done")))
    fitted = []
    while state.limit(1).count():
        sums = (join_dimension(places, state.select(KEY, "trial"), KEY, "inner", tuning)
                .mapInPandas(_likelihood_sums, PARTIAL))
        state = materialize(sums.join(state.withColumnRenamed("ll", "old_ll"), KEY)
                            .groupBy(KEY).applyInPandas(_newton_step, STATE))
        fitted.append(state.where("done").select(KEY, "trial"))
        state = state.where("not done")
    return fitted


def plackett_luce(data: ElectionData, tuning: JoinTuning = DEFAULT_TUNING, task_cells: int = 2_000_000) -> DataFrame:
    """Maximum-likelihood Plackett-Luce strengths (summing to 1) by Newton's method.

    A ballot c1..ck contributes, at each stage i, the choice of c_i among the declared
    candidates not yet chosen. The last choice of a complete ranking is forced and carries
    no information, so a ranking has min(k, n - 1) stages. The likelihood is concave in
    the log-strengths, and each election's passes go on until its maximum is reached.

    Elections whose maximum is not attained (support graph not strongly connected) get
    nulls; a single declared candidate gets strength 1.

    An election with up to ``task_cells`` orders times candidates is fitted in one task. For a
    larger one, each pass joins its trial point to its orders and shuffles one sum per task;
    the points are checkpointed each time.
    """
    profile = ranked_profile(data)
    orders = materialize(weighted_orders(profile).where(F.size("ranking") > 0))
    cands = materialize(profile.candidates.select(KEY, "candidate_id"))
    listed = cands.groupBy(KEY).agg(F.array_sort(F.collect_list("candidate_id")).alias("ids"))
    cells = F.coalesce(F.col("n_orders"), F.lit(0)) * F.size("ids")
    fit = materialize(listed.where(F.size("ids") > 1)
                      .join(orders.groupBy(KEY).agg(F.count("*").alias("n_orders")), KEY)
                      .select(KEY, "ids", (cells * F.greatest(F.lit(1), F.size("ids") / 1000) > task_cells).alias("large")))
    stages = F.slice("ranking", 1, F.least(F.size("ranking"), F.size("ids") - 1))
    places = (join_dimension(orders, fit, KEY, "inner", tuning)
              .select(KEY, "weight", "ids", "large", stages.alias("stages"))
              .select(KEY, "weight", "large", F.size("ids").alias("n"),
                      F.transform("stages", lambda c: (F.array_position("ids", c) - 1).cast("int")).alias("places")))
    fitted = [places.where("not large").groupBy(KEY).applyInPandas(_fit, "election_id long, trial array<double>")]
    if fit.where("large").limit(1).count():
        fitted += _fit_in_passes(places.where("large"), fit.where("large"), profile, tuning)
    result = fit.join(reduce(DataFrame.unionByName, fitted), KEY)
    strength = (result.withColumn("top", F.array_max("trial"))
                .withColumn("raw", F.transform("trial", lambda t: F.exp(t - F.col("top"))))
                .withColumn("total", F.aggregate("raw", F.lit(0.0), lambda a, x: a + x))
                .select(KEY, "total", F.inline(F.arrays_zip(F.col("ids").alias("candidate_id"), F.col("raw").alias("s"))))
                .select(KEY, "candidate_id", (F.col("s") / F.col("total")).alias("s")))
    single = listed.where(F.size("ids") == 1).select(KEY, F.lit(1.0).alias("one"))
    return (cands.join(strength, [KEY, "candidate_id"], "left").join(single, KEY, "left")
            .select(KEY, "candidate_id", F.coalesce("s", "one").alias("strength")))
