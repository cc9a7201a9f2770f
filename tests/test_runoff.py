"""Instant-runoff and Plackett-Luce against brute-force versions on small elections."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from prefspark.plans import runoff as R
from prefspark.plans.elections import ranked_profile
from prefspark.sources.tables import ElectionData

from .fixtures import fixture_data


@pytest.fixture(scope="module")
def data(spark):
    return fixture_data(spark)


def _profiles(data):
    """Declared candidates and (weight, ranking) ballots of every soc/soi election, collected."""
    prof = ranked_profile(data)
    cands, ballots = {}, {}
    for r in prof.candidates.select("election_id", "candidate_id").collect():
        cands.setdefault(r[0], []).append(r[1])
    for r in prof.ballots.select("election_id", "weight", "ranking").collect():
        ballots.setdefault(r[0], []).append((r[1], list(r[2])))
    return cands, ballots


def brute_force_runoff(cands, ballots):
    """Round-by-round instant runoff, one elimination per round."""
    out = {}
    remaining = set(cands)
    rnd = 0
    while len(remaining) > 1:
        rnd += 1
        totals = {c: 0 for c in remaining}
        for w, ranking in ballots:
            top = next((c for c in ranking if c in remaining), None)
            if top is not None:
                totals[top] += w
        loser = min(remaining, key=lambda c: (totals[c], -c))
        out[loser] = rnd
        remaining.discard(loser)
    n = len(cands)
    return {c: (out.get(c), 1 if c not in out else n - out[c] + 1) for c in cands}


def reference_strengths(cands, ballots):
    """Plackett-Luce MLE by Newton steps with a backtracking line search (small inputs only)."""
    ids = sorted(cands)
    n = len(ids)
    idx = {c: i for i, c in enumerate(ids)}
    data = [(float(w), [idx[c] for c in r][: n - 1]) for w, r in ballots if w > 0 and r]

    def evaluate(theta):
        s = np.exp(theta - theta.max())
        ll, g, h = 0.0, np.zeros(n), np.zeros((n, n))
        for w, r in data:
            rem = np.ones(n, bool)
            for c in r:
                total = s[rem].sum()
                p = np.where(rem, s / total, 0.0)
                ll += w * (np.log(s[c]) - np.log(total))
                g -= w * p
                g[c] += w
                h -= w * (np.diag(p) - np.outer(p, p))
                rem[c] = False
        return ll, g, h

    theta = np.zeros(n)
    for _ in range(200):
        ll, g, h = evaluate(theta)
        keep = [i for i in range(n) if i != int(np.argmax(theta))]
        d = np.zeros(n)
        d[keep] = np.linalg.solve(h[np.ix_(keep, keep)], -g[keep])
        t = 1.0
        while evaluate(theta + t * d)[0] < ll + 1e-4 * t * (g @ d) and t > 1e-12:
            t /= 2
        theta = theta + t * d
        if np.abs(t * d).max() < 1e-12:
            break
    s = np.exp(theta - theta.max())
    s /= s.sum()
    return {c: s[idx[c]] for c in ids}


def _runoff_rows(df):
    return {(r["election_id"], r["candidate_id"]): (r["eliminated_in"], r["place"]) for r in df.collect()}


@pytest.mark.parametrize("task_cells", [0, 2_000_000])
def test_plackett_luce_fixtures(data, task_cells):
    got = {}
    for r in R.plackett_luce(data, task_cells=task_cells).collect():
        got.setdefault(r["election_id"], {})[r["candidate_id"]] = r["strength"]
    cands, ballots = _profiles(data)
    for e in (1, 3, 5, 7):
        ref = reference_strengths(cands[e], ballots[e])
        assert sum(got[e].values()) == pytest.approx(1.0, abs=1e-12)
        for c, v in ref.items():
            assert got[e][c] == pytest.approx(v, abs=1e-8), (e, c)
    assert got[7][1] == pytest.approx(3e9 / (3e9 + 1), abs=1e-12)
    # some candidate is never chosen ahead of another: no maximum at positive strengths
    for e in (2, 4, 6):
        assert all(v is None for v in got[e].values())


def _strongly_connected(cands, ballots):
    """Whether every candidate reaches every other along 'chosen ahead of' edges."""
    ids = set(cands)
    ahead = {c: set() for c in ids}
    for w, r in ballots:
        if w <= 0:
            continue
        for i, a in enumerate(r):
            later = set(r[i + 1:]) | (ids - set(r))
            ahead[a] |= later - {a}

    def reach(start, edges):
        seen, todo = {start}, [start]
        while todo:
            for b in edges[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return seen

    back = {c: {a for a in ids if c in ahead[a]} for c in ids}
    root = min(ids)
    return reach(root, ahead) == ids and reach(root, back) == ids


def test_plackett_luce_matches_reference(spark, data_root):
    data = ElectionData.from_folder(spark, f"{data_root}/sf0.001")
    cands, ballots = _profiles(data)
    got = {}
    for r in R.plackett_luce(data).collect():
        got.setdefault(r["election_id"], {})[r["candidate_id"]] = r["strength"]
    assert set(got) == set(cands)
    for e, cs in cands.items():
        if len(cs) == 1:
            assert got[e] == {cs[0]: 1.0}
        elif not _strongly_connected(cs, ballots.get(e, [])):
            assert all(v is None for v in got[e].values()), e
        else:
            ref = reference_strengths(cs, ballots[e])
            for c, v in ref.items():
                assert got[e][c] == pytest.approx(v, abs=1e-8), (e, c)


def test_fit_settles_beside_enormous_weights():
    """A few ordinary votes beside billions of equal ones decide the strengths of all but the first."""
    places = pd.Series([np.array(p) for p in ([0, 1], [1, 2], [2, 1], [1, 0], [2, 0])])
    rows = pd.DataFrame({"election_id": 1, "weight": [3_999_999_999, 40, 25, 7, 9], "n": 3, "places": places})
    theta = R._fit(rows)["trial"].iloc[0]
    _, gradient, _ = R._likelihood(theta, rows["weight"].to_numpy(float), places)
    assert np.abs(gradient).max() < 1e-3


def test_steps_that_go_too_far_are_halved():
    """A trial that leaves a choice without any chance is not taken for a better one."""
    places = pd.Series([np.array(p) for p in ([0], [1], [2])])
    far = np.array([0.0, -2000.0, -900.0])
    ll, gradient, curvature = R._likelihood(far, np.array([3.0, 2.0, 1.0]), places)
    assert ll == -np.inf
    rows = pd.DataFrame({"election_id": [1], "theta": [np.zeros(3)], "trial": [far], "step": [far], "old_ll": [-7.0],
                         "slope": [1.0], "share": [1.0], "ll": [ll], "gradient": [gradient], "curvature": [curvature.ravel()]})
    _, theta, trial, _, ll, _, share, done = R._newton_step(rows).iloc[0]
    assert (list(theta), list(trial), ll, share, done) == ([0, 0, 0], [0, -1000, -450], -7.0, 0.5, False)


def test_likelihood_of_strengths_far_apart():
    """Choices between weak candidates count in full however strong the others are."""
    ll, gradient, _ = R._likelihood(np.array([0.0, -900.0, -900.0]), np.ones(2), pd.Series([np.array([0, 1]), np.array([0, 2])]))
    assert ll == pytest.approx(-2 * np.log(2)) and gradient == pytest.approx(np.zeros(3))
