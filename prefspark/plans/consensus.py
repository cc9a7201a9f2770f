"""Kemeny-Young consensus rankings: orders of all candidates that the fewest voters disagree with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ElectionData
from .elections import KEY, support_graph

EXACT_SIZE = 12  # groups of candidates up to this size are ranked by going through all their subsets


def disagreement(against: np.ndarray, order: np.ndarray) -> int:
    """Weight of those who prefer the later of two candidates; ``against[a, b]`` prefer b to a."""
    return int(np.triu(against[np.ix_(order, order)], 1).sum())


def best_order(against: np.ndarray) -> list[int]:
    """The order with the least disagreement, the smallest of several, by subsets of candidates.

    ``cost[s]`` is the least disagreement within the candidates of bit set ``s``, which come
    last. Whoever leads them adds what speaks for the others.
    """
    n = len(against)
    sets = np.arange(1 << n)
    cost = np.zeros(1 << n, dtype=np.int64)
    ahead = np.zeros((n, 1 << n), dtype=np.int64)  # who prefers some of a set to a candidate
    for c in range(n):
        ahead[:, 1 << c: 2 << c] = ahead[:, : 1 << c] + against[:, c: c + 1]
    size = np.bitwise_count(sets)
    for k in range(1, n + 1):
        level = sets[size == k]
        costs = np.full((n, len(level)), np.iinfo(np.int64).max)
        for c in range(n):
            own = level >> c & 1 == 1
            rest = level[own] ^ (1 << c)
            costs[c, own] = cost[rest] + ahead[c, rest]
        cost[level] = costs.min(axis=0)
    order, left = [], (1 << n) - 1
    while left:
        c = next(c for c in range(n) if left >> c & 1 and cost[left] == cost[left ^ 1 << c] + ahead[c, left ^ 1 << c])
        order.append(c)
        left ^= 1 << c
    return order


def improve(against: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Move single candidates to their best place until no move lowers the disagreement.

    Each step compares all places of all candidates at once and makes the best move.
    """
    margin, n = against - against.T, len(order)
    at = np.arange(n)
    while True:
        # Cost of putting each candidate (row) before each place of the present order, against the first place.
        cost = np.zeros((n, n + 1), dtype=np.int64)
        np.cumsum(margin[np.ix_(order, order)].T, axis=1, out=cost[:, 1:])
        gain = cost[at, at] - cost.min(axis=1)
        c = int(gain.argmax())
        if gain[c] <= 0:
            return order
        to = int(cost[c].argmin())
        order = np.insert(np.delete(order, c), to - (to > c), order[c])


def better_windows(against: np.ndarray, order: np.ndarray, width: int = 9) -> np.ndarray:
    """Order every ``width`` neighbours as well as possible, and move single ones, until nothing gains."""
    order, cost = improve(against, order), None
    while cost is None or disagreement(against, order) < cost:
        cost = disagreement(against, order)
        for at in {*range(0, max(len(order) - width, 1), width // 2), max(len(order) - width, 0)}:
            part = np.sort(order[at: at + width])
            order[at: at + width] = part[best_order(against[np.ix_(part, part)])]
        order = improve(against, order)
    return order


def searched_order(against: np.ndarray, starts: int, seed: int) -> list[int]:
    """A good order of many candidates, from several starts: by net support, and from shaken best orders."""
    draw, n = np.random.default_rng(seed), len(against)
    best = better_windows(against, np.argsort((against - against.T).sum(axis=1), kind="stable"))
    cost, size = disagreement(against, best), max(4, n // 4)
    for _ in range(max(5, min(starts, starts * 3600 // n ** 2))):
        at = int(draw.integers(0, n - size + 1))
        shaken = best.copy()
        shaken[at: at + size] = draw.permutation(shaken[at: at + size])
        shaken = improve(against, shaken)
        new = disagreement(against, shaken)
        if new < cost:
            best, cost = shaken, new
    return better_windows(against, best).tolist()


def tiers(against: np.ndarray) -> list[np.ndarray]:
    """Groups of candidates, best first, such that each member beats every member of later groups.

    Going down by number of wins, a group ends where the wins and half ties so far are as many
    as they can be. Some best order keeps to these groups, so each one is ranked by itself.
    """
    margin = against.T - against
    wins = (np.sign(margin) + 1).sum(axis=1) - 1  # two for a win, one for a tie
    order, n = np.argsort(-wins, kind="stable"), len(against)
    m = np.arange(1, n + 1)
    closed = np.cumsum(wins[order]) == m * (m - 1) + 2 * m * (n - m)
    return np.split(order, m[closed][:-1])


def consensus(ids: np.ndarray, against: np.ndarray, starts: int, seed: int) -> tuple[list[int], int]:
    """The consensus ranking of ``ids`` and its disagreement."""
    order = []
    for tier in tiers(against):
        tier = np.sort(tier)
        part = against[np.ix_(tier, tier)]
        order += tier[best_order(part) if len(tier) <= EXACT_SIZE else searched_order(part, starts, seed)].tolist()
    if len(ids) > EXACT_SIZE:
        order = improve(against, np.array(order)).tolist()
    return ids[order].tolist(), disagreement(against, np.array(order))


def kemeny_young(data: ElectionData, starts: int = 200) -> DataFrame:
    """The ranking of all candidates of each election that voters disagree with least, and that disagreement.

    A ranking's disagreement is the support N(b, a) of every pair that it puts the other way
    round. The tiers that beat all later ones are ranked by themselves. Up to 12 candidates the
    least disagreement is found, and of equal rankings the smallest; a tier of more than 12 is
    searched from ``starts`` starts (fewer above 60 candidates, where each costs more), and no
    single move can improve the result. One election's margins meet in one task: they grow with
    its candidates, not with its ballots.
    """
    graph = support_graph(data)

    def rank(key: tuple, members: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(members["candidate_id"].to_numpy())
        against = np.zeros((len(ids), len(ids)), dtype=np.int64)
        against[np.searchsorted(ids, edges["dst"]), np.searchsorted(ids, edges["src"])] = edges["weight"]
        ranking, cost = consensus(ids, against, starts, abs(int(key[0])))
        return pd.DataFrame({KEY: [key[0]], "ranking": [ranking], "disagreement": [cost]})

    members = graph.candidates.select(F.col(KEY).alias("of"), "candidate_id")
    return (members.groupBy("of").cogroup(graph.edges.groupBy(KEY))
            .applyInPandas(rank, f"{KEY} long, ranking array<long>, disagreement long"))
