"""Approximate nearest neighbours: a navigable small-world graph per shard.

Vectors are dealt into shards of bounded size by hash. Each shard gets a hierarchy of
graphs, kept as flat arrays of neighbour numbers, and every query searches every shard.
Spark then merges the shards' best. Searches run for many queries side by side in numpy.

Largest inner product is turned into smallest distance by one more coordinate, which gives
all stored vectors the same norm. Returned scores come from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


class SmallWorld:
    """Levels of flat neighbour arrays over ``vectors``, all of one norm, highest level first."""

    def __init__(self, vectors: np.ndarray, links: int = 16, width: int = 64, seed: int = 5, levels=None):
        self.vectors, self.links = vectors, links
        if levels is not None:
            self.levels = levels
            return
        n = len(vectors)
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
        self.levels = [np.full((n, links * (2 if k == 0 else 1)), -1, dtype=np.int32) for k in range(height.max(initial=0), -1, -1)]
        order, done = np.argsort(-height, kind="stable"), 0
        self.entry = int(order[0]) if n else 0
        while done < n:
            batch = order[done: done + min(1024, max(32, done))]
            self._insert(batch, height[batch], width, done)
            done += len(batch)

    def _insert(self, batch: np.ndarray, height: np.ndarray, width: int, done: int) -> None:
        start = np.full((len(batch), 1), self.entry)
        for depth, table in enumerate(self.levels):
            level = len(self.levels) - 1 - depth
            found = self._search(self.vectors[batch], start, table, width) if done else np.full((len(batch), 1), -1)
            start = np.where(found[:, :1] >= 0, found[:, :1], self.entry)
            here = np.flatnonzero(height >= level)
            if not len(here):
                continue
            own = batch[here]
            among = self.vectors[own] @ self.vectors[own].T  # newcomers also link with each other
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, : self.links]
            peers = np.where(np.take_along_axis(among, near, 1) > -np.inf, own[near], -1)
            self._link(table, own, np.hstack([found[here], peers]))

    def _link(self, table: np.ndarray, own: np.ndarray, options: np.ndarray) -> None:
        table[own, : self.links] = self._choose(own, options, self.links)
        a, b = np.repeat(own, self.links), table[own, : self.links].ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.argsort(b, kind="stable")  # the other direction, for all receivers at once
        a, b = a[order], b[order]
        to, first, count = np.unique(b, return_index=True, return_counts=True)
        most = 4 * self.links  # later newcomers of a crowded receiver reach it by their own links
        back = np.full((len(to), most), -1, dtype=np.int64)
        rank = np.arange(len(b)) - np.repeat(first, count)
        ok = rank < most
        back[np.repeat(np.arange(len(to)), count)[ok], rank[ok]] = a[ok]
        table[to] = self._choose(to, np.hstack([table[to], back]), table.shape[1])

    def _choose(self, own: np.ndarray, options: np.ndarray, most: int) -> np.ndarray:
        """The nearest options that are nearer to the node than to a chosen one, then the nearest others."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        options[options == own[:, None]] = -1
        score = np.einsum("nkd,nd->nk", self.vectors[options], self.vectors[own])
        score[options < 0] = -np.inf
        order = np.argsort(-score, axis=1)[:, : 2 * most]
        options, score = np.take_along_axis(options, order, 1), np.take_along_axis(score, order, 1)
        vectors = self.vectors[options]
        between = np.einsum("nkd,njd->nkj", vectors, vectors)
        chosen = np.zeros(options.shape, dtype=bool)
        for k in range(options.shape[1]):
            rival = np.where(chosen[:, :k], between[:, k, :k], -np.inf).max(axis=1, initial=-np.inf)
            chosen[:, k] = (options[:, k] >= 0) & (rival < score[:, k]) & (chosen.sum(axis=1) < most)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        out = np.full((len(own), most), -1, dtype=np.int64)
        out[:, : first.shape[1]] = np.take_along_axis(options, first, 1)
        return out

    def _search(self, queries: np.ndarray, start: np.ndarray, table: np.ndarray, width: int, beam: int = 4) -> np.ndarray:
        """The best ``width`` nodes found for each query, best first, padded with -1."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last column is for -1
        seen[:, -1] = True
        best = np.full((len(queries), width), -1, dtype=np.int64)
        best[:, : start.shape[1]] = start
        score = np.full(best.shape, -np.inf, dtype=np.float32)
        score[:, : start.shape[1]] = np.einsum("nkd,nd->nk", self.vectors[start], queries)
        seen[rows, best] = True
        fresh = best >= 0
        active = np.arange(len(queries))
        while len(active):
            pick = np.argsort(~fresh[active], axis=1, kind="stable")[:, :beam]  # rows are sorted, so the best come first
            own = active[:, None]
            nodes = np.where(fresh[own, pick], best[own, pick], -1)
            fresh[own, pick] = False
            near = np.where(nodes[:, :, None] >= 0, table[nodes], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[own, near]] = -1
            seen[own, near] = True
            gained = np.einsum("nkd,nd->nk", self.vectors[near], queries[active])
            gained[near < 0] = -np.inf
            scores = np.hstack([score[active], gained])
            order = np.argsort(-scores, axis=1)[:, :width]
            best[active] = np.take_along_axis(np.hstack([best[active], near]), order, 1)
            fresh[active] = np.take_along_axis(np.hstack([fresh[active], near >= 0]), order, 1)
            score[active] = np.take_along_axis(scores, order, 1)
            active = active[fresh[active].any(axis=1)]
        return best

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        start = np.full((len(queries), 1), self.entry)
        for table in self.levels[:-1]:
            start = self._search(queries, start, table, 8)[:, :1]
        return self._search(queries, start, self.levels[-1], width)


def usable(vector: Column) -> Column:
    """True for vectors with finite, non-null components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, shard_rows: int = 12_500, query_rows: int = 1000, width: int = 160) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Nearness is the largest inner product in double precision, ties go to the smaller id.
    A query never finds the row with its own id. Fewer candidates than ``k`` give fewer
    rows. Null or zero vectors and those with null, NaN or infinite components take no
    part; neither do rows with a null id. All vectors must have one length.
    """
    pick = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                       .where(F.col("id").isNotNull() & usable(F.col("v"))))
    rows, asked = pick(vectors), pick(queries)
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-asked.count() // query_rows))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        data = matrix(table["v"].combine_chunks())
        square = (data * data).sum(axis=1)
        lifted = np.hstack([data, np.sqrt(np.maximum(0, square.max() - square))[:, None]])
        world = SmallWorld(np.ascontiguousarray(lifted, dtype=np.float32))
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                         "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                         "data": pa.array([data.tobytes()], pa.binary()),
                         "entry": pa.array([world.entry], pa.int32()),
                         "levels": pa.array([[level.tobytes() for level in world.levels]], pa.list_(pa.binary()))})

    index = stored(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                   .groupBy("shard").applyInArrow(build, "shard int, ids binary, data binary, entry int, levels array<binary>"),
                   "graphs")
    grouped = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
               .groupBy("block").agg(F.collect_list(F.struct("id", "v")).alias("queries"))
               .select("queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, world, ids, data = None, None, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if held != (shard := batch["shard"][row].as_py()):
                    held, ids = shard, np.frombuffer(batch["ids"][row].as_buffer(), dtype=np.int64)
                    data = np.frombuffer(batch["data"][row].as_buffer(), dtype=np.float64).reshape(len(ids), -1)
                    square = (data * data).sum(axis=1)
                    lifted = np.hstack([data, np.sqrt(np.maximum(0, square.max() - square))[:, None]]).astype(np.float32)
                    levels = [np.frombuffer(x.as_buffer(), dtype=np.int32).reshape(len(ids), -1) for x in batch["levels"][row]]
                    world = SmallWorld(lifted, levels=levels)
                    world.entry = batch["entry"][row].as_py()
                block = batch["queries"][row].values
                own, vectors = block.field("id").to_numpy(), matrix(block.field("v"))
                if len(ids) <= width:
                    found = np.tile(np.arange(len(ids)), (len(own), 1))
                else:
                    found = world.search(np.hstack([vectors, np.zeros((len(own), 1))]).astype(np.float32), width)
                score = np.einsum("nkd,nd->nk", data[found], vectors)
                score[(found < 0) | (ids[found] == own[:, None])] = -np.inf
                order = np.lexsort((ids[found], -score), axis=1)[:, :k]
                score, near = np.take_along_axis(score, order, 1), ids[np.take_along_axis(found, order, 1)]
                ok = score > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, ok.sum(axis=1))), pa.array(near[ok]),
                                                  pa.array(score[ok])], ["query_id", "id", "score"])

    met = (grouped.join(index, "shard").select("shard", "ids", "data", "entry", "levels", "queries")
           .mapInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
