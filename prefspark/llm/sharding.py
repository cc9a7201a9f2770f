"""Balanced shards that keep linked documents together, by label propagation.

The rows of a link start in shards by hash. In each round, the rows of a link move
together to the shard that holds most of them and has space for all, as far as that
shard's quota allows. Each link stays in the shard that it reached. Rows without a link
then fill the shards up to equal sizes. A link moves on only where its shard has no space
left, and is split only if no shard has space for the whole of it.
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored


def propagate(hubs: DataFrame, shards: int, capacity: float, rounds: int) -> DataFrame:
    """Gather the rows of each of ``hubs`` (hub, size, held) in one shard.

    ``held`` lists (n, shard): how many of the hub's rows are where. A hub is drawn to the
    shard with most of its rows among those with space for the others. Each shard takes in
    newcomers up to its free space; a hash decides who comes when more want to. A hub that
    was turned away may be drawn elsewhere in the next round.
    """
    for number in range(rounds):
        load = {r["shard"]: r["n"] for r in hubs.select(F.explode("held").alias("h")).groupBy("h.shard")
                .agg(F.sum("h.n").alias("n")).collect()}
        free = [max(0.0, capacity - load.get(k, 0)) for k in range(shards)]
        space = F.array(*map(F.lit, free))
        fits = F.filter("held", lambda h: h["n"] + space[h["shard"]] >= F.col("size"))
        drawn = F.array_max(F.transform(fits, lambda h: F.struct(
            h["n"].alias("n"), F.xxhash64("hub", h["shard"]).alias("tie"), h["shard"].alias("shard"))))
        wish = stored(hubs.withColumn("to", F.when(F.size("held") > 1, drawn)), "wishes")
        movers = {r["shard"]: r["n"] for r in wish.where("to is not null").groupBy("to.shard")
                  .agg(F.sum(F.col("size") - F.col("to.n")).alias("n")).collect()}
        if not movers:
            break
        quota = F.array(*(F.lit(min(1.0, free[k] / movers.get(k, 1))) for k in range(shards)))
        chance = F.pmod(F.xxhash64("hub", F.lit(number)), F.lit(1_000_000)) / 1_000_000
        united = F.array(F.struct(F.col("size").alias("n"), F.col("to.shard").alias("shard")))
        hubs = wish.select("hub", "size", F.when(F.col("to").isNotNull() & (chance < quota[F.col("to.shard")]), united)
                           .otherwise(F.col("held")).alias("held"))
    return hubs


def settle(classes: list[tuple[int, int, int]], room: list[int]) -> tuple[list[tuple], list[tuple[int, int]]]:
    """Shards of all hubs, given as (size, shard, count), so that no shard exceeds its ``room``.

    Returns runs (size, shard, count, section) and the line of rows (count, shard) that
    the sections make when laid end to end. Sections below ``len(room)`` are shards with
    whole hubs, then each split hub has one, and rows without a hub come last.

    Large hubs settle first, those of the shard itself before others. Others go where they
    displace only rows without a hub, if there is such a place.
    """
    room, shards = list(room), range(len(room))
    held, runs, cuts, split = [0] * len(room), [], [], 0
    waiting = [sum(size * n for size, at, n in classes if at == k) for k in shards]
    for size, group in groupby(sorted(classes, reverse=True), key=lambda c: c[0]):
        away = []

        def take(label: int, k: int, n: int) -> None:
            runs.append((size, label, n, k))
            room[k] -= n * size
            held[k] += n * size

        for _, label, n in group:
            waiting[label] -= n * size
            stay = min(n, room[label] // size)
            if stay:
                take(label, label, stay)
            away.append((label, n - stay))
        for label, n in away:
            while n:
                k = max((k for k in shards if room[k] >= size), key=lambda k: room[k] - waiting[k], default=None)
                if k is None:  # cut over the emptiest shards
                    runs.append((size, label, 1, len(room) + split))
                    split, n, rest = split + 1, n - 1, size
                    while rest:
                        k = max(shards, key=room.__getitem__)
                        part = min(rest, room[k])
                        cuts.append((part, k))
                        room[k] -= part
                        rest -= part
                    continue
                moved = min(n, (room[k] - waiting[k]) // size if room[k] - waiting[k] >= size else room[k] // size)
                take(label, k, moved)
                n -= moved
    return runs, [(n, k) for k, n in enumerate(held)] + cuts + [(n, k) for k, n in enumerate(room)]


def numbered(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with ``at``, each row's place from 0 on in the order of ``keys``."""
    line = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), name)
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for r in line.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per written partition
        offsets += [F.lit(r["part"]), F.lit(before).cast("long")]
        before += r["count"]
    at = F.create_map(*offsets)[part] + within if offsets else F.col("place")
    return line.withColumn("at", at).drop("place")


def shard_documents(docs: DataFrame, link: Column, shards: int = 16, rounds: int = 4, id_col: str = "doc_id",
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """(id, shard, slot) and the ``carry`` columns of every row of ``docs``.

    ``link`` is a 64-bit hash; rows with equal values are linked, rows with null are not.
    Shards are numbered from 0 and their row counts differ by one at most. Slots number a
    shard's rows from 0 without gaps. Linked rows share a shard, unless they are more than
    any shard has space for beside other links; then they take as few shards as possible.
    Rows with equal or null ids are placed one by one.
    """
    carry = carry or {}
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              link.alias("hub"), *(c.alias(n) for n, c in carry.items()))
                  .withColumn("hub", F.coalesce("hub", F.xxhash64(F.lit("alone"), "row")))
                  .withColumn("start", F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")), "rows")
    total = rows.count()
    hubs = stored(rows.groupBy("hub", F.col("start").alias("shard")).agg(F.count("*").alias("n"))
                  .groupBy("hub").agg(F.sum("n").alias("size"), F.collect_list(F.struct("n", "shard")).alias("held"))
                  .where("size > 1"), "hubs")
    moved = propagate(hubs, shards, total / shards, rounds)
    ranked = numbered(moved.select("hub", "size", F.array_max("held")["shard"].alias("label")),
                      ["size", "label", "hub"], "ranked")
    # Hubs of one size and shard are alike, so counting them is enough to place them.
    classes = [tuple(r) for r in ranked.groupBy("size", "label").count().collect()]
    runs, line = settle(classes, [total // shards + (k < total % shards) for k in range(shards)])
    plan, first = [], 0
    for size, label, n, section in sorted(runs):
        plan.append({"size": size, "label": label, "first": first, "end": first + n, "section": section})
        first += n
    plan = (docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)), "array<struct<size:bigint,label:int,first:bigint,end:bigint,section:int>>"))))
    placed = (ranked.join(F.broadcast(plan), ["size", "label"]).where("at >= first and at < end")
              .select("hub", "section"))
    ordered = numbered(rows.join(placed, "hub", "left").withColumn("section", F.coalesce("section", F.lit(2**31 - 1)))
                       .select("id", "section", "hub", "row", *carry), ["section", "hub", "row"], "line")
    pieces, at, filled = [], 0, [0] * shards
    for n, k in line:
        if n:
            pieces.append({"first": at, "shard": k, "slot": filled[k]})
            at, filled[k] = at + n, filled[k] + n
    pieces = F.from_json(F.lit(json.dumps(pieces)), "array<struct<first:bigint,shard:int,slot:bigint>>")
    piece = F.array_max(F.filter(pieces, lambda p: p["first"] <= F.col("at")))
    return (ordered.withColumn("piece", piece)
            .select(F.col("id").alias(id_col), "piece.shard",
                    (F.col("piece.slot") + F.col("at") - F.col("piece.first")).alias("slot"), *carry))
