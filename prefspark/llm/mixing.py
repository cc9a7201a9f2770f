"""Training mixes: how much of each source to use, and when.

Every source has a weight schedule over the course of training. Its integral is the
source's share of the words to train on. The source's documents lie one after the other in
an order given by hashes, and the place of a document there is the demand that must have
built up before its turn comes. Inverting the integrated schedule turns that place into a
position in training, by which the documents are sorted.

A source may hold most rows. It is therefore cut along its hash order into buckets of a
bounded number of rows, whose sizes add up to each bucket's first place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

WORDS = r"[^\x20\x09-\x0D]+"


def schedule_area(weights: Column) -> Column:
    """Area below a schedule up to each of its points; weights are evenly spaced and linear in between."""
    halves = F.transform(F.sequence(F.lit(1), F.size(weights) - 1),
                         lambda i: (F.get(weights, i - 1) + F.get(weights, i)) / 2 / (F.size(weights) - 1))
    return F.transform(F.sequence(F.lit(0), F.size(halves)), lambda i: F.aggregate(
        F.slice(halves, F.lit(1), i), F.lit(0.0), lambda total, area: total + area))


def time_of_demand(weights: Column, area: Column, demand: Column) -> Column:
    """When (0 to 1) the area below the schedule reaches ``demand``."""
    steps = F.size(weights) - 1
    step = F.least(F.size(F.filter(area, lambda a: a <= demand)), steps) - 1
    rest = F.greatest((demand - F.get(area, step)) * steps, F.lit(0.0))
    start, end = F.get(weights, step), F.get(weights, step + 1)
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * rest, F.lit(0.0)))
    return (step + F.least(F.coalesce(F.try_divide(2 * rest, start + root), F.lit(0.0)), F.lit(1.0))) / steps


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds each source's ``target`` in words to ``sources`` (source_size, weight).

    All targets together are ``share`` times all words, split by weight. No source gives
    more than ``most`` times its size; what it can't give is split among the others by
    weight. Sources fill up in the order of size to weight, and the level that the others
    reach is highest after the last one that is full.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.try_divide(full, F.col("weight")).asc_nulls_last(), "source_key")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("level", F.try_divide(words * F.lit(float(share)) - before, others))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least(full, F.col("weight") * level)).drop("level")


def mix_documents(docs: DataFrame, schedules: DataFrame, share: float = 1.0, most: float = 2.0,
                  id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  bucket_rows: int = 10_000) -> DataFrame:
    """Choose how many words of each document to train on, and sort documents by their turn.

    ``schedules`` has one row per source: its name in ``source_col`` (null for documents
    without one) and ``weights``, at least one number from 0 up, spread evenly over the
    training. Sources without a row give nothing. One row per source meets in a single task.

    A source is used from start to end of its order, again if its target exceeds its size,
    and its last document is cut where the target is reached. Returns one row per row of
    ``docs``: the id, ``size`` (words; null and empty texts have 0), ``source_size``,
    ``target``, ``taken`` (words used, repeats counted), ``position`` (0 to 1; null if
    unused) and ``uses``, the position and words of every use. Rows are sorted by position.
    Equal rows count one by one. The result depends on the rows alone, not on their order.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), key.alias("source_key"),
                        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"),
                        F.xxhash64(F.col(id_col), text).alias("hash"))
    copies = sized.groupBy("id", "source_key", "size", "hash").agg(F.count("*").alias("copies"))
    rows = stored(copies.select("id", "source_key", "size", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
                                F.xxhash64("hash", "copy").alias("turn")), "mix-rows")
    buckets = rows.count() // bucket_rows + 1
    rows = rows.withColumn("bucket", F.shiftright(F.shiftrightunsigned("turn", 33) * F.lit(buckets), 31))

    sums = stored(rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    points = F.when(F.size("weights") > 1, F.col("weights")).otherwise(F.concat("weights", "weights")).cast("array<double>")
    shapes = schedules.select(key.alias("source_key"), points.alias("weights")).withColumn("area", schedule_area(F.col("weights")))
    sources = (sums.groupBy("source_key").agg(F.sum("words").alias("source_size")).join(shapes, "source_key", "left")
               .withColumn("weight", F.coalesce(F.element_at("area", -1), F.lit(0.0))))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (sums.withColumn("first", F.coalesce(F.sum("words").over(earlier), F.lit(0).cast("long")))
              .drop("words").join(source_targets(sources, share, most), "source_key"))

    ahead = (Window.partitionBy("source_key", "bucket").orderBy(F.shiftrightunsigned("turn", 33), "turn", "id", "size", "copy")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0).cast("long")))
              .join(firsts, ["source_key", "bucket"]))
    rounds = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.try_divide("target", "source_size")), F.lit(1)) - 1)
    goal = F.round("target").cast("long")

    def use(number: Column) -> Column:
        start = F.col("first") + F.col("ahead") + number * F.col("source_size")
        when = time_of_demand(F.col("weights"), F.col("area"), start / goal * F.col("weight"))
        return F.struct(F.when(start < goal, when).alias("position"),
                        F.greatest(F.least(F.col("size"), goal - start), F.lit(0).cast("long")).alias("words"))

    uses = F.when(F.col("size") > 0, F.filter(F.transform(F.coalesce(rounds, F.array(F.lit(0).cast("long"))), use),
                                              lambda u: u["words"] > 0))
    return (placed.withColumn("uses", F.coalesce(uses, F.array().cast("array<struct<position:double,words:bigint>>")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]).alias("taken"),
                    F.get("uses", F.lit(0))["position"].alias("position"), "uses")
            .orderBy(F.asc_nulls_last("position"), id_col))


def training_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every use of a document (id, position, words) in the order of training."""
    return mixed.select(id_col, F.inline("uses")).orderBy("position", id_col)
