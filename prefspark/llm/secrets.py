"""Secrets in texts, with the corpus-wide ownership of each value as evidence.

Patterns find candidates. How many owners and repositories hold the same value then tells
what it is: a value that many owners share, or that one owner has in many places, was
copied from some manual, while a value with one owner and few places looks live. Each
different text of an owner counts as a repository. Values leave the text only as hashes.
Everything here is built-in column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

ASSIGN, ACCESS, HEX, TOKEN = "assign", "access", "hex", "token"
#: kind: pattern, group that holds the value, least length of the value.
PATTERNS = {
    ASSIGN: (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ACCESS: (r"AKIA[A-Z0-9]{14,}", 0, 18),
    HEX: (r"[0-9a-f]{16,}", 0, 16),
}
#: Unnamed tokens mix cases and digits. They count only where ownership supports them.
TOKEN_PATTERN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                 r"[A-Za-z0-9+/_-]{20,}+")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:bigint>>"


def spans_of(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as (start, rank, end, kind, hash of the value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), values.alias("value"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["before"])
        end = start + F.coalesce(F.length(row["match"]), F.lit(0))
        own = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                       F.xxhash64(row["value"]).alias("value"))
        kept = F.when(F.length(row["value"]) >= least, F.array(own)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    empty = F.array().cast(SPANS)
    walked = F.aggregate(rows, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source",
                 example_owners: int = 5, example_repositories: int = 10) -> DataFrame:
    """Secrets of every different text of ``docs``, one row each.

    ``text_key`` is the text's SHA-256 (see ``text_key``). ``base`` has the pattern
    matches and ``spans`` also unnamed tokens that a single owner has in fewer than
    ``example_repositories`` different texts. ``live`` has the spans whose value is in
    fewer texts than that and has fewer than ``example_owners`` owners. Copies of a text
    with the same owner count once. Spans are ordered by start, then kind. Null texts count
    as empty; a null owner is an owner of its own.
    """
    text = F.col("text")
    kinds = [(kind, rank, *rest) for rank, (kind, rest) in enumerate(PATTERNS.items())]
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    rows = rows.select("owner", text_key(text).alias("text_key"),
                       F.array_sort(F.concat(*(spans_of(text, *k) for k in kinds))).alias("base"),
                       spans_of(text, TOKEN, len(kinds), TOKEN_PATTERN, 0, 20).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    held = stored(rows.withColumn("tokens", F.when(F.size("tokens") > 0, apart).otherwise(F.col("tokens")))
                  .groupBy("text_key", "owner").agg(F.first("base").alias("base"), F.first("tokens").alias("tokens")), "secrets")
    values = held.select("owner", F.explode(F.array_distinct(F.concat(
        F.transform("base", lambda s: s["value"]), F.transform("tokens", lambda s: s["value"])))).alias("value"))
    owned = (values.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    texts = held.groupBy("text_key").agg(F.first("base").alias("base"), F.first("tokens").alias("tokens"))
    few = F.col("repositories") < example_repositories
    judged = (texts.select("text_key", F.explode(F.concat("base", "tokens")).alias("span"))
              .withColumn("value", F.col("span.value")).join(owned, "value")
              .where((F.col("span.kind") != TOKEN) | ((F.col("owners") == 1) & few))
              .groupBy("text_key").agg(
                  F.array_sort(F.collect_list("span")).alias("spans"),
                  F.array_sort(F.collect_list(F.when((F.col("owners") < example_owners) & few, F.col("span")))).alias("live")))
    none = F.array().cast(SPANS)
    return (texts.select("text_key", "base").join(judged, "text_key", "left")
            .select("text_key", "base", F.coalesce("spans", none).alias("spans"), F.coalesce("live", none).alias("live")))


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def redact_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", example_owners: int = 5,
                   mark: str = "[secret]", example_repositories: int = 10) -> DataFrame:
    """``docs`` with live-looking secrets replaced by ``mark``; widely copied examples stay."""
    live = (find_secrets(docs, text_col, owner_col, example_owners, example_repositories).where(F.size("live") > 0)
            .select(F.col("text_key").alias("__key"), F.col("live").alias("__live")))
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        part = F.concat(text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"))

    walked = F.aggregate("__live", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                         lambda s: F.concat(F.array_join(s["parts"], ""),
                                            text.substr(s["at"] + 1, F.length(text))))
    return (docs.withColumn("__key", text_key(text)).join(live, "__key", "left")
            .withColumn(text_col, F.when(F.col("__live").isNull(), text).otherwise(walked)).select(*docs.columns))
