"""Near-duplicate texts by SimHash, found through an inverted index of fingerprint bytes.

Two fingerprints that differ in at most three bits share at least five of their eight
positional bytes, so one half of the fingerprint keeps at least three of its four. The
index therefore lists fingerprints under every three bytes of a half. Pairs that meet
there count their shared positional bytes, and those with enough are verified bit by bit.
Equal fingerprints are merged first, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, stored, with_row_key
from .components import connected_components

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)  # byte x bit
HALVES = ((0, 1, 2, 3), (4, 5, 6, 7))


def fingerprint(text: str | None, words: int = 3, part: int = 200_000) -> int:
    """Signed 64-bit SimHash of a whole text.

    Words are split at ASCII white space and A-Z are lower-cased. Features are the XXH64
    hashes of the shingles of ``words`` words, repeats included. A text with fewer words
    is one shingle, one without words has the fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(words, len(found))
    starts, ends = starts[: len(found) - span + 1], ends[span - 1:]
    sums = np.zeros(64, dtype=np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for at in range(0, len(starts), part):
        cuts = map(slice, starts[at: at + part].tolist(), ends[at: at + part].tolist())
        hashes = np.fromiter(map(digest, map(joined.__getitem__, cuts)), dtype=np.uint64)
        octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        for place in range(8):  # a byte value's bits count as often as the value occurs
            sums[8 * place: 8 * place + 8] += np.bincount(octets[:, place], minlength=256) @ BITS
    return int.from_bytes(np.packbits(2 * sums > len(starts)).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text)


def byte_at(fp: str, place: int) -> Column:
    return F.shiftrightunsigned(F.col(fp), 56 - 8 * place).bitwiseAND(255)


def index_keys(fp: str, places: list[tuple[int, ...]]) -> Column:
    """One key for each set of byte positions: the set's number and the bytes there."""
    def key(number: int, chosen: tuple[int, ...]) -> Column:
        value = F.lit(number).cast("long")
        for place in chosen:
            value = F.shiftleft(value, 8).bitwiseOR(byte_at(fp, place))
        return value

    return F.array(*(key(n, chosen) for n, chosen in enumerate(places)))


def linked_fingerprints(fingerprints: DataFrame, distance: int = 3, hot: int = 2000) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of column ``fp`` within ``distance`` <= 3 bits.

    A key shared by more than ``hot`` fingerprints is refined: its members are listed
    again under every five bytes. A linked pair shares five, so none is lost.
    """
    if distance > 3:
        raise ValueError("the index guarantees pairs up to 3 bits apart")
    listed = fingerprints.select("fp", F.explode(index_keys("fp", [c for half in HALVES for c in combinations(half, 3)]))
                                 .alias("key"))
    crowded = listed.groupBy("key").count().where(F.col("count") > hot).select("key")
    fine = (listed.join(crowded, "key", "left_semi").select("fp").distinct()
            .select("fp", F.explode(index_keys("fp", list(combinations(range(8), 5)))).alias("key")))
    a, b = F.col("a"), F.col("b")
    shared = sum((byte_at("a", p) == byte_at("b", p)).cast("int") for p in range(8))
    pairs = None
    for rows in (listed.join(crowded, "key", "left_anti"), fine):
        met = (rows.select(F.col("fp").alias("a"), "key")
               .join(rows.select(F.col("fp").alias("b"), "key"), "key")
               .where((a < b) & (shared >= 8 - distance) & (F.bit_count(a.bitwiseXOR(b)) <= distance)).select("a", "b"))
        pairs = met if pairs is None else pairs.union(met)
    return pairs.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """(id, fp, component) of every row: its fingerprint and the smallest id it is linked with.

    Texts are linked when their fingerprints differ in at most ``distance`` bits, also
    through other texts. Null and empty texts have the fingerprint zero and link like any
    others. Rows with a null id get a component but never name one, unless their whole
    group has no id.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .select("id", fingerprint_of(F.col("text"), words).alias("fp")), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "groups")
    members = connected_components(linked_fingerprints(groups, distance))
    named = (members.join(groups, F.col("node") == F.col("fp")).groupBy("component").agg(F.min("first").alias("name")))
    linked = stored(members.join(named, "component").select(F.col("node").alias("fp"), "name"), "linked")
    found = groups.join(linked, "fp", "left").select("fp", F.coalesce("name", "first").alias("component"))
    return rows.join(found, "fp").select(F.col("id").alias(id_col), "fp", "component")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                           distance: int = 3) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: one row of each group stays.

    It is the one with the smallest id. Of rows with equal ids one stays, and a row
    without an id only if its whole group has none.
    """
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, key)
    name = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row_key"))
    found = near_duplicates(rows.select(name.alias("name"), F.col(text_col).alias("text")), "name", "text", words, distance)
    keep = found.where("name.row_key = component.row_key").select(F.col("name.row_key").alias(key))
    return rows.join(keep, key, "left_semi").select(*docs.columns)
