"""Benchmark passages in a corpus: SimHash windows, a Hamming index and an exact check.

A window has as many words as the benchmark item it is held against. Only windows that
share a shingle with an item of their size can be similar, so only those get a SimHash
fingerprint. Fingerprints are cut into eight blocks of eight bits. Two fingerprints within
23 bits have a block that differs in two bits at most, and the index lists items under all
such blocks, so it misses no pair within that radius. Survivors are verified by their
weighted shingles. Items shorter than a shingle have to occur word for word. Everything here is built-in column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, stored, with_row_key

BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Block values that differ from 0 in at most two bits.
NEAR_BLOCKS = [v for v in range(1 << BLOCK_BITS) if v.bit_count() <= BLOCK_RADIUS]
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-cased words; anything but letters and digits separates them."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words; a shorter text is one run, an empty one none."""
    size = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))),
                       lambda k: F.xxhash64(F.slice(words, k, n)))
    return F.when(size > 0, runs).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of hashes, repeats included."""
    call, one, zero = F.call_function, F.lit(1).cast("long"), F.lit(0).cast("long")

    def bit(k: Column) -> Column:
        votes = F.aggregate(hashes, zero, lambda n, h: n + call("shiftrightunsigned", h, k).bitwiseAND(one))
        return F.when(votes * 2 > F.size(hashes), call("shiftleft", one, k)).otherwise(zero)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), zero, lambda a, b: a.bitwiseOR(b))


def block_keys(fingerprint: Column, near: bool) -> Column:
    """Index keys of a fingerprint: each block's number and value, with ``near`` also its neighbours."""
    blocks = [F.shiftrightunsigned(fingerprint, BLOCK_BITS * b).bitwiseAND(255).cast("int") for b in range(BLOCKS)]
    if not near:
        return F.array(*(F.lit(b << BLOCK_BITS) + v for b, v in enumerate(blocks)))
    flips = F.array(*map(F.lit, NEAR_BLOCKS))

    def listed(number: int, value: Column) -> Column:
        return F.transform(flips, lambda flip: F.lit(number << BLOCK_BITS) + value.bitwiseXOR(flip))

    return F.flatten(F.array(*(listed(b, v) for b, v in enumerate(blocks))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays; a value weighs as often as it occurs."""
    count = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` short rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def short_passages(texts: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, item, start, n_words, similarity) where ``items`` of ``sizes`` words occur as they are in ``texts``."""
    words = F.col("words")

    def runs(n: int) -> Column:
        found = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0))), lambda k: F.struct(
            k.alias("start"), F.lit(n).alias("n_words"), F.xxhash64(F.slice(words, k + 1, n)).alias("hash")))
        return F.when(F.size(words) >= n, found)

    marks = items.where(F.col("n_words").isin(sizes)).select("item", "n_words", F.col("shingles")[0].alias("hash"))
    return (texts.select("id", F.explode(F.flatten(F.array_compact(F.array(*map(runs, sizes))))).alias("run"))
            .select("id", "run.*").join(small(marks), ["n_words", "hash"])
            .groupBy("id", "item").agg(F.min("start").alias("start"), F.first("n_words").alias("n_words"))
            .select("id", "item", "start", "n_words", F.lit(1.0).alias("similarity")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", shingle: int = 5,
                            min_similarity: float = 0.8) -> DataFrame:
    """(id, item, start, n_words, similarity) of every passage that matches a benchmark item.

    ``start`` counts words before the passage; each document and item has its most
    similar passage. Similarity is the weighted Jaccard similarity of shingles of
    ``shingle`` words; an item with fewer words matches wherever it occurs word for word,
    so an item of one common word is found in most texts. Null, empty and wordless texts match nothing. Rows with a null id
    take no part; texts that share an id are searched each by itself.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = stored(items.select("item", F.size("words").alias("n_words"), shingle_hashes(F.col("words"), shingle)
                                .alias("shingles")).where("n_words > 0"), "items")
    sizes = [r["n_words"] for r in items.where(F.col("n_words") < shingle).select("n_words").distinct().collect()]
    every, items = items, items.where(F.col("n_words") >= shingle)
    places = items.select("n_words", F.posexplode("shingles").alias("offset", "hash")).distinct()

    # Words are a column of their own: inside an expression they would be split anew for every shingle.
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    hashes = shingle_hashes(F.col("words"), shingle)
    met = (texts.select("id", F.posexplode(hashes).alias("at", "hash")).join(small(places), "hash")
           .select("id", "n_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct())
    windows = stored(met, "windows")

    wanted = windows.groupBy("id").agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    held = (texts.join(small(wanted), "id").select("id", hashes.alias("hashes"), "windows")
            .select("id", F.transform("windows", lambda w: F.struct(
                w["start"].alias("start"), w["n_words"].alias("n_words"),
                F.slice("hashes", w["start"] + 1, F.least(F.greatest(w["n_words"] - shingle + 1, F.lit(1)), F.size("hashes")))
                .alias("shingles")))
                .alias("windows"))
            .select("id", F.explode("windows").alias("w")).select("id", "w.*").where(F.size("shingles") > 0))
    printed = stored(stored(held, "passages").withColumn("fingerprint", simhash(F.col("shingles"))), "fingerprints")
    index = items.select("item", "n_words", F.col("shingles").alias("own"), simhash(F.col("shingles")).alias("mark"))
    index = stored(index, "marks").withColumn("key", F.explode(block_keys(F.col("mark"), near=True)))
    found = (printed.withColumn("key", F.explode(block_keys(F.col("fingerprint"), near=False)))
             .join(index, ["n_words", "key"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("mark"))) <= RADIUS)
             .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("own")))
             .where(F.col("similarity") >= min_similarity))
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
    best = best.select("id", "item", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity")
    if sizes:
        best = best.union(short_passages(texts, every, sizes))
    return best.withColumnsRenamed({"id": id_col, "item": item_col})


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` without a benchmark passage. Each row is judged by itself, whatever its id."""
    key = free_name(docs, "row_key")
    rows = with_row_key(docs, key)
    found = find_benchmark_passages(rows, benchmark, key, **options).select(key).distinct()
    return rows.join(small(stored(found, "contaminated")), key, "left_anti").select(*docs.columns)
