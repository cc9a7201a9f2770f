"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it starts at two places.
Each such window is represented by its anchor, the place of its smallest hash of 64 bytes.
Equal windows have equal anchors, so anchors are what Spark shuffles and counts. Windows
in a row that share an anchor form a run. Runs with equal contents repeat as a whole. For
the others one run of each kind is fetched, and a suffix sort finds the windows that its
neighbours share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import arrow_rows, stored
from .suffix_sort import repeated

GRAM = 64
PLACE_BITS = 24


def anchor_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor hash, anchor, first window, last window) for all windows of ``data``."""
    step = (1 << PLACE_BITS) - length
    for at in range(0, len(data) - length + 1, step):
        part = np.frombuffer(data, dtype=np.uint8, count=min(step + length - 1, len(data) - at), offset=at)
        hashed, width, power = part.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while width < GRAM:
            hashed = hashed[:-width] + hashed[width:] * np.uint64(power)
            width, power = 2 * width, power * power % (1 << 64)
        mixed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        least = (mixed >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashed), dtype=np.uint64)
        span, width = length - GRAM + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width:])
        anchors = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        yield from zip(hashed[anchor].view(np.int64).tolist(), (anchor + at).tolist(), (first + at).tolist(),
                       (last + at).tolist())


def text_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs (anchor, kind, doc, ahead, first, last) of ``texts`` (doc, data)."""
    names = ["anchor", "kind", "doc", "ahead", "first", "last"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for doc, data in arrow_rows(batches):
            if len(data) >= length:
                for hashed, anchor, first, last in anchor_runs(data, length):
                    ahead = anchor - first
                    kind = blake2b(data[first: last + length], digest_size=16, salt=ahead.to_bytes(4, "little"))
                    rows.append((hashed, kind.digest(), doc, ahead, first, last))
            if len(rows) >= 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts.mapInArrow(find, "anchor long, kind binary, doc binary, ahead int, first long, last long")


def sorted_repeats(pieces: DataFrame, length: int, batch_bytes: int = 3_000_000) -> DataFrame:
    """Windows (doc, first, last) of ``pieces`` that another piece of the same anchor has too."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def ranges() -> pa.RecordBatch:
            anchors, docs, ahead, firsts, lasts, data = zip(*rows)
            counts = np.array(lasts) - firsts + 1
            piece = np.repeat(np.arange(len(rows)), counts)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
            sizes = np.fromiter(map(len, data), dtype=np.int64)
            places = (np.cumsum(sizes) - sizes)[piece] + within
            group = np.unique(np.array(anchors), return_inverse=True)[1][piece]
            twice = repeated(b"".join(data), places, group * (2 * length) + (np.array(ahead)[piece] - within) + length,
                             length)
            begins = twice & np.append(True, (piece[1:] != piece[:-1]) | ~twice[:-1])
            ends = twice & np.append((piece[1:] != piece[:-1]) | ~twice[1:], True)
            start = np.array(firsts)[piece] + within
            return pa.RecordBatch.from_arrays([pa.array([docs[p] for p in piece[begins]], pa.binary()),
                                               pa.array(start[begins]), pa.array(start[ends])], ["doc", "first", "last"])

        held = 0
        for row in arrow_rows(batches):
            if held >= batch_bytes and row[0] != rows[-1][0]:  # an anchor's pieces stay together
                yield ranges()
                rows, held = [], 0
            rows.append(row)
            held += len(row[5])
        if rows:
            yield ranges()

    return (pieces.select("anchor", "doc", "ahead", "first", "last", "data").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(search, "doc binary, first long, last long"))


def counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same by counting each window's digest, for anchors with too many pieces to sort in one task."""
    windows = (pieces.select("doc", "first", "data", F.explode(F.sequence("first", "last")).alias("at"))
               .select("doc", "at", F.unhex(F.sha2(F.expr(f"substring(data, int(at - first) + 1, {length})"), 256)).alias("w")))
    twice = windows.groupBy("w").count().where("count > 1").select("w")
    return windows.join(twice, "w", "left_semi").select("doc", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_windows(texts: DataFrame, length: int, crowd: int = 4000) -> DataFrame:
    """(doc, first, last): places of ``texts`` (doc, data) whose string of ``length`` bytes occurs again."""
    runs = stored(text_runs(texts, length), "runs")
    again = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = stored(runs.join(again, "anchor", "left_semi"), "repeated-anchors")
    kinds = stored(runs.groupBy("anchor", "kind").agg(F.count("*").alias("n"), F.min(
        F.struct("doc", "first", "last", "ahead")).alias("one")), "kinds")
    whole = runs.join(kinds.where("n > 1").select("anchor", "kind"), ["anchor", "kind"], "left_semi")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (kinds.join(mixed, "anchor").select("anchor", "kinds", "one.*").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "kinds", "ahead", "first", "last")).alias("runs")))
    cut = F.transform("runs", lambda r: r.withField("data", F.call_function(
        "substring", F.col("data"), (r["first"] + 1).cast("int"), (r["last"] - r["first"] + length).cast("int"))))
    pieces = stored(texts.join(wanted, "doc").select("doc", F.explode(cut).alias("r"))
                    .select("doc", "r.*"), "pieces")
    parts = [whole.select("doc", "first", "last"), sorted_repeats(pieces.where(F.col("kinds") <= crowd), length),
             counted_repeats(pieces.where(F.col("kinds") > crowd), length)]
    return parts[0].union(parts[1]).union(parts[2])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """(id, n_bytes, spans, kept) of every row of ``docs``.

    ``spans`` are the removed byte ranges (start, end) of its UTF-8 text and ``kept`` the
    bytes left over. Strings are judged on the input, never across texts. Null texts are
    empty; texts under ``length`` bytes lose nothing.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.unhex(F.md5(F.concat_ws("|", F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col)).cast("binary")))
    rows = docs.select(F.col(id_col), key.alias("doc"), data.alias("data"))
    found = (repeated_windows(rows.select("doc", "data"), length).groupBy("doc")
             .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges")))
    kind = "array<struct<start:bigint,end:bigint>>"

    def merge(spans: Column, r: Column) -> Column:
        last, end = F.element_at(spans, -1), r["last"] + length
        own = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
        joined = F.concat(F.slice(spans, 1, F.size(spans) - 1), own(last["start"], F.greatest(last["end"], end)))
        return F.when((F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= r["first"]), joined).otherwise(
            F.concat(spans, own(r["first"], end)))

    spans = F.aggregate(F.coalesce("ranges", F.array().cast("array<struct<first:bigint,last:bigint>>")),
                        F.array().cast(kind), merge)
    kept = F.expr("""aggregate(spans, named_struct('at', 0L, 'kept', cast('' as binary)),
        (s, r) -> named_struct('at', r.end, 'kept', s.kept || substring(data, int(s.at) + 1, int(r.start - s.at))),
        s -> s.kept || substring(data, int(s.at) + 1))""")
    return (rows.join(found, "doc", "left").select(id_col, "data", spans.alias("spans"))
            .select(id_col, F.octet_length("data").cast("long").alias("n_bytes"), "spans", kept.alias("kept")))
