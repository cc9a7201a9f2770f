"""How far the wording of each source lies from the other sources of its language.

Term counts of a language form a table with a row for each term and a column for each
source. Most terms are rare, so most rows look alike. Equal rows are merged and the rest
sorted, which leaves long runs of equal counts in every column. Two sources are compared
run by run: the boundaries of both columns cut the vocabulary into stretches, and each
stretch adds its length times the divergence of one term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import arrow_rows, stored

#: Letters A-Z become lower case, bytes of other scripts stay, and the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCALE = 1_000_000_000  # a probability of one


def term_lists(text: str, step: int = 1 << 22) -> Iterator[list[bytes]]:
    """The terms of a text in order, a few million bytes at a time."""
    data, at = text.encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + step)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def count_terms(docs: DataFrame, most_terms: int = 400_000) -> DataFrame:
    """Partial counts (lang, source, term, n, docs) of ``docs`` (lang, source, text).

    The empty term stands for its group, so that groups without terms appear too.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def tallied(totals: dict, held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), total in totals.items():
            documents, entries = held[lang, source], iter(total.items())
            while part := list(islice(entries, 50_000)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(part)), pa.array([source] * len(part)),
                    pa.array([term.decode() for term, _ in part]), pa.array([n for _, n in part], pa.int64()),
                    pa.array([documents[term] for term, _ in part], pa.int64())], names)
        totals.clear()
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, size = defaultdict(Counter), defaultdict(Counter), 0
        for lang, source, text in arrow_rows(batches):
            total, seen = totals[lang, source], {b""}
            size -= len(total)
            total[b""] += 1
            for terms in term_lists(text):
                total.update(terms)
                seen.update(terms)
            held[lang, source].update(seen)
            size += len(total)
            if size > most_terms:
                yield from tallied(totals, held)
                size = 0
        yield from tallied(totals, held)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), exact while ``total`` is below 9e15."""
    share, rest = np.zeros(len(counts), dtype=np.int64), counts + 1
    for _ in range(3):  # three decimals at a time
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def run_divergences(table: np.ndarray, terms: np.ndarray, totals: list[int]) -> np.ndarray:
    """Divergence of each source (row) from each other (column), summed over the terms of ``table``.

    ``table`` has a column of counts for each source, ``terms`` the number of terms that
    each of its rows stands for.
    """
    ends = np.append(0, np.cumsum(terms))
    runs = []
    for column, total in zip(table.T, totals):
        start = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        runs.append((start, shares(column[start], total)))
    found = np.zeros((len(totals), len(totals)), dtype=np.int64)
    for a, (starts_a, shares_a) in enumerate(runs):
        for b, (starts_b, shares_b) in enumerate(runs[:a]):
            cuts = np.union1d(starts_a, starts_b)
            length = np.diff(np.append(ends[cuts], ends[-1]))
            p = shares_a[np.searchsorted(starts_a, cuts, "right") - 1]
            q = shares_b[np.searchsorted(starts_b, cuts, "right") - 1]
            square = (p - q) * (p - q)
            found[a, b], found[b, a] = (square // q * length).sum(), (square // p * length).sum()
    return found


def source_distances(vocabulary: DataFrame, groups: DataFrame, cells: int = 4_000_000) -> DataFrame:
    """(lang, source, item, value): divergence of each source from each other, in parts to add up.

    ``vocabulary`` has the counts of each kept term. ``groups`` has a row for each language
    and source. It is gathered here; the result has a row for every two of them.
    """
    facts = defaultdict(dict)
    for row in groups.where("n_terms > 0").sort("lang", "source").toLocalIterator():
        facts[row["lang"]][row["source"]] = row["n_words"] + row["n_terms"]
    facts = {lang: (list(totals), list(totals.values())) for lang, totals in facts.items()}
    alike = (vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
             .orderBy("lang", "counts"))

    def table_of(rows: pa.RecordBatch, sources: list[str]) -> np.ndarray:
        table = np.zeros((rows.num_rows, len(sources)), dtype=np.int64)
        row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["counts"]).to_numpy())
        entries = rows["counts"].flatten()
        table[row, pc.index_in(entries.field("source"), pa.array(sources)).to_numpy()] = entries.field("n").to_numpy()
        return table

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add(lang: str) -> None:
            tables, terms = map(np.concatenate, zip(*waiting))
            found[lang] = found.get(lang, 0) + run_divergences(tables, terms, facts[lang][1])
            waiting.clear()

        last = None
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                if waiting and (lang != last or sum(table.size for table, _ in waiting) >= cells):
                    add(last)
                last, rows = lang, batch.filter(pc.equal(batch["lang"], lang))
                waiting.append((table_of(rows, facts[lang][0]), rows["terms"].to_numpy()))
        if waiting:
            add(last)
        for lang, values in found.items():
            sources = facts[lang][0]
            for source, row in zip(sources, values):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row)), pa.array([source] * len(row)),
                                                  pa.array(sources), pa.array(row)], ["lang", "source", "item", "value"])

    return alike.mapInArrow(compare, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the wording of every source with the other sources of its language.

    Terms are runs of letters A-Z (in lower case) and of characters outside ASCII. A
    language keeps those in at least ``least_docs`` of its documents. Nulls count as empty
    texts. Probabilities are smoothed by one count for each term and held as whole
    billionths, p for the source and q for what it is compared with; a term diverges by
    floor((p - q)^2 / q).

    Returns (lang, source, part, item, value, rank). Part ``pair`` has the sum over all kept
    terms for each other source of the language, 0 in a language without any. Part ``term``
    has the ``top_terms`` terms that the source uses more than its language as a whole.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms = stored(count_terms(read).repartition("lang", "term")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.array_sort(
                       F.collect_list(F.struct("source", "n"))).alias("counts")), "terms")
    vocabulary = terms.where((F.col("term") != "") & (F.col("docs") >= least_docs)).drop("docs")
    words = vocabulary.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n_words"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    groups = stored(terms.where("term = ''").select("lang", F.explode("counts.source").alias("source"))
                    .join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", zero("n_words"), zero("n_terms")), "sources")

    sums = source_distances(vocabulary, groups).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", zero("value")))

    whole = groups.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
    share = lambda count, total: F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div ({total} + n_terms)")
    used = (vocabulary.withColumn("lang_n", F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["n"]))
            .select("lang", F.col("term").alias("item"), "lang_n", F.inline("counts"))
            .join(groups.join(whole, "lang"), ["lang", "source"])
            .withColumn("p", share("n", "n_words")).withColumn("q", share("lang_n", "lang_words"))
            .where("n > 0 and p > q")
            .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("((p - q) * (p - q)) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(used).where(F.col("rank") <= top_terms))
