"""Token alignment, source divergence and training mixes against brute-force versions."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from prefspark.llm import jobs as J
from prefspark.llm.alignment import align_tokenizers
from prefspark.llm.divergence import SCALE, audit_sources
from prefspark.llm.mixing import mix_documents, schedule_area, time_of_demand, training_order

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, lang string, source string, n long, block long, id string, size string"

# Texts made up for the test: odd blanks, marks, scripts, repeated characters, special tokens as text.
ODD_TEXTS = [None, "", " ", "  two  blanks ", "a\n b\n\nc \td", "<|endoftext|> and <s> </s> <unk> <0x41>", "▁ mark", "x▁y",
             "-" * 700, "a " + "=" * 301 + " b", "नमस्ते दुनिया", "漢字かな交じり文" * 40, "👩‍👩‍👧 🙂🙂🙂", "é ﬁ \x00 \x1c \x85   z",
             "It's 1234567 o'clock", "the cat", "the cat", "The CAT émile ÉMILE", "no break", "word " * 500]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    """Documents of the smallest table, then odd rows, with columns named like the operators' own."""
    odd = [(10_000 + i, t, (None, "en", "de")[i % 3], (None, "web", "", "books")[i % 4]) for i, t in enumerate(ODD_TEXTS)]
    odd.append(odd[-1])  # a repeated row
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source")
    rows = [*map(tuple, table.collect()), *odd]
    return spark.createDataFrame([(*r, 1, 2, "x", "y") for r in rows], SCHEMA).repartition(3)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_plainly(texts):
    """Counts and groups of every text, tokenized whole, from the byte offsets where both sides end."""
    a, b = Tokenizer.from_file(tokenizer_path(BYTE_FILE)), SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(c): c for c in printable} | {chr(256 + k): c for k, c in enumerate(sorted(set(range(256)) - set(printable)))}
    found, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                       for p in map(b.id_to_piece, ids_b)]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends_a, ends_b = (list(accumulate(map(len, side))) for side in (bytes_a, bytes_b))
                cuts = sorted(set(ends_a) & set(ends_b))
                groups = [([], []) for _ in cuts]
                for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
                    for i, end in zip(ids, ends):
                        groups[bisect_left(cuts, end)][side].append(i)
        links = [(x, y) for left, right in groups for x in left for y in right]
        holders.update(set(links))
        found.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)) for groups, links in found]


@pytest.mark.parametrize("block_chars", [20_000, 8_000_000])
def test_alignment_matches_whole_texts(documents, block_chars):
    rows = documents.select("doc_id", "text").collect()
    want = sorted((r[0], *found) for r, found in zip(rows, aligned_plainly([r[1] for r in rows])))
    got = align_tokenizers(documents, tokenizer_path(BYTE_FILE), tokenizer_path(PIECE_FILE), block_chars=block_chars)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, got.collect())) == want
    assert sum(w[3] == 0 for w in want) == 4  # null, empty, and two texts with a mark that one side turns into a blank


def audited_plainly(rows):
    words = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    used, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        used[lang, source].update(words(text))
        held[lang].update(set(words(text)))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def chances(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (counts[t] + 1) // total for t in kept}

        p = {s: chances(used[lang, s]) for s in sources}
        q = chances(sum((used[lang, s] for s in sources), Counter()))
        far = lambda x, y: (x - y) ** 2 // y
        for s in sources:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, far(p[s][t], q[t])) for t in kept if used[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 200)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def test_divergence_matches_plain_sums(documents):
    got = audit_sources(documents)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == audited_plainly(documents.select("lang", "source", "text").collect())


def targets_plainly(sizes, weights, share, most):
    """Share all words by weight; what a full source can't give goes to the others, until none is above its limit."""
    left, open_, target = share * sum(sizes.values()), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_ and sum(weights[s] for s in open_):
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("bucket_rows", [7, 50_000])
def test_mix_meets_targets_in_the_scheduled_order(documents, bucket_rows):
    schedules = J.curriculum(documents.select("source").distinct())
    assert {r["source"]: list(r["weights"]) for r in schedules.collect()}[None] in ([4, 2], [1, 1], [1, 3])
    mixed = mix_documents(documents, schedules, 1.5, 2.0, bucket_rows=bucket_rows)
    rows = mixed.collect()
    assert [r["position"] for r in rows if r["position"] is not None] == sorted(
        r["position"] for r in rows if r["position"] is not None)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_documents(  # neither order nor buckets matter
        documents.repartition(5), schedules, 1.5, 2.0).collect()), key=str)

    source_of = {r[0]: r[1] for r in documents.select("doc_id", "source").collect()}
    size_of = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in documents.select("doc_id", "text").collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == size_of[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        sizes[source_of[r["doc_id"]]] += r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target = targets_plainly(sizes, weights, 1.5, 2.0)
    for r in rows:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(target[source], abs=1e-6)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)

    # halfway through training a source has given what its schedule asked for, but for one document
    for i, source in enumerate(names):
        early = sum(u["words"] for r in rows if source_of[r["doc_id"]] == source for u in r["uses"] if u["position"] < 0.5)
        share = (3.5 / 6, 0.5, 1.5 / 4)[i % 3]
        assert abs(early - share * target[source]) <= max(size_of[d] for d in size_of if source_of[d] == source) + 1
    uses = training_order(mixed).collect()
    assert len(uses) == sum(len(r["uses"]) for r in rows)
    assert [u["position"] for u in uses] == sorted(u["position"] for u in uses)


def test_time_of_demand_inverts_the_area(spark):
    shapes = [([0.0, 2.0, 2.0, 0.0], [(0.0, 0.0), (1 / 3, 1 / 3), (1.0, 2 / 3), (4 / 3, 1.0)]), ([5.0, 5.0], [(2.5, 0.5)]),
              ([0.0, 2.0], [(0.25, 0.5), (1.0, 1.0)])]
    for weights, points in shapes:
        for demand, time in points:
            w = F.array(*map(F.lit, weights))
            row = spark.range(1).select(time_of_demand(w, schedule_area(w), F.lit(demand)).alias("t")).first()
            assert row["t"] == pytest.approx(time, abs=1e-7)


def test_empty_tables_and_sources_without_schedules(spark, documents):
    none = documents.limit(0)
    schedules = spark.createDataFrame([("web", [1.0]), ("absent", [2.0])], "source string, weights array<double>")
    assert align_tokenizers(none, tokenizer_path(BYTE_FILE), tokenizer_path(PIECE_FILE)).count() == 0
    assert audit_sources(none).count() == 0 and mix_documents(none, schedules).count() == 0
    mixed = mix_documents(documents, schedules, 0.001)
    web = {r[0] for r in documents.where("source = 'web'").select("doc_id").collect()}
    assert {r["doc_id"] for r in mixed.where("taken > 0").collect()} <= web and mixed.count() == documents.count()


def test_jobs_return_digests(spark, data_root):
    folder = f"{data_root}/odd"
    rows = spark.read.parquet(f"{folder}/documents.parquet").count()
    tokens = J.aligned_tokens(spark, folder)
    assert tokens.columns[-1] == "groups_sha256" and tokens.count() == rows
    assert tokens.where("n_a = 0 and groups_sha256 != '' or n_a > 0 and length(groups_sha256) != 64").count() == 0
    assert J.mixed_documents(spark, folder).count() == rows
    assert J.source_divergence(spark, folder).where("part = 'pair'").count() > 0
