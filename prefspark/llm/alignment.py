"""Which tokens of one tokenizer stand for which tokens of another, in each text and corpus-wide.

Both tokenizers cut the same bytes. Their tokens are intervals on these bytes, and
intervals that overlap merge into groups, which end where tokens of both end. Within a
group every token of one side is linked to every token of the other.

Neither tokenizer has a token that reaches over a single blank between two words. Texts are
therefore split there, each different word of a block of texts is aligned once, and a text
is the list of its words. How many documents link two ids is counted in each block and
summed over the corpus. The sums then come back to the blocks, not to every document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from .common import arrow_rows, stored
from .tokens import byte_alphabet

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
ODD_BLANKS = re.compile(r"\s\s|^\s|\s$")
LOW = (1 << 32) - 1
#: How a byte-level BPE tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def split_words(text: str) -> list[str]:
    """``text`` without the single blanks between its words."""
    return BETWEEN_WORDS.split(text) if ODD_BLANKS.search(text) else text.split(" ")


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a piece tokenizer with byte fallback (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte_of = {char: byte for byte, char in byte_alphabet().items()}
        vocabulary = sorted((i, token) for token, i in self.a.get_vocab(with_added_tokens=False).items())
        self.bytes_a = [bytes(map(byte_of.get, token)) for _, token in vocabulary]
        self.quick_a = Encoding("words", pat_str=SPLIT, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(self.bytes_a)})
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(found[1], 16)]) if (found := BYTE_PIECE.fullmatch(piece))
                        else piece.replace("▁", " ").encode() for piece in pieces]
        self.sizes = [np.fromiter(map(len, table), np.int64) for table in (self.bytes_a, self.bytes_b)]

    def encode_a(self, words: list[str]) -> list[list[int]]:
        """A's ids of each word. A quicker encoder takes the words whose characters all versions of Unicode class alike."""
        usual = [len(w) <= 1000 and (w.isascii() or max(w) < "\u0100") for w in words]
        others = iter(self.a.encode_batch_fast([f" {w}" for w, quick in zip(words, usual) if not quick], add_special_tokens=False))
        return [self.quick_a.encode_ordinary(f" {w}") if quick else next(others).ids for w, quick in zip(words, usual)]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides for each word, which has a blank before it. No ids where the bytes differ."""
        ids_a, ids_b = self.encode_a(words), self.b.encode(words, num_threads=1)
        sides = [b"".join(map(table.__getitem__, chain.from_iterable(ids)))
                 for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))]
        if not sides[0] == sides[1] == "".join([f" {w}" for w in words]).encode():
            for at, word in enumerate(words):
                if not (b"".join(map(self.bytes_a.__getitem__, ids_a[at])) == f" {word}".encode()
                        == b"".join(map(self.bytes_b.__getitem__, ids_b[at]))):
                    ids_a[at] = ids_b[at] = []
        return ids_a, ids_b


@cache
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """The tokenizers of two files, loaded once per Python worker."""
    return TokenizerPair(byte_path, piece_path)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the intervals by start, and in that order the number of each one's group."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.append(False, starts[order][1:] >= reach[:-1])
    return order, np.cumsum(breaks)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over stretches of the given sizes, which lie one after the other."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


class Lists:
    """Lists of numbers, stored one after the other."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray):
        self.sizes, self.values, self.first = sizes, values, np.cumsum(sizes) - sizes

    def of(self, items: np.ndarray) -> np.ndarray:
        """The values of the lists with these numbers, joined."""
        sizes = self.sizes[items]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.first[items] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def cut_words(tokenizers: TokenizerPair, words: list[str], number: dict[str, int]) -> tuple[np.ndarray, ...]:
    """Per word its numbers of A tokens, B tokens and groups; then the number of every group, by its text."""
    sides = tokenizers.encode(words)
    counts = [np.fromiter(map(len, side), np.int64, len(words)) for side in sides]
    ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in sides]
    sizes = [table[side] for table, side in zip(tokenizers.sizes, ids)]
    ends = [np.cumsum(s) for s in sizes]  # the words lie one after the other
    order, group = coalesce(np.concatenate([e - s for e, s in zip(ends, sizes)]), np.concatenate(ends))
    of_token = np.empty(len(order), dtype=np.int64)
    of_token[order] = group
    groups = np.split(of_token, [len(ids[0])])
    n_groups = int(group[-1]) + 1 if len(group) else 0
    a, b = (np.searchsorted(g, np.arange(n_groups + 1)).tolist() for g in groups)
    names_a, names_b = (list(map(str, side.tolist())) for side in ids)
    texts = [f"{names_a[i]}|{names_b[j]}" if i_end - i == j_end - j == 1 else
             f"{','.join(names_a[i:i_end])}|{','.join(names_b[j:j_end])}" for i, i_end, j, j_end in zip(a, a[1:], b, b[1:])]
    word_of_group = np.zeros(n_groups, dtype=np.int64)
    word_of_group[groups[0]] = np.repeat(np.arange(len(words)), counts[0])
    return *counts, np.bincount(word_of_group, minlength=len(words)), np.fromiter(map(number.__getitem__, texts), np.int64)


def linked_pairs(groups: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair of ids as one number, how often) for the links within each group.

    Ids that a group repeats are linked once, with the number of their links.
    """
    def side(which: int) -> tuple[np.ndarray, ...]:
        ids = [g.split("|")[which].split(",") for g in groups]
        group = np.repeat(np.arange(len(groups)), list(map(len, ids)))
        code, times = np.unique(group << 32 | np.fromiter(map(int, chain.from_iterable(ids)), np.int64), return_counts=True)
        return code >> 32, code & LOW, times

    (of_a, a, times_a), (of_b, b, times_b) = side(0), side(1)
    partners = Lists(np.bincount(of_b, minlength=len(groups)), np.arange(len(b)))
    left = np.repeat(np.arange(len(a)), partners.sizes[of_a])
    right = partners.of(of_a)
    return of_a[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


class Block:
    """Texts that are aligned together: their words' groups, the groups' links, and the texts of each pair."""

    def __init__(self, tokenizers: TokenizerPair, words: list[str], texts: list[np.ndarray], step: int = 20_000):
        number: dict[str, int] = defaultdict(count().__next__)
        parts = zip(*(cut_words(tokenizers, words[at: at + step], number) for at in range(0, len(words), step)))
        n_a, n_b, n_groups, of_word = map(np.concatenate, parts) if words else np.zeros((4, 0), dtype=np.int64)
        self.groups = list(number)
        self.of_word = Lists(n_groups, of_word)
        self.group, codes, self.times = linked_pairs(self.groups)
        self.pairs, self.pair = np.unique(codes, return_inverse=True)
        of_group = Lists(np.bincount(self.group, minlength=len(self.groups)), self.pair)

        self.sizes, flat = np.fromiter(map(len, texts), np.int64), np.concatenate(texts)
        kept = sums(n_a[flat] == 0, self.sizes) == 0  # both sides keep the bytes of all its words
        self.words, self.sizes = flat[np.repeat(kept, self.sizes)], np.where(kept, self.sizes, 0)
        n_links = sums(sums(self.times, of_group.sizes)[of_word], n_groups)
        self.counts = [sums(column[self.words], self.sizes) for column in (n_a, n_b, n_groups, n_links)]

        self.holders = np.zeros(len(self.pairs), dtype=np.int64)
        n_pairs = sums(of_group.sizes[of_word], n_groups)
        for at, end, words_at, words_end in self.parts(200):
            part = self.words[words_at:words_end]
            found = of_group.of(self.of_word.of(part))
            for pairs in np.split(found, np.cumsum(sums(n_pairs[part], self.sizes[at:end]))[:-1]):
                self.holders[pairs] += 1  # once, however often a pair is in the list

    def parts(self, step: int) -> Iterator[tuple[int, int, int, int]]:
        """Ranges of texts, and of their words."""
        ends = np.append(0, np.cumsum(self.sizes))
        for at in range(0, len(self.sizes), step):
            end = min(at + step, len(self.sizes))
            yield at, end, int(ends[at]), int(ends[end])


BLOCK_COLUMNS = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "words", "pairs", "groups", "word_groups", "links"]


def binary(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def align_blocks(docs: DataFrame, byte_path: str, piece_path: str, block_chars: int) -> DataFrame:
    """One row per text of ``docs`` (id, text) with its counts and word numbers, and one per block of texts.

    A block's row has its pairs, its groups, the groups of its words and the links in its groups.
    """
    schema = (f"block long, id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "words binary, pairs array<struct<a:int,b:int,docs:long>>, groups string, word_groups binary, links binary")
    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())]))

    def block_rows(number: int, ids: pa.Array, block: Block) -> Iterator[pa.RecordBatch]:
        ends = np.append(0, np.cumsum(block.sizes)).tolist()
        yield pa.RecordBatch.from_arrays([
            pa.array([number] * len(ids), pa.int64()), ids, *map(pa.array, block.counts),
            pa.array([binary(block.words[at:end]) for at, end in zip(ends, ends[1:])], pa.binary()),
            *(pa.nulls(len(ids), kind) for kind in (pair_type, pa.string(), pa.binary(), pa.binary()))], BLOCK_COLUMNS)
        pairs = pa.StructArray.from_arrays([pa.array((block.pairs >> 32).astype(np.int32)),
                                            pa.array((block.pairs & LOW).astype(np.int32)), pa.array(block.holders)], ["a", "b", "docs"])
        yield pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.nulls(1, ids.type), *[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs), pa.array([";".join(block.groups)]),
            pa.array([binary(np.concatenate([[len(block.of_word.sizes)], block.of_word.sizes, block.of_word.values]))]),
            pa.array([binary(np.concatenate([block.group, block.pair, block.times]))])], BLOCK_COLUMNS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, blocks = tokenizer_pair(byte_path, piece_path), count(TaskContext.get().partitionId() << 32)
        rows = ((batch.schema.field(0).type, *row) for batch in batches for row in arrow_rows([batch]))
        ids, texts, held, number = [], [], 0, defaultdict(count().__next__)
        for id_type, key, text in rows:
            words = split_words(text) if text else []
            ids.append(key)
            texts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
            held += len(text or "") + 100
            if held >= block_chars:
                yield from block_rows(next(blocks), pa.array(ids, id_type), Block(tokenizers, list(number), texts))
                ids, texts, held, number = [], [], 0, defaultdict(count().__next__)
        if ids:
            yield from block_rows(next(blocks), pa.array(ids, id_type), Block(tokenizers, list(number), texts))

    return docs.mapInArrow(align, schema)


def weigh_links(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds to a block's texts their groups and what their links count in the whole corpus."""
    shared = block.filter(pc.is_valid(block["links"])).to_pylist()[0]
    texts = block.filter(pc.is_null(block["links"]))
    groups, word_groups = shared["groups"].split(";"), numbers(shared["word_groups"])
    of_word = Lists(*np.split(word_groups[1:], word_groups[:1]))
    group, pair, times = numbers(shared["links"]).reshape(3, -1)
    links, sizes = np.bincount(group, minlength=len(groups)), np.fromiter(map(len, texts["words"].to_pylist()), np.int64) // 4
    words = numbers(b"".join(texts["words"].to_pylist()))

    def weight(column: str) -> np.ndarray:
        of_pair = np.zeros(len(pairs), dtype=np.int64)
        of_pair[pairs["pair"].to_numpy()] = pairs[column].to_numpy()
        return sums(sums(sums(of_pair[pair] * times, links)[of_word.values], of_word.sizes)[words], sizes)

    ends = np.append(0, np.cumsum(sizes)).tolist()
    joined = [";".join(map(groups.__getitem__, of_word.of(words[at:end]).tolist())) for at, end in zip(ends, ends[1:])]
    return pa.table([*(texts[c] for c in BLOCK_COLUMNS[1:6]), pa.array(weight("best")), pa.array(weight("n")),
                     pa.array(joined, pa.string())], [*BLOCK_COLUMNS[1:6], "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 8_000_000) -> DataFrame:
    """Align the tokens of two tokenizers in every text, and weigh the links by how many texts have them.

    A is a byte-level BPE tokenizer, which reads a blank and the text; B is a piece tokenizer
    with byte fallback, which adds that blank itself. Special tokens in texts are plain text.

    Returns one row per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (pairs of an A and a B token of one group), ``n_best`` (links that no other
    partner of their A id exceeds in texts), ``count_sum`` (texts of every link's pair,
    summed) and ``groups``, like ``a1,a2|b1;a3|b2``. Null and empty texts have zeros and no
    groups, and so have texts whose bytes a tokenizer does not keep (B turns U+2581 into a
    blank). Equal and null ids count one by one.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = stored(align_blocks(read, byte_path, piece_path, block_chars), "aligned")
    pairs = (blocks.where("links is not null").select("block", F.posexplode("pairs").alias("pair", "p"))
             .select("block", "pair", "p.*"))
    totals = (pairs.groupBy("a", "b").agg(F.sum("docs").alias("n"))
              .withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("a"))).cast("long")))
    weights = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("in_block"), "pair", "n", "best")
    schema = (f"id {read.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
              "count_sum long, groups string")
    return (blocks.drop("pairs").groupBy("block").cogroup(weights.groupBy("in_block")).applyInArrow(weigh_links, schema)
            .withColumnRenamed("id", id_col))
