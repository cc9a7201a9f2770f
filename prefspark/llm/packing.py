"""Best-fit packing of documents into training sequences of a fixed token length.

Each task tokenizes its rows and places them at once, so no token is shuffled. A task
keeps a bounded number of open sequences. A bitset marks which amounts of free space
occur, and its lowest bit at or above a piece's length is the best fit. When too many
sequences are open, the fullest closes first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from .common import arrow_rows
from .tokens import packed, word_tokenizer


class BestFit:
    """Bounded-space best fit; ``place`` returns a sequence number and an offset in it."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.free = 0  # bit f: some open sequence has f places free
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_sequences = 0

    def _take(self, space: int) -> int:
        found = self.by_free[space]
        sequence = found.pop()
        if not found:
            self.free ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        left = space - length
        if left:
            if self.n_open == self.open_limit:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, open_limit: int = 4096,
                   lookahead: int = 6_000_000) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document is its tokens and then ``end_id``; null and empty texts have that one
    token. Only documents longer than ``capacity`` are cut, into pieces of that length
    and a rest. A task gathers up to ``lookahead`` tokens and places the longest first.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens before it in
    its document), ``length``, ``token_ids`` (packed little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``. Pieces fill a sequence from 0 without gaps.
    Rows with equal or null ids are packed like any others.
    """


    ids = docs.schema[id_col]
    schema = StructType([StructField(id_col, ids.dataType), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("token_ids", BinaryType()), StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path), packed([end_id])
        fit, first = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 40
        id_type, waiting, held = None, [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            waiting.sort(key=lambda row: -len(row[3]))
            for at in range(0, len(waiting), 2000):
                part = waiting[at: at + 2000]
                places = [fit.place(len(row[3]) // 4) for row in part]
                doc, piece, start, tokens = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                    pa.array([first + s for s, _ in places], pa.int64()),
                    pa.array([o for _, o in places], pa.int64())], schema.names)
            waiting.clear()

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in arrow_rows([batch]):
                tokens = tokenizer.encode(text or "") + end
                for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                    waiting.append((doc, piece, start, tokens[4 * start: 4 * (start + capacity)]))
                held += len(tokens) // 4
                if held >= lookahead:
                    yield from placed()
                    held = 0
        if waiting:
            yield from placed()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
