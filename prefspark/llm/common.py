"""Helpers shared by the corpus operators: written work tables, memos and Arrow rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: a lost executor rereads files instead of repeating the
    work, and later joins know the table's true size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/prefspark/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once, with a number in ``name`` that no two rows share.

    Rows may lack an id or have the same one; this number tells them apart. It is
    written with the rows, so every later read finds the same one.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "rows")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(id_col: str, folds: int):
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more), picked by a hash of ``key``.

    The pick depends on the key alone, so a repeated task finds the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * rows / total) + 1)


class Memo(dict):
    """Results of ``compute`` by key, kept for the keys seen lately.

    It holds two generations of ``size`` keys. When the young one is full it becomes
    the old one, and whatever is asked for again moves back. Memory stays bounded and
    every answer is the same as without it.
    """

    def __init__(self, compute: Callable, size: int = 250_000, longest_key: int = 64):
        super().__init__()
        self.compute, self.size, self.longest_key, self.old = compute, size, longest_key, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


def arrow_rows(batches: Iterator[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, turned into Python objects a few hundred at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield from zip(*(column.to_pylist() for column in part.columns))
