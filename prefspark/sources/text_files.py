"""Ballot text files in a folder: read as numbered lines, and written one file per election."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

BALLOT_FILES = "*.{[sS][oO][cC],[sS][oO][iI],[pP][wW][gG]}"
STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # scheme and host of a path


def read_ballot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, line_no, line) of every .soc, .soi and .pwg file below ``folder``.

    ``file_path`` is relative to the folder, lines count from 0 within their file. Large
    files are read in several splits: each split counts its lines, and the splits before
    it in the same file give the number that it starts from. The lines are stored, since a
    folder of many small files takes many tasks each time that it is read.
    """
    root = re.sub(STORE, "", folder).rstrip("/") + "/"
    path = F.regexp_replace(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), STORE, "")
    read = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", BALLOT_FILES)
            .option("lineSep", "\n").text(folder)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    lines = stored(read, "ballot-lines")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
              .select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return stored(lines.join(splits, ["path", "block"]).select(
        F.substr(path, F.instr(path, root) + len(root)).alias("file_path"),
        (F.col("row") + F.col("shift")).alias("line_no"), "line"), "numbered-lines")


def write_text_files(lines: DataFrame, folder: str) -> int:
    """Write rows (file, line_no, line) as one UTF-8 text file per ``file`` below ``folder``.

    Tasks write files whole under a temporary name and then rename them, so a repeated
    task leaves the same files. Returns how many files were written.
    """
    target = re.sub("^file:/+", "/", folder.rstrip("/"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        attempt = TaskContext.get().taskAttemptId()
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for name, own in groupby(rows, key=itemgetter(0)):
            path = posixpath.join(root, name)
            parent, base = posixpath.split(path)
            store.create_dir(parent, recursive=True)
            unfinished = posixpath.join(parent, f"_{base}.{attempt}")
            with store.open_output_stream(unfinished, buffer_size=1 << 20) as out:
                for _, line in own:
                    out.write(f"{line}\n".encode())
            store.move(unfinished, path)
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    ordered = lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "line")
    return ordered.mapInArrow(write, "file string").count()
