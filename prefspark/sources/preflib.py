"""Legacy ballot-file archive: validation and parsing of ``.soc``, ``.soi`` and ``.pwg`` files.

The archive arrives as numbered lines (file_path, line_no, line). A file's
sections are defined by position: line 0 holds the candidate count n, lines
1..n hold ``id,name``, line n+1 is a summary that is never read, and later lines
are ``count,c1,...,ck`` ballots (``.soc``/``.soi``) or ``count,src,dst`` pairs
(``.pwg``).

Everything is parsed with built-in string and array expressions. File-level
facts (n, the declared ids) are small per file and reach the lines through the
skew-aware dimension join, so a file holding a third of the archive is still
spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ALL_FORMATS, PAIRWISE, RANKED_FORMATS
from ..operators.joins import DEFAULT_TUNING, JoinTuning, join_dimension
from ..session import materialize

KEY = "file_path"

# Reasons a file is unusable, in the order they are checked.
FILE_REASONS = ("bad_extension", "bad_header", "bad_candidate", "duplicate_candidate",
                "bad_line", "undeclared_candidate")

NON_NEGATIVE_INT = r"^[0-9]+$"
SIGNED_INT = r"^-?[0-9]+$"


def _text(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def _fields(text: Column) -> Column:
    """Comma-separated fields, spaces around them ignored, one trailing comma dropped."""
    body = F.regexp_replace(F.trim(text), ",$", "")
    return F.transform(F.split(body, ","), lambda x: F.trim(x))


def _all_counts(fields: Column) -> Column:
    """True when every field is a non-negative integer that fits in 64 bits."""
    return F.forall(fields, lambda x: x.rlike(NON_NEGATIVE_INT) & x.try_cast("long").isNotNull())


def file_format(path: Column) -> Column:
    """Lower-case extension when it is soc, soi or pwg, else null."""
    ext = F.lower(F.regexp_extract(path, r"\.([^./]+)$", 1))
    return F.when(ext.isin(*ALL_FORMATS), ext)


@dataclass
class PreflibArchive:
    """Validated view of a legacy ballot-file archive."""

    lines: DataFrame
    tuning: JoinTuning = DEFAULT_TUNING

    # ------------------------------------------------------------ file headers
    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: format, n (null when line 0 is not an integer >= 1)."""
        per_file = (self.lines.groupBy(KEY)
                    .agg(F.max(F.when(F.col("line_no") == 0, _text(F.col("line")))).alias("header")))
        f = _fields(F.col("header"))
        n = F.when((F.size(f) == 1) & f[0].rlike(NON_NEGATIVE_INT), f[0].try_cast("long"))
        return materialize(per_file.select(KEY, file_format(F.col(KEY)).alias("format"),
                                           F.when(n >= 1, n).alias("n")))

    @cached_property
    def _sectioned(self) -> DataFrame:
        """Lines of files with a usable extension and header, tagged by section."""
        heads = self.headers.where(F.col("format").isNotNull() & F.col("n").isNotNull())
        lines = join_dimension(self.lines.select(KEY, "line_no", "line"), heads, KEY, "inner", self.tuning)
        ln, n = F.col("line_no"), F.col("n")
        section = (F.when(ln == 0, "count").when(ln <= n, "candidate")
                   .when(ln == n + 1, "summary").otherwise("body"))
        return lines.select(KEY, "format", "n", "line_no", _text(F.col("line")).alias("text"),
                            section.alias("section"))

    # ------------------------------------------------------------ candidates
    @cached_property
    def _candidate_lines(self) -> DataFrame:
        c = self._sectioned.where(F.col("section") == "candidate")
        comma = F.instr("text", ",")
        id_text = F.trim(F.substring_index("text", ",", 1))
        cid = F.when((comma > 0) & id_text.rlike(SIGNED_INT), id_text.try_cast("long"))
        name = F.trim(F.expr("substr(text, instr(text, ',') + 1)"), F.lit(" \t"))
        return c.select(KEY, "n", "line_no", cid.alias("candidate_id"), name.alias("name"))

    @cached_property
    def _candidate_problems(self) -> DataFrame:
        c = self._candidate_lines
        bad = c.where(F.col("candidate_id").isNull()).select(KEY, "line_no", F.lit("bad_candidate").alias("reason"))
        first = (c.where(F.col("candidate_id").isNotNull())
                 .groupBy(KEY, "candidate_id").agg(F.min("line_no").alias("first_line")))
        dup = (c.join(first, [KEY, "candidate_id"])
               .where(F.col("line_no") > F.col("first_line"))
               .select(KEY, "line_no", F.lit("duplicate_candidate").alias("reason")))
        return bad.unionByName(dup)

    @cached_property
    def _short_files(self) -> DataFrame:
        """file_path, n of files with fewer candidate lines than their header declares."""
        present = self._candidate_lines.groupBy(KEY).agg(F.count(F.lit(1)).alias("present"))
        return (self.headers.where(F.col("format").isNotNull() & F.col("n").isNotNull())
                .join(present, KEY, "left").where(F.coalesce("present", F.lit(0)) < F.col("n")).select(KEY, "n"))

    def _missing_candidates(self, chunk: int = 100_000) -> DataFrame:
        """The declared candidate lines that a file does not have, listed chunk by chunk."""
        far = F.sequence(F.lit(0).cast("long"), F.floor(F.col("n") / (chunk * chunk)))
        starts = (self._short_files.select(KEY, "n", F.explode(far).alias("block"))
                 .select(KEY, "n", (F.col("block") * (chunk * chunk) + 1).alias("from"))
                 .where(F.col("from") <= F.col("n"))
                 .select(KEY, "n", F.explode(F.sequence("from", F.least("n", F.col("from") + (chunk * chunk - 1)),
                                                        F.lit(chunk).cast("long"))).alias("from")))
        expected = starts.select(KEY, F.explode(F.sequence("from", F.least("n", F.col("from") + (chunk - 1)))).alias("line_no"))
        return (expected.join(self._candidate_lines.select(KEY, "line_no"), [KEY, "line_no"], "left_anti")
                .select(KEY, "line_no", F.lit("bad_candidate").alias("reason")))

    def _missing_stretches(self) -> DataFrame:
        """The same lines as stretches: file_path, line_no, last_line."""
        ends = self._short_files.select(KEY, "n", F.explode(F.array(F.lit(0).cast("long"), F.col("n") + 1)).alias("line_no"))
        known = ends.unionByName(self._candidate_lines.join(self._short_files.select(KEY), KEY, "left_semi").select(KEY, "n", "line_no"))
        following = F.lead("line_no").over(Window.partitionBy(KEY).orderBy("line_no"))
        return (known.withColumn("next", following).where(F.col("next") > F.col("line_no") + 1)
                .select(KEY, (F.col("line_no") + 1).alias("line_no"), (F.col("next") - 1).alias("last_line")))

    @cached_property
    def _declared(self) -> DataFrame:
        """Per file: sorted array of declared candidate ids (the usable candidate lines)."""
        return materialize(self._candidate_lines.where(F.col("candidate_id").isNotNull())
                           .groupBy(KEY).agg(F.array_sort(F.collect_set("candidate_id")).alias("cands")))

    # ------------------------------------------------------------ body lines
    @cached_property
    def _body(self) -> DataFrame:
        """Non-blank body lines with their fields, a shape verdict and the file's declared ids."""
        b = (self._sectioned.where((F.col("section") == "body") & (F.length(F.trim("text")) > 0))
             .withColumn("fields", _fields(F.col("text"))))
        b = join_dimension(b, self._declared, KEY, "left", self.tuning)
        f = F.col("fields")
        pwg_shape = (F.size(f) == 3) & (f[1].try_cast("long") != f[2].try_cast("long"))
        shape_ok = _all_counts(f) & ((F.col("format") != PAIRWISE) | pwg_shape)
        ids = F.transform(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(1))), lambda x: x.try_cast("long"))
        ids = F.when(F.size(f) > 1, ids).otherwise(F.array().cast("array<bigint>"))
        cands = F.coalesce(F.col("cands"), F.array().cast("array<bigint>"))
        reason = (F.when(~shape_ok, F.lit("bad_line"))
                  .when(F.exists(ids, lambda x: ~F.array_contains(cands, x)), F.lit("undeclared_candidate")))
        return b.select(KEY, "format", "line_no", "fields",
                        F.when(shape_ok, f[0].try_cast("long")).alias("count"),
                        F.when(shape_ok, ids).alias("ids"), reason.alias("reason"))

    # ------------------------------------------------------------ problems
    @cached_property
    def problems(self) -> DataFrame:
        """Every failing line: file_path, line_no, reason (first reason that applies)."""
        return self._present_problems.unionByName(self._missing_candidates())

    @cached_property
    def problem_log(self) -> DataFrame:
        """The same with ``last_line``: missing lines in a row are one entry, however many a header declares."""
        return (self._present_problems.withColumn("last_line", F.col("line_no"))
                .unionByName(self._missing_stretches().withColumn("reason", F.lit("bad_candidate"))))

    @cached_property
    def _present_problems(self) -> DataFrame:
        h = self.headers
        ext = h.where(F.col("format").isNull()).select(KEY, F.lit(0).cast("long").alias("line_no"),
                                                       F.lit("bad_extension").alias("reason"))
        head = (h.where(F.col("format").isNotNull() & F.col("n").isNull())
                .select(KEY, F.lit(0).cast("long").alias("line_no"), F.lit("bad_header").alias("reason")))
        body = self._body.where(F.col("reason").isNotNull()).select(KEY, "line_no", "reason")
        return ext.unionByName(head).unionByName(self._candidate_problems).unionByName(body)

    @cached_property
    def valid_files(self) -> DataFrame:
        """file_path, format, n of every file without problems."""
        bad = self._present_problems.select(KEY).union(self._short_files.select(KEY)).distinct()
        return materialize(self.headers.where(F.col("format").isNotNull() & F.col("n").isNotNull())
                           .join(bad, KEY, "left_anti"))

    def _valid(self, df: DataFrame) -> DataFrame:
        return join_dimension(df, self.valid_files.select(KEY), KEY, "left_semi", self.tuning)

    # ------------------------------------------------------------ parsed tables
    @cached_property
    def candidates(self) -> DataFrame:
        """file_path, candidate_id, name of every valid file."""
        return self._valid(self._candidate_lines).select(KEY, "candidate_id", "name")

    def ballots(self, formats=RANKED_FORMATS) -> DataFrame:
        """file_path, ballot_id (line number), weight, ranking (repeats kept) of valid ballot files."""
        b = self._body.where(F.col("format").isin(*formats))
        return self._valid(b).select(KEY, F.col("line_no").alias("ballot_id"),
                                     F.col("count").alias("weight"), F.col("ids").alias("ranking"))

    @cached_property
    def pairwise(self) -> DataFrame:
        """file_path, src, dst, weight of valid .pwg files; repeated lines add up."""
        b = self._valid(self._body.where(F.col("format") == PAIRWISE))
        return (b.select(KEY, F.col("ids")[0].alias("src"), F.col("ids")[1].alias("dst"), "count")
                .groupBy(KEY, "src", "dst").agg(F.sum("count").alias("weight")))
