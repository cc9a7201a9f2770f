"""Legacy ballot-file archive: validation, parsing, scoring and a text round trip."""

from __future__ import annotations

import tempfile

import pytest

from prefspark.plans import archive as A
from prefspark.plans import elections as E
from prefspark.sources.preflib import PreflibArchive

F1 = ["4", "1,A", "2,B", "3,C", "4,D", "100,100,4", "42,1,2,3,4", "26,2,3,4,1", "15,3,4,2,1", "17,4,3,2,1"]
F2 = ["5", "1,A", "2,B", "3,C", "4,D", "5,E", "8,8,3", "4,1,2", "3,2,3,1", "1,3"]
F3 = ["3", "1,A", "2,B", "3,C", "9,27,6", "6,1,2", "4,1,3", "3,2,1", "7,2,3", "5,3,1", "2,3,2"]

# Files written for the test; dirty variants of the three files above.
FILES = {
    "a/f1.soc": F1,
    "a/f2.SOI": F2,
    "a/f3.pwg": F3,
    "b/crlf.soc": [x + "\r" for x in F1],
    "b/spaces.soi": ["5 ", "1,Doe, Jane", "2, B ", "3,C", "4,D", "5,E", "8,8,3", "4, 1, 2", "3,2,3,1,", "   ",
                     "1,3", "", "4"],
    "b/split.pwg": F3[:5] + ["3,1,2", "3,1,2"] + F3[6:],
    "c/tied.soc": F1[:6] + ["4,{1,2},3,4"],
    "c/word.soc": F1[:6] + ["x,1,2,3,4"],
    "c/negative.soc": F1[:6] + ["-4,1,2,3,4"],
    "c/hash.soi": ["# FILE NAME: hash.soi"] + F2,
    "c/undeclared.soi": F2[:7] + ["4,1,9"],
    "c/self.pwg": F3[:5] + ["3,2,2"],
    "c/dup.soc": ["3", "1,A", "1,B", "3,C", "1,1", "1,1,3"],
    "c/short.soc": ["4", "1,A", "2,B"],
    "c/notes.txt": ["1", "1,A"],
}


@pytest.fixture(scope="module")
def archive(spark):
    rows = [(path, i, line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    return PreflibArchive(lines.repartition(3))


def test_problems(archive):
    got = {(r["file_path"], r["line_no"], r["reason"]) for r in archive.problems.collect()}
    assert got == {
        ("c/tied.soc", 6, "bad_line"), ("c/word.soc", 6, "bad_line"), ("c/negative.soc", 6, "bad_line"),
        ("c/hash.soi", 0, "bad_header"), ("c/undeclared.soi", 7, "undeclared_candidate"),
        ("c/self.pwg", 5, "bad_line"), ("c/dup.soc", 2, "duplicate_candidate"),
        ("c/short.soc", 3, "bad_candidate"), ("c/short.soc", 4, "bad_candidate"),
        ("c/notes.txt", 0, "bad_extension"),
    }


def test_candidates_keep_commas_and_trim(archive):
    names = {(r["file_path"], r["candidate_id"]): r["name"] for r in A.read_candidates(archive).collect()}
    assert names[("b/spaces.soi", 1)] == "Doe, Jane" and names[("b/spaces.soi", 2)] == "B"
    assert names[("b/crlf.soc", 4)] == "D"
    assert {p for p, _ in names} == {"a/f1.soc", "a/f2.SOI", "a/f3.pwg", "b/crlf.soc", "b/spaces.soi",
                                     "b/split.pwg"}


def test_ballots_parse_dirty_lines(archive):
    rows = {(r["file_path"], r["ballot_id"]): (r["weight"], list(r["ranking"]))
            for r in A.read_ballots(archive).collect()}
    clean = {k[1]: v for k, v in rows.items() if k[0] == "a/f2.SOI"}
    dirty = {k[1]: v for k, v in rows.items() if k[0] == "b/spaces.soi"}
    assert clean == {7: (4, [1, 2]), 8: (3, [2, 3, 1]), 9: (1, [3])}
    assert dirty == {7: (4, [1, 2]), 8: (3, [2, 3, 1]), 10: (1, [3]), 12: (4, [])}


def _edges(df, path):
    return {(r["src"], r["dst"], r["weight"]) for r in df.where(df.file_path == path).collect()}


def test_support_graphs(archive):
    soc = A.read_support(archive, "soc")
    assert _edges(soc, "a/f1.soc") == _edges(soc, "b/crlf.soc")
    assert (1, 2, 42) in _edges(soc, "a/f1.soc") and (2, 1, 58) in _edges(soc, "a/f1.soc")
    soi = A.read_support(archive, "soi")
    assert _edges(soi, "a/f2.SOI") == _edges(soi, "b/spaces.soi")
    pwg = A.read_pwg(archive)
    assert _edges(pwg, "a/f3.pwg") == _edges(pwg, "b/split.pwg")


@pytest.mark.parametrize("fmt,rule,expected", [
    ("soc", "borda", {"a/f1.soc": (2, 294), "b/crlf.soc": (2, 294)}),
    ("soc", "copeland", {"a/f1.soc": (2, 3), "b/crlf.soc": (2, 3)}),
    ("soc", "net_support", {"a/f1.soc": (2, 88), "b/crlf.soc": (2, 88)}),
    ("soc", "simpson", {"a/f1.soc": (2, 58), "b/crlf.soc": (2, 58)}),
    ("soi", "borda", {"a/f2.SOI": (2, 13), "b/spaces.soi": (2, 13)}),
    ("soi", "copeland", {"a/f2.SOI": (1, 3), "b/spaces.soi": (1, 3)}),
    ("soi", "simpson", {"a/f2.SOI": (1, 4), "b/spaces.soi": (1, 4)}),
    ("pwg", "copeland", {"a/f3.pwg": (1, 0), "b/split.pwg": (1, 0)}),
    ("pwg", "net_support", {"a/f3.pwg": (1, 2), "b/split.pwg": (1, 2)}),
    ("pwg", "simpson", {"a/f3.pwg": (1, 4), "b/split.pwg": (1, 4)}),
])
def test_elect(archive, fmt, rule, expected):
    got = {r["file_path"]: (r["candidate_id"], r["score"]) for r in A.elect(archive, fmt, rule).collect()}
    assert got == expected
