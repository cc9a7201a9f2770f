"""Ballot text files on disk: numbering across splits, winners, and exports read back."""

from __future__ import annotations

import os

from prefspark import jobs
from prefspark.plans import archive as A
from prefspark.sources.text_files import read_ballot_folder
from .test_archive import F1, F2, F3

# Made up for the test; the long file spans many splits, the last one lacks its final line feed.
FILES = {
    "a b/f+1%20.soc": "\n".join(F1) + "\n",
    "a b/crlf.SOC": "\r\n".join(F1) + "\r\n",
    "long.soi": "\n".join(F2 + ["1,2,3"] * 900) + "\n",
    "deep/er/pairs.pwg": "\n".join(F3),
    "bad.soc": "x\n1,A\n",
    "notes.txt": "not a ballot file\n",
}


def test_lines_and_winners_of_a_folder(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = read_ballot_folder(spark, str(tmp_path))
        got = {(r["file_path"], r["line_no"], r["line"].rstrip("\r")) for r in lines.collect()}
        winners = jobs.score_ballot_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = {(name, n, line) for name, text in FILES.items() if name != "notes.txt"
                for n, line in enumerate(text.splitlines())}
    assert got == expected
    rules = {}
    for r in winners:
        rules.setdefault(r["file_path"], {})[r["rule"]] = (r["candidate_id"], r["name"], r["score"])
    assert set(rules) == set(FILES) - {"bad.soc", "notes.txt"}
    assert set(rules["deep/er/pairs.pwg"]) == {"net_support", "copeland", "simpson"}
    assert rules["a b/f+1%20.soc"] == rules["a b/crlf.SOC"] and len(rules["long.soi"]) == 6
    assert rules["a b/f+1%20.soc"]["plurality"] == (1, "A", 42)


def test_rules_share_stored_ballots_of_a_folder(spark, tmp_path):
    for name, lines in (("a.soc", F1), ("b.soi", F2), ("c.pwg", F3)):
        (tmp_path / name).write_text("\n".join(lines))
    read = jobs.score_ballot_folder(spark, str(tmp_path)).inputFiles()
    assert {kind for kind in ("file-candidates", "file-ballots", "file-support") for file in read if f"/{kind}/" in file} == {
        "file-candidates", "file-ballots", "file-support"}
