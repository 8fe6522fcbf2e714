"""Jobs that read text files and write text folders."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import reading_jobs, text_jobs
from tallyframe.session import fresh_dir


def _write(folder, name, text: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text)


def test_word_count_from_files(spark):
    src = fresh_dir(spark, "wc-in").removeprefix("file:")
    _write(src, "a.txt", b"a b a\r\n a  b \n\n   \nA\tb,\n")
    _write(src, "b.txt", b"a\xc2\xa0b")
    _write(src, "_skipped.txt", b"never counted")
    out = fresh_dir(spark, "wc-out")
    got = {r["word"]: r["n"] for r in text_jobs.count_words_in_files(spark, src, out, "whitespace").collect()}
    assert got == {"": 2, "A": 1, "a": 3, "a\xa0b": 1, "b": 2, "b,": 1}
    with pytest.raises(Exception):
        text_jobs.count_words_in_files(spark, src, out, "whitespace")


def test_band_counts_from_files(spark):
    src = fresh_dir(spark, "bands-in").removeprefix("file:")
    _write(src, "r.txt", b"d1 35.5\nd2 30\nd3 10\nd4 9.9\nd5\t-4 extra\nd6\nd8 NaN\n 40 5\nd11 Infinity\n")
    got = {r["band"]: r["n"] for r in reading_jobs.band_counts_in_files(
        spark, src, fresh_dir(spark, "bands-out")).collect()}
    assert got == {"Cold": 2, "Hot": 3}
    _write(src, "s.txt", b"date temp\n")
    with pytest.raises(ValueError):
        reading_jobs.band_counts_in_files(spark, src, fresh_dir(spark, "bands-out"))
    kept = reading_jobs.band_counts_in_files(spark, src, fresh_dir(spark, "bands-out"),
                                             quarantine_path=fresh_dir(spark, "bands-q"))
    assert {r["band"]: r["n"] for r in kept.collect()} == {"Cold": 2, "Hot": 3}


def test_command_line_jobs(spark):
    from tallyframe.cli import main

    src = fresh_dir(spark, "cli-in").removeprefix("file:")
    _write(src, "t.txt", b"x y x\n")
    out = fresh_dir(spark, "cli-out")
    assert main(["wordcount", src, out], spark=spark) == 0
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["x\t2", "y\t1"]
    lines = fresh_dir(spark, "cli-m").removeprefix("file:")
    _write(lines, "m.txt", b"A,0,0,2\nB,0,0,3\n")
    out = fresh_dir(spark, "cli-mm")
    assert main(["matmul", lines, out, "--cell-type", "int", "--shape", "1", "1"], spark=spark) == 0
    assert [r["value"] for r in spark.read.text(out).collect()] == ["0,0\t6"]


def test_command_line_copy_and_bands(spark):
    import datetime as dt

    from tallyframe.cli import main

    root = fresh_dir(spark, "cli-copy").removeprefix("file:")
    _write(root + "/src", "a.bin", bytes(range(256)))
    requests = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), root + "/src/a.bin", root + "/dst/a.bin"),
         (2, dt.datetime(2026, 1, 2), root + "/src/a.bin", root + "/dst/a.bin")],
        "request_id long, requested_at timestamp_ntz, src string, dst string")
    req_path = fresh_dir(spark, "cli-requests")
    requests.write.parquet(req_path)
    assert main(["copy", req_path, "--direction", "ingest", "--work",
                 fresh_dir(spark, "cli-work")], spark=spark) == 0
    with open(root + "/dst/a.bin", "rb") as fh:
        assert fh.read() == bytes(range(256))
    src = fresh_dir(spark, "cli-bands").removeprefix("file:")
    _write(src, "r.txt", b"d 35\nd 5\nd 20\n")
    out = fresh_dir(spark, "cli-bands-out")
    assert main(["bands", src, out], spark=spark) == 0
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["Cold\t1", "Hot\t1"]
