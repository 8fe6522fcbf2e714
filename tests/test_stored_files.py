"""Packing files, counting words of stored files, and one file written by many tasks."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.ordering import sorted_snapshot
from tallyframe.plans import text_jobs
from tallyframe.session import fresh_dir
from tallyframe.sources import packs, rawtext
from tallyframe.sources.onefile import write_one_file


def stored(spark, contents):
    """A folder with a file for each name and its bytes; all are made up for the tests."""
    root = fresh_dir(spark, "stored").removeprefix("file:")
    for name, content in contents.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as writer:
            writer.write(content)
    return root


def test_packed_files_come_back_whole(spark):
    rng = random.Random(2)
    contents = {f"d{i % 3}/f {i}é": rng.randbytes(rng.choice([0, 1, 40, 300, 500])) for i in range(200)}
    contents |= {"_hidden": b"x", ".dot": b"", "exactly": b"h" * 512, "big": b"b" * 513, "huge": b"c" * 5000}
    root = stored(spark, contents)
    paths = spark.createDataFrame([(name, f"{root}/{name}") for name in contents], "path string, location string")
    folder = fresh_dir(spark, "packs")
    packs.pack_files(paths, folder, 1024)
    rows = packs.read_packed(spark, folder).collect()
    assert {r["path"]: (r["n_bytes"], r["sha256"]) for r in rows} == {
        name: (len(content), hashlib.sha256(content).hexdigest()) for name, content in contents.items()}
    assert len(rows) == len(contents)
    held = {}
    for r in rows:
        held.setdefault(r["pack"], []).append(r["n_bytes"])
    assert all(sum(sizes) <= 1024 or len(sizes) == 1 for sizes in held.values())
    assert len(held) <= 1 + sum(map(len, contents.values())) / 512
    with pytest.raises(Exception):
        packs.pack_files(paths, folder, 1024)


def words_by_hand(content):
    text = content.removeprefix(b"\xef\xbb\xbf").decode("utf-8", "replace")
    return Counter(word for line in re.split("\r\n|\r|\n", text) for word in line.split(" ") if word)


@pytest.mark.parametrize("size", [1, 7, 64 << 20])
def test_words_of_stored_files(spark, monkeypatch, size):
    plain = {"a.txt": b"\xef\xbb\xbfone two\r\none\rtwo\tx  \xef\xbb\xbfone\n", "b/bad bytes é.txt": b"\xe2\x82 \xf0\x9f\x98z \xc0\xaf\xff ok \xed\xa0\x80",
             "b/long": b"w" * 50 + b" " + "é \x85 \x0b".encode() + b"end", "empty": b"", "none": b" \n "}
    packed = {"c.gz": b"\xef\xbb\xbfzipped one\n", "two.gz": b""}
    damaged = {"cut.gz": gzip.compress(b"lost words " * 99)[:-9], "text.gz": b"not zipped", "nothing.gz": b"",
               "tail.gz": gzip.compress(b"lost") + b"rest"}
    root = stored(spark, plain | {name: gzip.compress(content) for name, content in packed.items()} | damaged
                  | {"_skipped": b"skipped", "b/.skipped": b"skipped",
                     "members.gz": gzip.compress(b"one mem") + gzip.compress(b"ber")})
    monkeypatch.setattr(rawtext, "RANGE", size)
    monkeypatch.setattr(rawtext.files, "CHUNK", 5)
    want = sum(map(words_by_hand, [*plain.values(), *packed.values(), b"one member"]), Counter())
    words = rawtext.file_words(spark, [root], size).collect()
    got = Counter()
    for r in words:
        if r["damaged"] is None:
            got[r["word"]] += r["n"]
    assert got == want
    assert sorted(r["damaged"].rsplit("/")[-1] for r in words if r["damaged"]) == sorted(damaged)


def test_stored_file_counts_are_written_once(spark):
    root = stored(spark, {"a b.txt": b"x y x", "bad.gz": b"?"})
    out, bad = fresh_dir(spark, "counts"), fresh_dir(spark, "damaged")
    text_jobs.count_words_in_stored_files(spark, [root], out, bad)
    assert [r[0] for r in spark.read.text(out).orderBy("value").collect()] == ["x\t2", "y\t1"]
    assert spark.read.text(bad).first()[0].endswith("bad.gz")
    with pytest.raises(Exception):
        text_jobs.count_words_in_stored_files(spark, [root], out, fresh_dir(spark, "damaged"))


def test_one_file_from_many_tasks(spark):
    rows = spark.range(5000).select(F.concat(F.lit("é\t"), F.col("id").cast("string")).alias("line")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        snapshot = sorted_snapshot(rows, ["line"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert snapshot.select("_part").distinct().count() > 1
    folder = fresh_dir(spark, "one")
    write_one_file(snapshot, "line", folder)
    (name,) = os.listdir(folder.removeprefix("file:"))
    with open(f"{folder.removeprefix('file:')}/{name}", encoding="utf-8") as reader:
        assert reader.read() == "".join(f"é\t{i}\n" for i in sorted(map(str, range(5000))))
    with pytest.raises(FileExistsError):
        write_one_file(snapshot, "line", folder)
    empty = fresh_dir(spark, "none")
    write_one_file(sorted_snapshot(rows.limit(0), ["line"]), "line", empty)
    assert spark.read.text(empty).count() == 0
