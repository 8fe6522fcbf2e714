"""Byte-exact parallel copies: ingest refusals, export replacement, resume, audit."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyarrow import fs as pafs
from tallyframe.session import fresh_dir
from tallyframe.sources import bytefiles

# File names and contents are made up for the tests.
FILES = {
    "/landing/empty.bin": b"",
    "/landing/all_bytes.bin": bytes(range(256)),
    "/landing/crlf.txt": b"one\r\ntwo\r\nthree",
    "/landing/_under.txt": b"underscore",
    "/landing/.hidden": b"dot",
    "/landing/data.gz": gzip.compress(b"compressed payload " * 50),
    "/landing/name with space \xc3\xa9.txt".encode("latin-1").decode("utf-8"): b"spaced",
    "hdfs:///store/existing.txt": b"already here",
}


def _setup(spark):
    root = fresh_dir(spark, "copy-test").removeprefix("file:")
    mapping = [("hdfs://", root + "/store"), ("/", root + "/local/")]
    for path, content in FILES.items():
        local = (root + "/store" + path[len("hdfs://"):] if path.startswith("hdfs://")
                 else root + "/local" + path)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(content)
    return root, mapping


def _requests(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(i + 1, d, s, t, base + dt.timedelta(minutes=i)) for i, (d, s, t) in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id long, direction string, src string, dst string, requested_at timestamp_ntz")


def _read(root, path):
    local = root + "/store" + path[len("hdfs://"):] if path.startswith("hdfs://") else root + "/local" + path
    with open(local, "rb") as fh:
        return fh.read()


INGEST = [("ingest", src, "hdfs:///in/" + src.rsplit("/", 1)[1]) for src in FILES if src.startswith("/")]
INGEST += [("ingest", "/landing/crlf.txt", "hdfs:///store/existing.txt"),
           ("ingest", "/landing/missing.txt", "hdfs:///in/missing.txt"),
           ("ingest", "/landing/_under.txt", "hdfs:///in/empty.bin")]


class RenameRefusing:
    """Stands in for a store whose rename fails when the target exists, kept in a local folder."""

    def __init__(self, root):
        self.local, self.root = pafs.LocalFileSystem(), root

    def from_uri(self, uri):
        return self, self.root + uri.split("://", 1)[1]

    def move(self, src, dst):
        os.link(src, dst)
        os.unlink(src)

    def __getattr__(self, name):
        return getattr(self.local, name)


def test_creation_on_a_store_that_renames(tmp_path, monkeypatch):
    monkeypatch.setattr(bytefiles.pafs, "FileSystem", RenameRefusing(str(tmp_path)))
    source = tmp_path / "source"
    source.write_bytes(b"one")
    made, left = bytefiles.create_copy(str(source), "hdfs:///x/new", "1-a")
    assert made and (tmp_path / "x/new").read_bytes() == b"one"
    # The same copy once more, as after a lost task, then another writer's.
    assert bytefiles.create_copy(str(source), "hdfs:///x/new", "1-a") == (True, left)
    source.write_bytes(b"two")
    other, more = bytefiles.create_copy(str(source), "hdfs:///x/new", "1-b")
    assert not other and (tmp_path / "x/new").read_bytes() == b"one"
    bytefiles.remove(left + more)
    assert [path.name for path in (tmp_path / "x").iterdir()] == ["new"]
    with pytest.raises(ValueError, match="without the risk"):
        bytefiles.create_copy(str(source), "s3://x/new", "1-a")
