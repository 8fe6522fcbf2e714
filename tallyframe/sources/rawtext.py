"""Words of stored text files as they are: plain or compressed, with any bytes.

Ill-formed UTF-8 becomes U+FFFD, one for each maximal part of a sequence, and a
byte-order mark at the start is dropped.  Large plain files are read in ranges by
several tasks.  A range has the words that start in it, so it begins after the
first separator and ends with the first one beyond it.  Names that end in ``.gz``
are decompressed, once to check the whole file and once to count, so a damaged one
gives no words.
"""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import ship_by_value
from tallyframe.sources import bytefiles as files

ship_by_value(sys.modules[__name__])

RANGE = 64 << 20
#: Distinct words of a task that are counted before they are passed on.
HELD_WORDS = 200_000

_SEPARATOR = re.compile(rb"[ \r\n]")
_MARK = b"\xef\xbb\xbf"


def _blocks(chunks: Iterator[bytes], length: int | None = None) -> Iterator[bytes]:
    """``chunks`` cut at separators, up to the first separator at or after byte ``length - 1``."""
    held, at = [], 0
    for chunk in chunks:
        last = _SEPARATOR.search(chunk, max(length - 1 - at, 0)) if length is not None and at + len(chunk) >= length else None
        if last:
            chunk = chunk[:last.end()]
        at += len(chunk)
        cut = max(chunk.rfind(separator) for separator in (b" ", b"\r", b"\n")) + 1
        if cut:
            yield b"".join([*held, chunk[:cut]])
            held = []
        held.append(chunk[cut:])
        if last:
            return
    yield b"".join(held)


def _plain(path: str, start: int, end: int) -> Iterator[bytes]:
    """The bytes of all words that start between ``start`` and ``end``."""
    if not start:
        yield from _blocks(files.read_chunks(path), end)
        return
    chunks = files.read_chunks(path, start - 1)
    at = start - 1
    for chunk in chunks:
        first = _SEPARATOR.search(chunk)
        if first:
            at += first.end()
            # Otherwise the word that fills the range belongs to an earlier one.
            if at < end:
                yield from _blocks(files.read_chunks(path, at), end - at)
            return
        at += len(chunk)


def _unzipped(path: str) -> Iterator[bytes]:
    with files.open_read(path) as raw, gzip.GzipFile(fileobj=raw) as reader:
        while chunk := reader.read(files.CHUNK):
            yield chunk


def _is_whole(path: str) -> bool:
    """Whether ``path`` is complete gzip data."""
    try:
        for _ in _unzipped(path):
            pass
    except (EOFError, OSError, zlib.error):
        # What can't be read at all is an error, not damaged data.
        files.size_of(path)
        return False
    return bool(files.size_of(path))


def _count(batches):
    counts: Counter[str] = Counter()

    def flushed() -> pd.DataFrame:
        rows = pd.DataFrame({"word": list(counts), "n": list(counts.values()), "damaged": None})
        counts.clear()
        return rows

    for pdf in batches:
        for row in pdf.itertuples(index=False):
            zipped = row.path.endswith(".gz")
            if zipped and not _is_whole(row.path):
                yield pd.DataFrame({"word": [None], "n": [0], "damaged": [row.path]})
                continue
            first = row.start == 0
            for block in _blocks(_unzipped(row.path)) if zipped else _plain(row.path, row.start, row.end):
                if first:
                    block, first = block.removeprefix(_MARK), False
                text = block.decode("utf-8", "replace").replace("\r", " ").replace("\n", " ")
                counts.update(text.split(" "))
                if len(counts) > HELD_WORDS:
                    yield flushed()
    if counts:
        yield flushed()


def _listed(batches):
    for pdf in batches:
        found = [row for folder in pdf["folder"] for row in files.files_below(folder)
                 if not row[0].rsplit("/", 1)[-1].startswith(("_", "."))]
        if found:
            yield pd.DataFrame(found, columns=["path", "length"])


def stored_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``(path, length)`` of all files below ``folders``, but for names that begin with ``_`` or ``.``."""
    given = spark.createDataFrame([(folder,) for folder in folders], "folder string")
    return given.mapInPandas(_listed, "path string, length bigint")


def file_words(spark: SparkSession, folders: list[str], range_bytes: int = RANGE) -> DataFrame:
    """``(word, n, damaged)``: partial counts of space-split words, and a row for each damaged compressed file."""
    found = stored_files(spark, folders)
    starts = F.when(F.col("path").endswith(".gz"), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = found.select("path", F.explode(starts).alias("start")).withColumn("end", F.col("start") + range_bytes)
    dealt = ranges.repartition(spark.sparkContext.defaultParallelism, "path", "start")
    return dealt.mapInPandas(_count, "word string, n bigint, damaged string").where("word is null or word <> ''")
