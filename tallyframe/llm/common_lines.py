"""Removal of lines that many documents share, kept up to date as documents come and go.

An index has two parts.  The reference counts are exact: for every line's key the
number of documents that hold it.  Cuckoo filters, one for each shard of the keys,
hold the keys that enough documents share.  New documents raise the counts, deleted
ones lower them, and only keys that pass the bound either way change in the filters;
deleting what was added gives the old index again.  To clean documents, the filters
discard nearly all of their lines that are not common, and the counts decide on the
rest.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys are held as 128-bit hashes.  Empty keys are never common.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import cuckoo
from tallyframe.llm.byte_words import LOWER, SpanHasher, chunks, limit_batches, utf8
from tallyframe.llm.columns import unused
from tallyframe.session import checkpointed
from tallyframe.sources.tables import read_table

AT_LEAST = 10
#: Keys of a shard when it is new; more shards are made when there are four times as many.
SHARD_KEYS = 100_000
#: Keys with over one in so many of all lines are looked up in every task, so there are fewer than this.
HOT = 10_000

_KEY = ["low", "high"]
_BYTES = np.arange(256)
_SOLID = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
_SHUFFLED = (_BYTES * 167 + 13 & 255).astype(np.uint8)


class LineIndex(NamedTuple):
    """``counts (low, high, documents)`` of all keys and ``filters (shard, buckets)`` of the common ones."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    at_least: int


class Lines(NamedTuple):
    """``first[i]:first[i + 1]`` are text ``i``'s lines at bytes ``start`` to ``end``, with their hashes; ``filled`` keys."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    filled: np.ndarray


def split_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """The lines of all texts and their keys' hashes; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    heads = np.zeros(first[-1], bool)
    heads[first[:-1]] = True
    tails = np.zeros(first[-1], bool)
    tails[first[1:] - 1] = True
    start, end = np.empty(len(heads), np.int64), np.empty(len(heads), np.int64)
    start[heads], start[~heads] = bounds[:-1], breaks + 1
    end[tails], end[~tails] = bounds[1:], breaks
    solid = np.flatnonzero(_SOLID[data])
    before = np.concatenate([[0], np.cumsum(_SOLID[data])])
    filled = before[start] < before[end]
    solid = np.append(solid, 0)
    key_start = np.where(filled, solid[before[start]], start)
    key_end = np.where(filled, solid[before[end] - 1] + 1, start)
    lowered = LOWER[data]
    low, high = (SpanHasher(x)(key_start, key_end) for x in (lowered, _SHUFFLED[lowered]))
    return Lines(first, start, end, low, high, filled)


def _pairs(low: np.ndarray, high: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in (low, high)], _KEY)


def _distinct_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashes of each text's distinct keys."""
    for batch in batches:
        parts = []
        for chunk in chunks(batch):
            lines = split_lines(*utf8(chunk))
            owner = np.repeat(np.arange(len(chunk)), np.diff(lines.first))[lines.filled]
            low, high = lines.low[lines.filled], lines.high[lines.filled]
            order = np.lexsort((high, low, owner))
            owner, low, high = owner[order], low[order], high[order]
            fresh = np.ones(len(owner), bool)
            fresh[1:] = (owner[1:] != owner[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            ends = np.searchsorted(owner[fresh], np.arange(len(chunk) + 1))
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _pairs(low[fresh], high[fresh])))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_pairs(*np.zeros((2, 0), np.uint64)).type))


def _cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the lines whose keys are listed beside it, and how many there were and went."""
    for texts, common in batches:
        parts, at = [], 0
        for chunk in chunks(texts):
            data, bounds = utf8(chunk)
            lines = split_lines(data, bounds)
            listed = common.slice(at, len(chunk))
            at += len(chunk)
            owner = np.repeat(np.arange(len(chunk)), np.diff(lines.first))
            drop = np.zeros(len(owner), bool)
            for text in np.flatnonzero(pc.list_value_length(listed).fill_null(0).to_numpy(zero_copy_only=False)):
                here = slice(lines.first[text], lines.first[text + 1])
                gone = listed[int(text)].values
                low, high = (gone.field(name).to_numpy().view(np.uint64) for name in _KEY)
                # A text's keys rarely agree in one half only, and never in both by chance.
                drop[here] = lines.filled[here] & np.isin(lines.low[here], low) & np.isin(lines.high[here], high)
            kept = np.flatnonzero(~drop)
            last = np.ones(len(kept), bool)
            last[:-1] = owner[kept][1:] != owner[kept][:-1]
            stay = np.zeros(len(data) + 1, np.int64)
            # The break after a kept line stays, unless no kept line follows it.
            np.add.at(stay, lines.start[kept], 1)
            np.add.at(stay, np.where(last, lines.end[kept], lines.end[kept] + 1), -1)
            stay = np.cumsum(stay)[:-1] > 0
            ends = np.concatenate([[0], np.cumsum(stay)])[bounds].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(ends), pa.py_buffer(data[stay].tobytes()))
            dropped = np.add.reduceat(drop, lines.first[:-1], dtype=np.int64)
            parts.append(pa.StructArray.from_arrays(
                [text.cast(pa.string()), pa.array(np.diff(lines.first)), pa.array(dropped)], ["text", "lines", "dropped"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("text", pa.string()), ("lines", pa.int64()), ("dropped", pa.int64())]))


def document_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """A row ``(low, high)`` for each distinct key of each row of ``docs``."""
    limit_batches(docs.sparkSession)
    keys = F.arrow_udf(_distinct_keys, "array<struct<low: bigint, high: bigint>>").asNondeterministic()
    return docs.select(F.inline(keys(text)))


def _by_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("high", F.lit(shards)))


def _hashes(table: pa.Table) -> np.ndarray:
    return table["low"].to_numpy().view(np.uint64)


def _changed_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """A shard's filter after its changes; nothing if it has none yet or is too full."""
    if not filters.num_rows:
        return filters
    table = np.frombuffer(filters["buckets"][0].as_py(), np.uint16).reshape(-1, cuckoo.SLOTS).copy()
    cuckoo.remove(table, _hashes(changes.filter(pc.invert(changes["common"]))))
    fits = cuckoo.add(table, _hashes(changes.filter(changes["common"])))
    return pa.table({"shard": filters["shard"], "buckets": [table.tobytes()]}, filters.schema) if fits else filters.slice(1)


def _new_filter(keys: pa.Table) -> pa.Table:
    return pa.table({"shard": keys["shard"][:1], "buckets": [cuckoo.build(_hashes(keys)).tobytes()]})


def changed_index(index: LineIndex | None = None, added: DataFrame | None = None, deleted: DataFrame | None = None,
                  text: str = "text", at_least: int = AT_LEAST) -> LineIndex:
    """``index``, or a new one with the bound ``at_least``, after documents were added and deleted.

    Every row is a document.  Null and empty texts have no keys.  Deleting a document that was
    never added fails when a count would fall below zero.
    """
    signed = [document_keys(docs, text).withColumn("change", F.lit(sign).cast("bigint"))
              for docs, sign in ((added, 1), (deleted, -1)) if docs is not None]
    spark = (added if added is not None else deleted).sparkSession
    changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
    changes = changes.groupBy(*_KEY).agg(F.sum("change").alias("change"))
    if index is None:
        none = spark.createDataFrame([], "shard bigint, buckets binary")
        index = LineIndex(changes.select(*_KEY, F.col("change").alias("documents")).limit(0), none, 0, at_least)
        merged = changes.withColumn("before", F.lit(0).cast("bigint"))
    else:
        merged = index.counts.withColumnRenamed("documents", "before").join(changes, _KEY, "full")
    before, after = F.coalesce("before", F.lit(0)), F.coalesce("before", F.lit(0)) + F.coalesce("change", F.lit(0))
    checked = F.when(after < 0, F.raise_error(F.lit("a deleted document was never added"))).otherwise(after)
    merged = merged.select(*_KEY, before.alias("before"), checked.cast("bigint").alias("documents")).transform(checkpointed)
    counts = merged.where("documents > 0").select(*_KEY, "documents")

    shards, needed = index.shards, -(-counts.count() // SHARD_KEYS) or 1
    filters = index.filters
    if needed > 4 * shards:
        shards, filters = needed, filters.limit(0)
    crossed = (merged.withColumn("common", F.col("documents") >= index.at_least)
               .where((F.col("before") >= index.at_least) != F.col("common")).select(*_KEY, "common"))
    kept = (_by_shard(crossed, shards).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInArrow(_changed_filter, "shard bigint, buckets binary").transform(checkpointed))
    common = _by_shard(counts.where(F.col("documents") >= index.at_least).select(*_KEY), shards)
    built = (common.join(kept.select("shard"), "shard", "left_anti").groupBy("shard")
             .applyInArrow(_new_filter, "shard bigint, buckets binary"))
    return LineIndex(counts, kept.union(built).transform(checkpointed), shards, index.at_least)


def _probable(keys: pa.Table, filters: pa.Table) -> pa.Table:
    keys = keys.drop_columns(["shard"])
    if not filters.num_rows:
        return keys.slice(0, 0)
    table = np.frombuffer(filters["buckets"][0].as_py(), np.uint16).reshape(-1, cuckoo.SLOTS)
    return keys.filter(pa.array(cuckoo.holds(table, _hashes(keys))))


def common_keys(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Those of the distinct keys ``(low, high, rows)`` that are common in ``index``."""
    probable = (_by_shard(keys, index.shards).groupBy("shard").cogroup(index.filters.groupBy("shard"))
                .applyInArrow(_probable, "low bigint, high bigint, rows bigint"))
    return probable.join(index.counts.where(F.col("documents") >= index.at_least), _KEY, "left_semi")


def without_common_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` freed of common lines, and counts of its lines (``n_lines``) and those dropped (``n_dropped``).

    The other lines stay as they were, joined by line breaks.  A null text counts as an empty one,
    which is one empty line.  The counts' names get underscores if ``docs`` has such columns.
    Rows that share a key, or have none, are cleaned each by itself.
    """
    limit_batches(docs.sparkSession)
    keys = F.arrow_udf(_distinct_keys, "array<struct<low: bigint, high: bigint>>").asNondeterministic()
    held = docs.select(F.col(key).alias("doc"), F.inline(keys(text))).transform(checkpointed)
    common = common_keys(held.groupBy(*_KEY).agg(F.count("*").alias("rows")), index).transform(checkpointed)
    # Lines of very common keys stay where they are; those of the others are dealt by key.
    often = held.count() // HOT
    hot = F.broadcast(common.where(F.col("rows") > often))
    found = (held.join(hot, _KEY, "left_semi")
             .unionByName(held.join(hot, _KEY, "left_anti").join(common.where(F.col("rows") <= often), _KEY, "left_semi")))
    gone = found.groupBy("doc").agg(F.collect_set(F.struct(*_KEY)).alias("_gone"))
    clean = F.arrow_udf(_cleaned, "struct<text: string, lines: bigint, dropped: bigint>").asNondeterministic()
    joined = docs.join(gone, docs[key].eqNullSafe(gone["doc"]), "left").withColumn("_clean", clean(docs[text], "_gone"))
    return joined.select(*[F.col("_clean.text").alias(text) if name == text else docs[name] for name in docs.columns],
                         F.col("_clean.lines").alias(unused(docs, "n_lines")),
                         F.col("_clean.dropped").alias(unused(docs, "n_dropped")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, how many of them many documents share, and the digest of the text without those."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = without_common_lines(docs, changed_index(added=docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
