"""Benchmark passages in training documents, found through suffix arrays.

Every task sorts the suffixes of its documents' words, a shard of at most
``SHARD_BYTES`` or one longer document at a time, and binary-searches each
suffix of each benchmark item in that suffix array.  A hit is extended to the
longest verbatim match, so the result says which words of which item stand
where in which document.  Documents never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.byte_words import chunks, count_words, hashed_words, limit_batches
from tallyframe.llm.columns import unused
from tallyframe.sources.tables import read_table

#: Consecutive words that make a match; a shorter item matches as a whole.
WINDOW = 10
SHARD_BYTES = 1 << 21
#: Benchmark words per search pass, which bounds what is sent to the executors at once.
BLOCK_WORDS = 500_000

_MATCHES = "array<struct<item_id: bigint, item_start: int, doc_start: int, length: int>>"


class Items(NamedTuple):
    """A block of benchmark items: ``word`` holds item ``i`` at ``first[i]``, with a 0 after it."""

    ids: np.ndarray
    first: np.ndarray
    word: np.ndarray


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row with a 0 after each text, and where each text begins."""
    found, word = hashed_words(texts)
    word = np.maximum(word, np.uint64(1))
    return np.insert(word, found.first[1:], np.uint64(0)), found.first + np.arange(len(found.first))


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Items]:
    """The distinct items that have an id and words, some at a time."""
    rows, size = [], 0

    def block() -> Items:
        word, first = _joined(pa.array([text for _, text in rows], pa.string()))
        return Items(np.array([item for item, _ in rows], np.int64), first, word)

    named = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in named.toLocalIterator():
        rows.append(tuple(row))
        size += len(row.text) // 2 + 1
        if size >= block_words:
            yield block()
            rows, size = [], 0
    if rows:
        yield block()


def suffix_array(word: np.ndarray, depth: int) -> np.ndarray:
    """Positions in ``word`` in the order of the ``depth`` or more words that start there.

    Ranks by the first 1, 2, 4, ... words follow from each other; only positions that are still
    tied are sorted again.
    """
    order = np.argsort(word, kind="stable")
    rank = np.empty(len(word), np.int64)
    tied, key, step = np.arange(len(word)), word[order], 1
    while len(tied):
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        run = np.flatnonzero(fresh)
        length = np.diff(np.append(run, len(key)))
        rank[order[tied]] = np.repeat(tied[run], length)
        tied = tied[np.repeat(length > 1, length)]
        if step >= depth or not len(tied):
            break
        at = order[tied]
        after = np.where(at + step < len(word), rank[np.minimum(at + step, len(word) - 1)] + 1, 0)
        key = rank[at] * (len(word) + 1) + after
        again = np.argsort(key, kind="stable")
        order[tied], key = at[again], key[again]
        step *= 2
    return order


def _bound(word: np.ndarray, order: np.ndarray, query: np.ndarray, size: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all queries at once for the first suffix that isn't below (or is above) each."""
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, goes_right = order[middle], np.full(len(open_), after)
        equal = np.arange(len(open_))
        for k in range(query.shape[1]):
            equal = equal[size[open_[equal]] > k]
            there = np.where(at[equal] + k < len(word), word[np.minimum(at[equal] + k, len(word) - 1)], np.uint64(0))
            mine = query[open_[equal], k]
            goes_right[equal[there != mine]] = (there < mine)[there != mine]
            equal = equal[there == mine]
        low[open_] = np.where(goes_right, middle + 1, low[open_])
        high[open_] = np.where(goes_right, high[open_], middle)
    return low


def find_matches(texts: pa.Array, items: Items) -> pa.Array:
    """Each text's longest verbatim matches of at least ``WINDOW`` words with each item."""
    word, first = _joined(texts)
    order = suffix_array(word, WINDOW)
    item_size = np.diff(items.first) - 1
    starts = np.where(item_size > 0, np.maximum(item_size - WINDOW + 1, 1), 0)
    owner = np.repeat(np.arange(len(starts)), starts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    place = items.first[owner] + offset
    size = np.minimum(item_size[owner], WINDOW)
    query = items.word[np.minimum(place[:, None] + np.arange(WINDOW), len(items.word) - 1)]
    low = _bound(word, order, query, size, after=False)
    count = _bound(word, order, query, size, after=True) - low
    suffix = np.repeat(np.arange(len(owner)), count)
    at = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    # A hit whose previous word matches too is part of a longer one.
    left = (offset[suffix] > 0) & (at > 0) & (word[at - 1] == items.word[place[suffix] - 1])
    suffix, at = suffix[~left], at[~left]
    length = size[suffix].copy()
    going = np.arange(len(at))
    while going.size:
        mine = items.word[place[suffix[going]] + length[going]]
        going = going[(mine != 0) & (word[at[going] + length[going]] == mine)]
        length[going] += 1
    text = np.searchsorted(first, at, "right") - 1
    by_text = np.lexsort([offset[suffix], at, text])
    suffix, at, length, text = suffix[by_text], at[by_text], length[by_text], text[by_text]
    matches = pa.StructArray.from_arrays(
        [pa.array(items.ids[owner[suffix]]), pa.array(offset[suffix], pa.int32()),
         pa.array(at - first[text], pa.int32()), pa.array(length, pa.int32())],
        ["item_id", "item_start", "doc_start", "length"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), matches)


def _search(items: Broadcast):
    """A column function that finds the matches with one block of items."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [find_matches(shard, items.value) for shard in chunks(batch, SHARD_BYTES)]
            yield pa.concat_arrays(parts) if parts else find_matches(batch, items.value)

    return F.arrow_udf(search, _MATCHES).asNondeterministic()


def matches(benchmark: DataFrame, text: Column) -> Column:
    """An array of the longest verbatim matches of ``text`` with any item of ``benchmark``.

    Null and empty texts and items match nothing, and items without an id are left out.
    """
    limit_batches(benchmark.sparkSession)
    context = benchmark.sparkSession.sparkContext
    passes = [_search(context.broadcast(block)) for block in item_blocks(benchmark)]
    return F.concat(F.array().cast(_MATCHES), *[search(text) for search in passes])


def words_hit(found: Column) -> Column:
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(F.transform(found, lambda m: F.struct(
        m["doc_start"].alias("start"), (m["doc_start"] + m["length"]).alias("end"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("hit"),
            F.greatest(seen["end"], span["end"]).alias("end")),
        lambda seen: seen["hit"]).cast("bigint")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns as they were."""
    name = unused(docs, "matches")
    return docs.withColumn(name, matches(benchmark, F.col("text"))).where(F.size(name) == 0).drop(name)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words stand in benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", count_words(F.col("text")).alias("n_words"),
                        matches(read_table(spark, data_dir, "benchmark"), F.col("text")).alias("matches"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    hit = words_hit(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
