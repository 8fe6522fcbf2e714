"""The best documents for many queries, by sequential reads of lists sorted by impact.

The index has a row for each group of documents, with a list of the documents that
hold each term.  A query adds up the impacts of its terms.  In every group its lists
are sorted by impact and read from the top, a stretch of each at a time, and never
looked into elsewhere (NRA; Fagin et al., 2003).  What was read gives each document's
least score.  What the last entries read allow for terms not yet met gives its
greatest.  Reading goes on until every document that may belong to the best, ties
included, has one score.  The groups' best documents then compete with each other.

Terms are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in
lower case, held as 64-bit hashes.  Scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.byte_words import chunks, hashed_words, limit_batches
from tallyframe.session import checkpointed
from tallyframe.sources.tables import read_table

BEST = 10
#: A group of documents ends once it has so many entries in its lists.
GROUP_ENTRIES = 1_000_000
#: Queries that are looked up together in a group.
BLOCK = 500
#: Entries of each list that are read first; then twice as many, and so on.
FIRST_READ = 256
#: Queries are sent to every task up to this size, and dealt over the tasks beyond it.
BROADCAST_BYTES = 16 << 20

_GROUP = ("ids array<bigint>, sizes array<int>, terms array<struct<term: bigint, documents: int>>,"
          " docs array<int>, counts array<int>")


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and ``(term, text, count)`` in this order for the terms of all."""
    found, word = hashed_words(texts)
    size = np.diff(found.first)
    order = np.argsort(word, kind="stable")
    term, text = word[order].view(np.int64), np.repeat(np.arange(len(size)), size)[order]
    fresh = np.ones(len(term), bool)
    fresh[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(fresh)
    return size, term[start], text[start], np.diff(np.append(start, len(term)))


def _lists(sizes: np.ndarray) -> pa.Array:
    return pa.array([0, sizes], pa.int32())


def _group(ids: list, sizes: list, terms: list, docs: list, counts: list) -> pa.RecordBatch:
    """One row of the index."""
    term, doc, count = np.concatenate(terms), np.concatenate(docs), np.concatenate(counts)
    order = np.argsort(term, kind="stable")
    term = term[order]
    start = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, int)
    held = pa.StructArray.from_arrays([pa.array(term[start]), pa.array(np.diff(np.append(start, len(term))), pa.int32())],
                                      ["term", "documents"])
    columns = [pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes), pa.int32()), held,
               pa.array(doc[order], pa.int32()), pa.array(count[order], pa.int32())]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(_lists(len(column)), column) for column in columns],
                                      ["ids", "sizes", "terms", "docs", "counts"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: tuple = ([], [], [], [], [])
    known = entries = 0
    for batch in batches:
        at = 0
        for chunk in chunks(batch.column(1)):
            size, term, text, count = _occurrences(chunk)
            ids = batch.column(0).slice(at, len(chunk)).to_numpy()
            for part, new in zip(parts, (ids, size, term, text + known, count)):
                part.append(new)
            at, known, entries = at + len(chunk), known + len(chunk), entries + len(term)
            if entries >= GROUP_ENTRIES:
                yield _group(*parts)
                parts, known, entries = ([], [], [], [], []), 0, 0
    if known:
        yield _group(*parts)


def text_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row of lists for each group of documents; rows without a key are left out, null texts have no terms."""
    limit_batches(docs.sparkSession)
    chosen = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text)
    return chosen.mapInArrow(_groups, _GROUP)


def _terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = []
        for chunk in chunks(batch):
            found, word = hashed_words(chunk)
            rows += [np.unique(word[i:j]).view(np.int64) for i, j in zip(found.first, found.first[1:])]
        yield pa.array(rows, pa.list_(pa.int64()))


def _read_in_turn(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``best``, each with its final score.

    ``lists`` has for each term the documents and their impacts, the greatest first.
    """
    low = np.zeros(n_docs, np.int64)
    met = np.zeros((len(lists), n_docs), bool)
    last = np.zeros(len(lists), np.int64)
    open_docs = np.arange(n_docs)
    at, step = 0, FIRST_READ
    while True:
        for k, (docs, impacts) in enumerate(lists):
            here = docs[at:at + step]
            low[here] += impacts[at:at + step]
            met[k, here] = True
            last[k] = impacts[at + step - 1] if at + step < len(docs) else 0
        at, step = at + step, step * 2
        known = low[open_docs]
        bar = np.partition(known, len(known) - best)[len(known) - best] if len(known) > best else 0
        unread = np.flatnonzero(last)
        more = last[unread] @ ~met[np.ix_(unread, open_docs)] if len(unread) else np.zeros(len(known), np.int64)
        stays = known + more >= max(bar, 1)
        open_docs = open_docs[stays]
        if not more[stays].any():
            return open_docs, low[open_docs]


def _search(best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                def column(name: str, row: int = row, batch: pa.RecordBatch = batch) -> pa.Array:
                    return batch.column(name)[row].values

                ids, size, doc, count = (column(name).to_numpy() for name in ("ids", "sizes", "docs", "counts"))
                held = column("terms")
                term = held.field("term").to_numpy()
                end = np.cumsum(held.field("documents").to_numpy(), dtype=np.int64)
                documents, words = batch.column("documents")[row].as_py(), batch.column("words")[row].as_py()
                length = 10 + 90 * size.astype(np.int64) * documents // max(words, 1)
                lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

                def impacts(k: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
                    if k not in lists:
                        here = slice(end[k - 1] if k else 0, end[k])
                        docs, tf = doc[here], count[here].astype(np.int64)
                        value = weight * (1_000_000_000 * tf // (1000 * tf + 8 * length[docs]))
                        order = np.argsort(-value, kind="stable")
                        lists[k] = docs[order], value[order]
                    return lists[k]

                queries = column("queries")
                items, found, scores = [], [], []
                for i in range(len(queries)):
                    weights = queries.field("weights")[i].values
                    wanted, weight = weights.field("term").to_numpy(), weights.field("weight").to_numpy()
                    at = np.minimum(np.searchsorted(term, wanted), max(len(term) - 1, 0))
                    here = np.flatnonzero(term[at] == wanted) if len(term) else []
                    docs, score = _read_in_turn([impacts(int(at[t]), int(weight[t])) for t in here], len(ids), best)
                    order = np.lexsort((ids[docs], -score))[:best]
                    items.append(np.full(len(order), i))
                    found.append(ids[docs[order]])
                    scores.append(score[order])
                yield pa.RecordBatch.from_arrays(
                    [queries.field("item").take(pa.array(np.concatenate(items))), pa.array(np.concatenate(found)),
                     pa.array(np.concatenate(scores))], ["item", "doc", "score"])
    return run


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """``(item, rank, key, score)``: the ``best`` documents of each query with a score above 0.

    Equal scores are ranked by key.  Each row of ``docs`` is a document, also where keys are
    repeated; rows without a key are left out.  Rows of ``queries`` with the same item are one
    query with the terms of all.  Null and empty texts have no terms and find nothing.

    A term's weight is 1000 times the natural logarithm of (2 N + 2) / (2 df + 1), rounded down,
    for N documents with terms of which df have this one.  Its impact on a document grows with
    its number there, ever more slowly, and falls with the document's length.
    """
    limit_batches(docs.sparkSession)
    index = text_index(docs, key, text).transform(checkpointed)
    filled = F.filter("sizes", lambda size: size > 0)
    total = index.agg(F.coalesce(F.sum(F.size(filled)), F.lit(0)).cast("bigint").alias("documents"),
                      F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.lit(0))
                      .alias("words")).first()

    terms = F.arrow_udf(_terms, "array<bigint>").asNondeterministic()
    wanted = queries.select(F.col(item).alias("item"), F.explode(terms(text)).alias("term")).distinct().transform(checkpointed)
    spread = (index.select(F.inline("terms")).join(wanted.select("term").distinct(), "term")
              .groupBy("term").agg(F.sum("documents").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * total.documents + 2) / (2 * F.col("df") + 1)))
    weighted = (wanted.join(spread, "term").groupBy("item")
                .agg(F.collect_list(F.struct("term", weight.cast("bigint").alias("weight"))).alias("weights"))
                .transform(checkpointed))
    sizes = weighted.agg(F.count("*").alias("items"), F.sum(F.size("weights") * 16).alias("bytes")).first()
    blocks = max(-(-sizes["items"] // BLOCK), 1)
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    dealt = (weighted.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("item", "weights")).alias("queries")))
    met = index.select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    if (sizes["bytes"] or 0) <= BROADCAST_BYTES:
        met = met.join(F.broadcast(dealt), "block")
    else:
        # Every block meets every group; copies of a block spread the groups over the tasks.
        part = F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))
        met = met.withColumn("part", part).join(dealt.withColumn("part", copies), ["block", "part"])
    found = (met.withColumns({"documents": F.lit(total.documents), "words": F.lit(total.words)})
             .select("ids", "sizes", "terms", "docs", "counts", "queries", "documents", "words")
             .mapInArrow(_search(best), f"item {wanted.schema['item'].dataType.simpleString()}, doc bigint, score bigint"))
    # Each task keeps its best before a query's documents meet.
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
