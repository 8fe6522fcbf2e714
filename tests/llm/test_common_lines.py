"""Common lines: against a plain count, with deletions, and the filters on their own."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyframe.llm import cuckoo
from tallyframe.llm.common_lines import changed_index, document_lines, without_common_lines

SPACE = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return line.strip(SPACE).encode().lower().decode()


def cleaned_by_hand(texts, known, at_least):
    """Text, lines and dropped lines of each of ``texts``, by the documents ``known``."""
    held = Counter(key for text in known for key in {key_of(line) for line in (text or "").split("\n")} if key)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key_of(line)] < at_least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up_texts(seed, n):
    """Invented documents with shared lines in many spellings."""
    rng = random.Random(seed)
    common = ["Share this", "\tshare THIS \r", "Über uns", "über uns", "a\x0bb", "©", "  ", "", "x" * 300]
    return [None, "", "\n", "\n\nshare this\n"] + [
        "\n".join(rng.choice(common) if rng.random() < 0.6 else f"line {rng.randrange(400)}"
                  for _ in range(rng.choice([1, 3, 9]))) for _ in range(n)] + ["share this\n" * 40_000 + "end"]


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, text, i) for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_lines int")


def test_lines_match_a_plain_count(spark):
    texts = made_up_texts(1, 300)
    docs = frame(spark, texts)
    index = changed_index(added=docs, at_least=5)
    got = without_common_lines(docs, index)
    assert got.columns == ["doc_id", "text", "n_lines", "n_lines_", "n_dropped"]
    rows = [(r["text"], r["n_lines_"], r["n_dropped"]) for r in got.orderBy("doc_id").collect()]
    assert rows == cleaned_by_hand(texts, texts, 5)


def test_deleting_what_was_added_gives_the_old_index(spark):
    first, second = made_up_texts(2, 150), made_up_texts(3, 150)
    docs, more = frame(spark, first), frame(spark, second, 1000)
    old = changed_index(added=docs, at_least=20)
    both = changed_index(old, added=more)
    back = changed_index(both, deleted=more)
    for index, known in ((old, first), (both, first + second), (back, first)):
        rows = without_common_lines(docs, index).orderBy("doc_id").collect()
        assert [(r["text"], r["n_lines_"], r["n_dropped"]) for r in rows] == cleaned_by_hand(first, known, 20)
    assert sorted(back.counts.collect()) == sorted(old.counts.collect())
    with pytest.raises(PySparkException, match="never added"):
        changed_index(old, deleted=more)


def test_rare_common_lines_of_a_large_table(spark):
    """Two documents share a line, among so many other lines that it is not looked up in every task."""
    texts = ["\n".join(f"line {i}" for i in range(30_000)), "shared\nfirst", "second\nShared "] + ["often"] * 8
    docs = frame(spark, texts)
    rows = without_common_lines(docs, changed_index(added=docs, at_least=2)).orderBy("doc_id").collect()
    assert [(r["text"], r["n_lines_"], r["n_dropped"]) for r in rows] == cleaned_by_hand(texts, texts, 2)


def test_repeated_rows_no_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 3 + [(None, "A \nc"), (None, None)], "doc_id long, text string")
    index = changed_index(added=docs, at_least=4)
    rows = without_common_lines(docs, index).collect()
    assert sorted((r["text"], r["n_dropped"]) for r in rows) == [("", 0)] + [("b", 1)] * 3 + [("c", 1)]
    empty = docs.limit(0)
    assert without_common_lines(empty, index).count() == 0
    assert without_common_lines(docs, changed_index(added=empty)).where("n_dropped > 0").count() == 0


def test_document_lines_on_a_table(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = dict(zip(texts, cleaned_by_hand(texts.values(), texts.values(), 10)))
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in document_lines(spark, sf0001).collect()}
    assert got == {doc: row[1:] for doc, row in want.items()}


def test_filter_finds_what_it_holds():
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 90_000).astype(np.uint64)
    # Some share fingerprint and buckets.
    hashes[:4] = hashes[4:8] ^ np.uint64(1 << 62)
    table = cuckoo.build(hashes[:60_000])
    assert cuckoo.holds(table, hashes[:60_000]).all()
    assert cuckoo.holds(table, hashes[60_000:]).mean() < 0.001
    before = np.count_nonzero(table)
    cuckoo.remove(table, hashes[:30_000])
    assert np.count_nonzero(table) == before - 30_000
    assert cuckoo.holds(table, hashes[30_000:60_000]).all()
    assert cuckoo.holds(table, hashes[:30_000]).mean() < 0.001
    assert cuckoo.add(table, hashes[60_000:]) and cuckoo.holds(table, hashes[30_000:]).all()
    assert not cuckoo.add(np.zeros((2, 4), np.uint16), hashes[:9])
    assert len(cuckoo.build(hashes[:0])) == 1
