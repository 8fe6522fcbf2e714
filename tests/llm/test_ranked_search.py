"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re

import pytest

from tallyframe.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [term.encode().lower().decode() for term in TERM.findall(text or "")]


def ranked_by_hand(docs, queries, best):
    """``(item, rank, doc, score)`` from the scores of all documents."""
    held = [(doc, terms(text)) for doc, text in docs if doc is not None]
    n_docs, n_words = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item in {item for item, _ in queries}:
        scores = [0] * len(held)
        for term in {term for other, text in queries if other == item for term in terms(text)}:
            df = sum(term in t for _, t in held)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, (_, t) in enumerate(held):
                if tf := t.count(term):
                    scores[i] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(t) * n_docs // n_words)))
        order = sorted((-score, held[i][0]) for i, score in enumerate(scores) if score > 0)[:best]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(order, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("entries,block,most", [(1_000_000, 500, 16 << 20), (900, 3, 0)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, entries, block, most):
    monkeypatch.setattr(ranked_search, "GROUP_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BROADCAST_BYTES", most)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    rng = random.Random(8)
    words = ["the", "Of", "und", "été", "Été", "x1"] + [f"w{i}" for i in range(60)]
    # Invented texts, some of them alike.
    texts = [" ".join(rng.choices(words, [60 // (i + 1) + 1 for i in range(66)], k=rng.choice([3, 40, 90]))) for _ in range(250)]
    texts += texts[:30] + [None, "", "?!", "w1 " * 50_000]
    docs = [(1000 - i, text) for i, text in enumerate(texts)] + [(None, "w1"), (7, "w3 w3"), (7, "w3 w3")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(10)] + [
        (10, None), (11, "unknown"), (12, "w3"), (12, "W1_w2"), (None, "the w5")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame([(*row, 0) for row in queries], "item_id int, text string, doc_id int"), 5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == ranked_by_hand(docs, queries, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs, items).collect()] == [("q", 1, 1)]
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_benchmark_matches_on_a_table(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    got = sorted(map(tuple, ranked_search.benchmark_matches(spark, sf0001).collect()), key=repr)
    assert got == ranked_by_hand([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items], 10)
