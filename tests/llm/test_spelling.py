"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyframe.llm import spelling


def edits(word, letters):
    """All texts one edit away from ``word``."""
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in halves if b} | {a + x + b for a, b in halves for x in letters}
            | {a + x + b[1:] for a, b in halves if b for x in letters}) - {word}


def forms_by_hand(counts):
    letters = set("".join(counts))
    rows = {}
    for word, n in counts.items():
        near = [other for other in edits(word, letters) if other in counts]
        form = min(near, key=lambda other: (-counts[other], other)) if near else None
        if form and counts[form] < 10 * n:
            form = None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    out = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, *rest))
    return out


def made_up_words(seed, n):
    """Invented words, many of them one or two edits from another."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeionrstlßÀé", k=rng.randint(7, 12))) for _ in range(n)]
    for _ in range(2 * n):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "e", "x", word[at] * 2]) + word[at + 1:])
    return {word: int(10 ** rng.uniform(0, 5)) for word in words if len(word) >= 7}


def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch):
    counts = made_up_words(3, 2500)
    counts |= {"chained": 1, "chainede": 10, "chainedee": 100, "chainedeee": 1000, "chainedeeee": 10_000, "é" * 300: 5}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    want = forms_by_hand(counts)
    for sample, box in ((50_000, 4000), (2000, 100)):
        monkeypatch.setattr(spelling, "SAMPLE", sample)
        monkeypatch.setattr(spelling, "BOX_WORDS", box)
        assert set(map(tuple, spelling.spelling_forms(rows).collect())) == want


def test_words_of_texts(spark):
    texts = ["Running, RUNNING running\nÀrunning àrunning", None, "", "runing runing2runing x1", "short " * 9,
             "Runnning" * 3000, "runnings-runnings"] * 2
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    runs = Counter(run.encode().lower().decode() for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in runs.items() if len(word) >= 7 and n >= 2}
    assert "running" in counts and "runing" not in counts
    assert set(map(tuple, spelling.text_spellings(docs).collect())) == forms_by_hand(counts)
    assert spelling.text_spellings(docs.limit(0)).count() == 0
