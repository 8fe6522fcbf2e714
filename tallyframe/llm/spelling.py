"""Spelling variants: rare words grouped with the frequent word that they differ from by one letter.

Inserting or deleting one letter changes a word's letter counts by one in all, and
replacing one by two.  So a k-d tree over vectors of letter counts finds all words one
edit away: a search goes down both sides of a cut only where the counts may still
change enough to get there.  Words of one length have a tree of their own, and a word
searches those of its own length and of the next.

The upper part of the trees is built from a bounded sample of the words.  It deals all
words over boxes, and each search over the few boxes that it may reach.  Within a box the
tree goes on to small leaves, whose words are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.byte_words import chunks, limit_batches
from tallyframe.session import checkpointed

SHORTEST = 7
AT_LEAST = 2
#: How many times as often as the word itself its form must occur.
TIMES = 10
#: Words from which the upper part of the trees is built.
SAMPLE = 50_000
#: About so many words lie in a box, as long as the sample can tell more boxes apart.
BOX_WORDS = 4000
LEAF_WORDS = 64
#: Up to this count a letter is compared with all others at once; the rest only bounds the distance.
LEVELS = 3
#: Words that a task deals over the boxes at once.
DEALT_WORDS = 10_000

#: a to z, and all other letters in six groups.
_COUNTED = 32


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    place = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6)
    return np.bincount(owner * _COUNTED + place, minlength=len(words) * _COUNTED).reshape(-1, _COUNTED).astype(np.int8)


def _cut(vectors: np.ndarray) -> tuple[int, int] | None:
    """The letter and the greatest count of the lower side that halve ``vectors`` best; None if nothing parts them."""
    shares = np.stack([(vectors <= most).mean(axis=0) for most in range(4)])
    shares[(shares == 0) | (shares == 1)] = 2
    most, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
    return (int(letter), int(most)) if shares[most, letter] < 1 else None


def _grow(vectors: np.ndarray, largest: float, leaves: Iterator[int]) -> tuple | int:
    """A tree with at most ``largest`` vectors to a leaf: ``(letter, most, lower, upper)`` or a leaf's number."""
    cut = _cut(vectors) if len(vectors) > largest else None
    if cut is None:
        return next(leaves)
    low = vectors[:, cut[0]] <= cut[1]
    return (*cut, _grow(vectors[low], largest, leaves), _grow(vectors[~low], largest, leaves))


def _descend(tree: tuple | int, rows: np.ndarray, vectors: np.ndarray, up: np.ndarray, down: np.ndarray):
    """``(leaf, rows)`` for all leaves with vectors that ``up`` letters more and ``down`` fewer lead to."""
    if not len(rows):
        return
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    letter, most, lower, upper = tree
    value = vectors[:, letter]
    for side, here, across, step in ((lower, value <= most, (value == most + 1) & (down > 0), -1),
                                     (upper, value > most, (value == most) & (up > 0), 1)):
        goes = here | across
        moved, crossed = vectors[goes], across[goes]
        moved[crossed, letter] += step
        yield from _descend(side, rows[goes], moved, up[goes] - (crossed & (step > 0)), down[goes] - (crossed & (step < 0)))


def _reach(length: np.ndarray | int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many letters more and fewer lead to words of ``length`` from words as long or one letter shorter."""
    return np.ones(len(own), np.int8), (own == length).astype(np.int8)


def _letters(words: list[str]) -> np.ndarray:
    """A row of letters for each word, with zeros after it."""
    length = np.array([len(word) for word in words])
    rows = np.zeros((len(words), length.max() + 1), np.uint8)
    rows[np.arange(rows.shape[1]) < length[:, None]] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return rows


def one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one more where ``b`` is ``longer``, makes each row of ``b`` from that of ``a``."""
    differ = a != b
    place = np.arange(a.shape[1])
    after = place >= differ.argmax(axis=1)[:, None]
    moved = (a[:, :-1] != b[:, 1:]) & after[:, :-1]
    return np.where(longer, ~moved.any(axis=1), differ.sum(axis=1) == 1)


def _dealt(words: pa.Table, trees: dict[int, tuple | int]) -> pa.RecordBatch:
    """Each word in its own box, and as a search in all boxes that it may reach."""
    texts = words["word"].to_pylist()
    vectors, own = letter_counts(texts), np.array([len(text) for text in texts])
    still, home = np.zeros(len(texts), np.int8), np.zeros(len(texts), np.int64)
    boxes, places, asks = [], [], []
    for shift in (None, 0, 1):
        length = own + (shift or 0)
        up, down = (still, still) if shift is None else _reach(length, own)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            for leaf, found in _descend(trees.get(int(value), 0), rows, vectors[rows], up[rows], down[rows]):
                if shift is None:
                    home[found] = leaf
                elif shift == 0:
                    # Of two words of the same length that in the lower box searches.
                    found = found[home[found] <= leaf]
                boxes.append(np.full(len(found), int(value) << 32 | leaf))
                places.append(found)
                asks.append(np.full(len(found), shift is not None))
    chosen = words.take(pa.array(np.concatenate(places))).combine_chunks()
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(boxes)), pa.array(np.concatenate(asks)),
                                       *[chosen[name].combine_chunks() for name in ("word", "n")]], ["box", "asks", "word", "n"])


def _placed(trees: dict[int, tuple | int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) >= DEALT_WORDS:
                yield _dealt(pa.Table.from_batches(held), trees)
                held = []
        if any(part.num_rows for part in held):
            yield _dealt(pa.Table.from_batches(held), trees)
    return run


def _near(box: pa.Table) -> pa.Table:
    """For words of a box and its searches how many of the others are one edit away, and the most frequent of them."""
    words, n, asks = box["word"].to_pylist(), box["n"].to_numpy(), box["asks"].to_numpy()
    held, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
    near: dict[int, list[int]] = {}
    if len(held):
        vectors, letters = letter_counts(words), _letters(words)
        own, here = np.array([len(word) for word in words]), {words[i] for i in held}
        length = own[held[0]]
        reached = np.concatenate([vectors >= level for level in range(1, LEVELS + 1)], axis=1).astype(np.float32)
        above = np.maximum(vectors - LEVELS, 0).sum(axis=1, dtype=np.int64)
        tree = _grow(vectors[held], LEAF_WORDS, count())
        still = np.zeros(len(held), np.int8)
        leaves = dict(_descend(tree, held, vectors[held], still, still))
        for leaf, rows in _descend(tree, asking, vectors[asking], *_reach(length, own[asking])):
            there = leaves[leaf]
            for part in np.array_split(rows, len(rows) // 4000 + 1):
                # The dot product counts common letters, each up to the highest level.
                common = reached[part] @ reached[there].T
                if above[part].any() and above[there].any():
                    common += np.minimum(above[part][:, None], above[there])
                i, j = np.nonzero(common >= length - 1)
                i, j = part[i], there[j]
                longer = own[i] < length
                for x, y in np.stack([i, j], axis=1)[one_edit(letters[i], letters[j], longer)].tolist():
                    near.setdefault(x, []).append(y)
                    # Two words of this box find each other.
                    if words[x] not in here:
                        near.setdefault(y, []).append(x)
    best = [min((-n[j], words[j]) for j in found) for found in near.values()]
    return pa.table({"word": pa.array([words[i] for i in near], pa.string()),
                     "n_near": pa.array([len(found) for found in near.values()], pa.int64()),
                     "near_n": pa.array([-least for least, _ in best], pa.int64()),
                     "near": pa.array([word for _, word in best], pa.string())})


def _counted(shortest: int):
    pattern = re.compile("[A-Za-zÀ-ÿ]{%d,}" % shortest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for chunk in chunks(batch.column(0)):
                for text in chunk.to_pylist():
                    found.update(pattern.findall(text or ""))
            lowered: Counter[str] = Counter()
            for word, n in found.items():
                lowered[word.encode().lower().decode()] += n
            yield pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())],
                                             ["word", "n"])
    return run


def word_counts(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``(word, n)`` for runs of Latin letters of at least ``shortest`` letters, with A-Z in lower case; null has none."""
    limit_batches(docs.sparkSession)
    return docs.select(text).mapInArrow(_counted(shortest), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links ``(word, form)`` lead in the end."""
    ends = forms.select("word", F.col("form").alias("root")).transform(checkpointed)
    while True:
        further = ends.toDF("root", "end")
        moved = ends.join(further, "root", "left").transform(checkpointed)
        if moved.where("end is not null").isEmpty():
            return ends
        ends = moved.select("word", F.coalesce("end", "root").alias("root"))


def spelling_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct ``words (word, n)``.

    ``n_near`` is the number of words one edit away.  ``form`` is the most frequent of these, the
    smallest by bytes among equals, if it occurs at least ``times`` as often as the word, and null
    otherwise; ``form_n`` is how often.  ``root`` is the last word that the forms lead to, or the
    word itself.
    """
    words = words.select("word", F.col("n").cast("bigint")).transform(checkpointed)
    total = words.count()
    sample = [row.word for row in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect()]
    largest = max(BOX_WORDS * len(sample) / max(total, 1), 16)
    trees = {length: _grow(letter_counts([word for word in sample if len(word) == length]), largest, count())
             for length in {len(word) for word in sample}}
    near = (words.mapInArrow(_placed(trees), "box bigint, asks boolean, word string, n bigint").groupBy("box")
            .applyInArrow(_near, "word string, n_near bigint, near_n bigint, near string").transform(checkpointed).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    frequent = -F.col("best.less") >= times * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", F.when(frequent, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                     F.when(frequent, -F.col("best.less")).alias("form_n")).transform(checkpointed))
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_spellings(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, at_least: int = AT_LEAST) -> DataFrame:
    """The forms of all words of ``docs`` with at least ``shortest`` letters that occur at least ``at_least`` times."""
    return spelling_forms(word_counts(docs, text, shortest).where(F.col("n") >= at_least))
