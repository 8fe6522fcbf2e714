"""Cumulative-link ordinal regression on hashed text features.

The model puts every text on one scale, ``w . x``, shared by all grades, and
cuts the scale at ordered thresholds: ``P(grade > j) = sigmoid(w . x - t_j)``.
It yields the expected grade and the probability of each tail.  Features are
the words, their first letters (which catch inflected forms), the punctuation
between words, and coarse ratios such as the share of capitals.  They are
hashed into a fixed number of weights, so the model's size doesn't depend on
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.byte_words import (
    IS_UPPER,
    IS_WORD,
    LOWER,
    SpanHasher,
    chunks,
    limit_batches,
    mix,
    utf8,
    words,
)

FEATURE_BITS = 18
SAMPLE_ROWS = 12_000
PREFIX_BYTES = (4, 5)
RATIO_STEPS = 12


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` of the hashed features and the ascending ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > j)`` for every threshold j, one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text: flat numbers and each text's bounds in them.

    An empty or null text has only its ratio features.
    """
    data, bounds = utf8(texts)
    n = len(bounds) - 1
    found = words(data, bounds)
    span = SpanHasher(LOWER[data])
    count = np.diff(found.first)
    owner = np.repeat(np.arange(n), count)
    parts = [(owner, span(found.start, found.end))]
    for k, length in enumerate(PREFIX_BYTES, 1):
        long = np.flatnonzero(found.end - found.start > length)
        parts.append((owner[long], span(found.start[long], found.start[long] + length) + np.uint64(k)))
    if len(owner) > 1:
        same = np.flatnonzero(owner[1:] == owner[:-1])
        parts.append((owner[same], span(found.end[same], found.start[same + 1]) + np.uint64(9)))

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    inside = IS_WORD[data]
    length = np.maximum(np.diff(bounds), 1)
    ratios = [
        per_text(IS_UPPER[data]) / length,
        per_text(~inside & (data != 32)) / length,
        count / length * 4,
        np.bincount(parts[0][0][1:][(parts[0][1][1:] == parts[0][1][:-1]) & (owner[1:] == owner[:-1])],
                    minlength=n) / np.maximum(count, 1) if len(owner) > 1 else np.zeros(n),
    ]
    for k, ratio in enumerate(ratios):
        step = np.minimum(ratio * RATIO_STEPS * 2, RATIO_STEPS).astype(np.uint64)
        parts.append((np.arange(n), mix(step + np.uint64(100 * (k + 1)))))
    owner = np.concatenate([p[0] for p in parts]).astype(np.int64)
    number = (np.concatenate([p[1] for p in parts]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    distinct = np.sort((owner << FEATURE_BITS) | number)
    distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])]
    return distinct & ((1 << FEATURE_BITS) - 1), np.searchsorted(distinct >> FEATURE_BITS, np.arange(n + 1))


def fit(numbers: np.ndarray, bounds: np.ndarray, grades: np.ndarray, *, passes: int = 12,
        batch: int = 64, rate: float = 0.3, l1: float = 1.0, dropout: float = 0.5,
        seed: int = 7) -> OrdinalModel:
    """Weights and thresholds by online learning with an L1 penalty (follow the regularized leader).

    ``grades`` are 0, 1, ... up to the highest.  The penalty keeps the weights of words that
    don't matter at exactly zero, so long texts aren't swamped by them.  Each step leaves out a
    random ``dropout`` share of the features, so a text with a single telling word still counts.
    """
    top = max(int(grades.max()), 1)
    share = np.array([(np.sum(grades > j) + 1) / (len(grades) + 2) for j in range(top)])
    thresholds = -np.log(share / (1 - share))
    thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(top))
    size = 1 << FEATURE_BITS
    pull, power, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    moved = np.full(top, 1e-6)
    order = np.random.default_rng(seed)
    for _ in range(passes):
        rows = order.permutation(len(grades))
        for at in range(0, len(rows), batch):
            some = rows[at:at + batch]
            length = bounds[some + 1] - bounds[some]
            row = np.repeat(np.arange(len(some)), length)
            flat = numbers[np.arange(length.sum()) + np.repeat(bounds[some] - np.cumsum(length) + length, length)]
            kept = order.random(len(flat)) >= dropout
            row, flat = row[kept], flat[kept]
            score = np.bincount(row, weights[flat], minlength=len(some))
            grade = grades[some]
            above = np.where(grade > 0, _sigmoid(score - thresholds[np.maximum(grade - 1, 0)]), 1.0)
            below = np.where(grade < top, _sigmoid(score - thresholds[np.minimum(grade, top - 1)]), 0.0)
            slope = above + below - 1
            used, where = np.unique(flat, return_inverse=True)
            gradient = np.bincount(where, slope[row], minlength=len(used))
            grown = power[used] + gradient ** 2
            pull[used] += gradient - (np.sqrt(grown) - np.sqrt(power[used])) / rate * weights[used]
            power[used] = grown
            weights[used] = np.where(np.abs(pull[used]) <= l1, 0.0,
                                     (np.sign(pull[used]) * l1 - pull[used]) * rate / (1 + np.sqrt(grown)))
            gap = np.maximum(above - below, 1e-9)
            lower, upper = above * (1 - above) / gap, below * (1 - below) / gap
            turn = np.array([np.sum(lower[grade == j + 1]) - np.sum(upper[grade == j]) for j in range(top)])
            moved += turn ** 2
            thresholds = np.maximum.accumulate(thresholds - rate * turn / np.sqrt(moved))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def scores(model: OrdinalModel, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's place on the shared scale."""
    sums = np.concatenate([[0.0], np.cumsum(model.weights[numbers], dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def training_rows(docs: DataFrame, labels: DataFrame, grade: str, rows: int = SAMPLE_ROWS,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(grade, numbers)`` of at most ``rows`` labelled texts, the same ones on every run.

    The sample takes the keys that hash lowest.  Null and negative grades are left out; of a key
    with several grades the highest counts.
    """
    graded = (labels.where(F.col(grade) >= 0).groupBy(F.col(key).alias("_key"))
              .agg(F.max(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64("_key"), "_key").limit(rows))

    @F.arrow_udf("array<int>")
    def feature_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32()))
                     for numbers, bounds in map(features, chunks(batch))]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    return (texts.join(F.broadcast(graded), F.col("_doc") == F.col("_key"))
            .select("grade", feature_numbers("_text").alias("numbers")))


def fit_labelled(docs: DataFrame, labels: DataFrame, grade: str, rows: int = SAMPLE_ROWS,
                 key: str = "doc_id", text: str = "text") -> OrdinalModel | None:
    """A model of ``grade`` fitted on a bounded sample; None where no text has a grade."""
    limit_batches(docs.sparkSession)
    sample = training_rows(docs, labels, grade, rows, key, text).toArrow().combine_chunks()
    if not sample.num_rows:
        return None
    order = np.lexsort([pa.compute.list_value_length(sample["numbers"]).to_numpy(),
                        sample["grade"].to_numpy()])
    sample = sample.take(pa.array(order))
    numbers = sample["numbers"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(numbers).to_numpy())])
    return fit(numbers.flatten().to_numpy().astype(np.int64), bounds, sample["grade"].to_numpy())


def grading(model: OrdinalModel | None, text: Column) -> Column:
    """A struct of ``expected`` grade and ``tails``: the probabilities of more than grade 0, 1, ...

    An empty or null text is graded like any other, by its ratio features.  Without a model both
    fields are null.
    """
    if model is None:
        return F.lit(None).cast("struct<expected: double, tails: array<double>>")

    @F.arrow_udf("struct<expected: double, tails: array<double>>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            place = [scores(model, *features(chunk)) for chunk in chunks(batch)]
            tails = model.tails(np.concatenate(place) if place else np.zeros(0))
            bounds = np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.array(tails.sum(axis=1)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(tails.ravel()))],
                ["expected", "tails"])

    return grade.asNondeterministic()(text)
