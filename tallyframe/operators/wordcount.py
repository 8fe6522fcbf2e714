"""Word counts under the three tokenizer rules, and what is built on them.

All counts are ``groupBy(...).agg(count)``: Spark aggregates each input
partition before the shuffle (the combiner) and merges the partial counts
after it, so one row per distinct word per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    line_array,
    raw_space_tokens,
    space_tokens_of_value,
    whitespace_tokens,
)

MODES = ("space", "whitespace", "space_raw")


def split_lines(df: DataFrame, value: str = "value", keep: list | None = None,
                sub_no: str = "sub_no", line: str = "line") -> DataFrame:
    """One row per file line of each text value, numbered from 1 by ``sub_no``.

    ``keep`` lists columns copied to every line.  NULL values give no rows;
    an empty value gives one empty line.
    """
    keep = list(keep or [])
    exploded = df.select(*keep, F.posexplode(line_array(F.col(value))).alias("_pos", line))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(sub_no), line)


def tokens(df: DataFrame, mode: str = "space", value: str = "value",
           keep: list | None = None, token: str = "word") -> DataFrame:
    """One row per token of each text value under tokenizer ``mode``."""
    keep = list(keep or [])
    if mode == "space":
        out = df.select(*keep, F.explode(space_tokens_of_value(F.col(value))).alias(token))
        return out.where(F.col(token) != "")
    if mode not in MODES:
        raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
    lines = df.select(*keep, F.explode(line_array(F.col(value))).alias("_line"))
    splitter = whitespace_tokens if mode == "whitespace" else raw_space_tokens
    return lines.select(*keep, F.explode(splitter(F.col("_line"))).alias(token))


def count_by(df: DataFrame, keys: list, name: str = "n") -> DataFrame:
    """Rows per distinct key combination as a BIGINT column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, mode: str = "space", value: str = "value",
               by: list | None = None) -> DataFrame:
    """``(by..., word, n)``: occurrences of each token of ``df[value]``."""
    by = list(by or [])
    return count_by(tokens(df, mode, value, keep=by), by + ["word"])


def merge_counts(partials: DataFrame, key: str = "word", n: str = "n") -> DataFrame:
    """Sum partial counts per key, e.g. per-file counts into one total."""
    return partials.groupBy(key).agg(F.sum(n).cast("bigint").alias(n))


def word_file_frequency(df: DataFrame, file_col: str = "file_name",
                        value: str = "value", mode: str = "space") -> DataFrame:
    """``(word, files, n)``: files containing each word and its occurrences.

    Counting per (file, word) first makes the distinct-file count a plain
    count of the second aggregation, with no separate distinct pass.
    """
    per_file = word_count(df, mode, value, by=[file_col])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words.

    Ties in ``n`` are broken by the word's UTF-8 bytes (Spark's string
    order).  Spark plans ``orderBy(...).limit(k)`` as a per-task top-k whose
    survivors are merged, so no task sees more than ``k`` rows per input
    partition; the final numbering runs over those ``k`` rows only.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "word", "n")


def distinctive_words(counts: DataFrame, k: int = 10, file_col: str = "file_name") -> DataFrame:
    """``(file, rank, word, n, score)``: the ``k`` words that set each file apart from the others.

    ``counts`` has one row ``(file, word, n)`` per word of a file.  The score
    is ``n`` times the natural logarithm of the number of files with words
    over the number of files with this word, rounded to 6 decimals; words of
    every file are left out.  Equal scores are ordered by the word's bytes.
    Spark keeps the best ``k`` of each file in every task before it brings
    a file's rows together, so a large file is never sorted whole.
    """
    files = counts.select(F.count_distinct(file_col)).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    score = F.round(F.col("n") * F.log(files / F.col("_files")), 6)
    scored = (counts.join(spread, "word").where(F.col("_files") < files)
              .select(file_col, "word", "n", score.alias("score")))
    best = Window.partitionBy(file_col).orderBy(F.col("score").desc(), F.col("word"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        file_col, "rank", "word", "n", "score")


def distinct_word_estimate(words: DataFrame, word: str = "word",
                           relative_sd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog++ estimate of distinct words.

    Each task builds a fixed-size sketch and only the sketches are merged, so
    the cost does not grow with the number of distinct words.
    """
    return words.agg(F.approx_count_distinct(word, rsd=relative_sd).cast("bigint")
                     .alias("distinct_words"))


def frequent_words(words: DataFrame, min_share: float = 0.001, word: str = "word") -> DataFrame:
    """``(word, n_est)``: words making up at least ``min_share`` of all tokens.

    One pass keeps a bounded frequent-items summary per task (Spark's
    ``freqItems``, at most ``1 / support`` counters each, merged without a
    shuffle of distinct words); with support a little below ``min_share``
    it holds every word that can qualify.  A second pass counts just those
    candidates and the token total, so reported counts are exact and the
    only shuffle carries at most one row per candidate per task.
    """
    support = min_share * 0.9
    found = words.stat.freqItems([word], support)
    candidates = found.select(F.explode(f"{word}_freqItems").alias(word)).distinct()
    # At most 1/support words, so the candidate list is safe to broadcast.
    flagged = words.select(word).join(
        F.broadcast(candidates.withColumn("_candidate", F.lit(True))), word, "left")
    counted = flagged.groupBy(F.when(F.col("_candidate"), F.col(word)).alias(word)).agg(
        F.count(F.lit(1)).alias("_n"))
    total = counted.select(F.sum("_n")).scalar()
    return (counted.where(F.col(word).isNotNull() & (F.col("_n") >= F.lit(min_share) * total))
            .select(word, F.col("_n").cast("bigint").alias("n_est")))
