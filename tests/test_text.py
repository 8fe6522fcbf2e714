"""Line and token rules, word-count laws, and the text sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import raw_space_tokens, whitespace_tokens
from tallyframe.operators import wordcount as wc
from tallyframe.plans import text_jobs
from tallyframe.session import fresh_dir
from tallyframe.sources.textio import read_key_value_text, write_key_value_text

# Six lines exercising leading, doubled and trailing spaces, an empty line, a
# blank line, a tab and a no-break space.
SIX_LINES = ["a b a", " a  b ", "", "   ", "A\tb,", "a\xa0b"]

EXPECTED = {
    "space": {"A\tb,": 1, "a": 3, "a\xa0b": 1, "b": 2},
    "whitespace": {"": 2, "A": 1, "a": 3, "a\xa0b": 1, "b": 2, "b,": 1},
    "space_raw": {"": 3, "A\tb,": 1, "a": 3, "a\xa0b": 1, "b": 2},
}


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame([(v,) for v in SIX_LINES], "value string")


@pytest.mark.parametrize("mode", ["space", "whitespace", "space_raw"])
def test_tokenizer_golden_counts(six, mode):
    got = {r["word"]: r["n"] for r in wc.word_count(six, mode).collect()}
    assert got == EXPECTED[mode]


def test_multi_line_values_split_like_files(spark):
    rows = [("x y\r\nz",), ("p\n",), ("q\rr\n\n",), (None,), ("",)]
    df = spark.createDataFrame(rows, "value string")
    lines = [r["line"] for r in wc.split_lines(df).orderBy("line").collect()]
    # NULL gives no line; '' and the doubled final LF each give one empty line.
    assert sorted(lines) == sorted(["x y", "z", "p", "q", "r", "", ""])
    counts = {r["word"]: r["n"] for r in wc.word_count(df, "whitespace").collect()}
    assert counts == {"x": 1, "y": 1, "z": 1, "p": 1, "q": 1, "r": 1, "": 2}


def test_whitespace_and_raw_tokens_of_one_line(spark):
    df = spark.createDataFrame([(" a\tb  c ",), ("\x0b\x0c",), ("",)], "line string")
    ws = [r["t"] for r in df.select(whitespace_tokens(F.col("line")).alias("t")).collect()]
    raw = [r["t"] for r in df.select(raw_space_tokens(F.col("line")).alias("t")).collect()]
    assert ws == [["", "a", "b", "c"], [], [""]]
    assert raw == [["", "a\tb", "", "c"], ["\x0b\x0c"], [""]]


def test_per_file_counts_merge_to_total(spark, sf001):
    per_file = text_jobs.word_count_per_file(spark, sf001)
    merged = {r["word"]: r["n"] for r in wc.merge_counts(per_file).collect()}
    total = {r["word"]: r["n"] for r in text_jobs.word_count_space(spark, sf001).collect()}
    assert merged == total


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet")).select("value")
    one = {r["word"]: r["n"] for r in wc.word_count(lines.coalesce(1), "whitespace").collect()}
    many = {r["word"]: r["n"] for r in wc.word_count(lines.repartition(13), "whitespace").collect()}
    assert one == many


def test_approx_distinct_within_five_percent(spark, sf001):
    est = text_jobs.approx_distinct_words(spark, sf001).first()["distinct_words"]
    exact = text_jobs.word_count_space(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_meet_bounds(spark, sf001):
    counts = {r["word"]: r["n"] for r in text_jobs.word_count_space(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in text_jobs.approx_frequent_words(spark, sf001).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in got
    for word, n_est in got.items():
        assert counts[word] >= 0.0009 * total
        assert abs(n_est - counts[word]) <= 0.0001 * total


def test_text_sink_round_trip_and_refusal(spark, six):
    counts = wc.word_count(six, "space_raw")
    out = fresh_dir(spark, "sink-test")
    write_key_value_text(counts, "word", "n", out)
    back = {r["word"]: r["n"] for r in read_key_value_text(spark, out).collect()}
    assert back == EXPECTED["space_raw"]
    with pytest.raises(Exception):
        write_key_value_text(counts, "word", "n", out)


def test_text_output_is_one_sorted_file(spark, sf0001):
    rows = text_jobs.word_count_text_output(spark, sf0001).orderBy("position").collect()
    words = [r["line"].rsplit("\t", 1)[0] for r in rows]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_top_words_ranks_are_unique(spark, sf0001):
    rows = text_jobs.top_words(spark, sf0001, k=20).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 21))
    keys = [(-r["n"], r["word"].encode()) for r in rows]
    assert keys == sorted(keys)


def test_word_count_plan_aggregates_before_the_shuffle(spark, sf001):
    df = wc.word_count(spark.read.parquet(os.path.join(sf001, "text_lines.parquet")), "space")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_empty_and_null_only_input(spark):
    df = spark.createDataFrame([(None,), ("",)], "value string")
    assert wc.word_count(df, "space").count() == 0
    assert {r["word"]: r["n"] for r in wc.word_count(df, "whitespace").collect()} == {"": 1}


def test_single_sorted_file(spark, six):
    import glob

    out = fresh_dir(spark, "single-file")
    write_key_value_text(wc.word_count(six, "whitespace").repartition(4), "word", "n", out,
                         single_file=True)
    files = glob.glob(out.removeprefix("file:") + "/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        keys = [line.rsplit("\t", 1)[0] for line in fh.read().split("\n") if line]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert keys[0] == ""


def test_long_inner_whitespace_splits_in_linear_time(spark):
    import time

    from tallyframe.functions import text

    df = spark.createDataFrame([("a" + " " * 40_000 + "b",)], "value string")
    df.select(text.whitespace_tokens(F.lit("a b"))).collect()
    start = time.perf_counter()
    row = df.select(text.whitespace_tokens(F.col("value")), F.size(text.raw_space_tokens(F.col("value"))),
                    text.whitespace_fields(F.col("value"))).first()
    assert time.perf_counter() - start < 2
    assert row[0] == ["a", "b"] and row[1] == 40_001 and row[2] == ["a", "b"]


def test_keys_with_unicode_line_separators_read_back(spark):
    words = ["a\u2028b", "c\u2029", "\u0085d"]
    out = fresh_dir(spark, "separators")
    write_key_value_text(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), "word", "n", out)
    assert {r["word"] for r in read_key_value_text(spark, out).collect()} == set(words)


@pytest.fixture(scope="module")
def word_table(spark):
    """A table folder with 40 words on each of 500 lines, all in one file."""
    folder = fresh_dir(spark, "word_table")
    words = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.concat(F.lit("w"), i + F.col("id") * 40))
    (spark.range(500).select(F.col("id").alias("line_id"), F.format_string("f%d", F.col("id") % 4).alias("file_name"),
                             F.col("id").alias("line_no"), F.concat_ws(" ", words).alias("value"))
     .coalesce(1).write.parquet(f"{folder}/text_lines.parquet"))
    return folder


def test_location_index_sorts_in_more_tasks_when_text_grows(spark, word_table, monkeypatch):
    parts = []
    monkeypatch.setattr(text_jobs, "TASK_BYTES", 4000)
    monkeypatch.setattr(text_jobs, "write_one_file", lambda snapshot, *_: parts.extend(
        r["count"] for r in snapshot.groupBy("_part").count().collect()))
    rows = text_jobs.word_location_index(spark, word_table).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 20_001))
    assert [r["word"] for r in rows] == sorted(f"w{i}" for i in range(20_000))
    assert sum(parts) == 20_000 and max(parts) < 2000


def test_distinctive_words_join_in_more_tasks_when_counts_grow(spark, word_table, monkeypatch):
    parts, ranked = [], wc.distinctive_words
    monkeypatch.setattr(text_jobs, "TASK_COUNTS", 500)

    def watched(counts, k):
        parts.extend(r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect())
        return ranked(counts, k)

    monkeypatch.setattr(wc, "distinctive_words", watched)
    assert text_jobs.file_distinctive_words(spark, word_table).count() == 40
    assert sum(parts) == 20_000 and max(parts) < 1000
