"""Streaming jobs: results across a stop and restart equal the batch results."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from tallyframe.operators import readings as rd
from tallyframe.operators import wordcount as wc
from tallyframe.session import fresh_dir
from tallyframe.streaming import reading_streams, text_streams
from tallyframe.streaming.common import (
    arriving_table,
    read_batches,
    run_until_idle,
    write_batch,
)

TEXT_SCHEMA = "line_id long, file_name string, line_no long, value string, loaded_at timestamp_ntz"
READING_SCHEMA = ("reading_id long, station_id long, observed_at timestamp_ntz, "
                  "arrived_at timestamp_ntz, value string")


def _land(spark, df, landing, name):
    staging = fresh_dir(spark, "staging").removeprefix("file:")
    df.coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    part = sorted(glob.glob(staging + "/part-*.parquet"))[0]
    shutil.copyfile(part, f"{landing}/{name}.parquet")


def _text_rows(start, n):
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(start, start + n):
        value = [f"w{i % 5} common  x", " lead", "", None, "a\r\nb c\n"][i % 5]
        rows.append((i, f"f{i % 3}", i, value, t0 + dt.timedelta(minutes=i)))
    return rows


def test_word_count_stream_survives_restart(spark):
    landing = fresh_dir(spark, "landing").removeprefix("file:")
    out, ckpt = fresh_dir(spark, "counts"), fresh_dir(spark, "ckpt")
    first = _text_rows(0, 40)
    # The second file re-delivers two rows of the first, as a source may.
    second = _text_rows(40, 40) + first[:2]
    _land(spark, spark.createDataFrame(first, TEXT_SCHEMA), landing, "a")
    run_until_idle(text_streams.start_word_count(
        arriving_table(spark, landing, spark.createDataFrame([], TEXT_SCHEMA).schema), out, ckpt))
    _land(spark, spark.createDataFrame(second, TEXT_SCHEMA), landing, "b")
    run_until_idle(text_streams.start_word_count(
        arriving_table(spark, landing, spark.createDataFrame([], TEXT_SCHEMA).schema), out, ckpt))
    got = {r["word"]: r["n"] for r in text_streams.word_counts(spark, out).collect()}
    batch = spark.createDataFrame(first + second, TEXT_SCHEMA)
    want = {r["word"]: r["n"] for r in wc.word_count(batch, "space").collect()}
    assert got == want
    # Folding the batches into a snapshot keeps the totals, and later
    # batches add on top of it.
    assert text_streams.compact_word_counts(spark, out) is not None
    assert {r["word"]: r["n"] for r in text_streams.word_counts(spark, out).collect()} == want
    third = _text_rows(80, 10)
    _land(spark, spark.createDataFrame(third, TEXT_SCHEMA), landing, "c")
    run_until_idle(text_streams.start_word_count(
        arriving_table(spark, landing, spark.createDataFrame([], TEXT_SCHEMA).schema), out, ckpt))
    everything = spark.createDataFrame(first + second + third, TEXT_SCHEMA)
    assert {r["word"]: r["n"] for r in text_streams.word_counts(spark, out).collect()} == {
        r["word"]: r["n"] for r in wc.word_count(everything, "space").collect()}


def test_line_ingest_stores_each_line_once(spark):
    landing = fresh_dir(spark, "landing").removeprefix("file:")
    out, ckpt = fresh_dir(spark, "lines"), fresh_dir(spark, "ckpt")
    first, second = _text_rows(0, 30), _text_rows(30, 30)
    schema = spark.createDataFrame([], TEXT_SCHEMA).schema
    _land(spark, spark.createDataFrame(first + first[-3:], TEXT_SCHEMA), landing, "a")
    run_until_idle(text_streams.start_line_ingest(arriving_table(spark, landing, schema), out, ckpt))
    _land(spark, spark.createDataFrame(second + second[:2], TEXT_SCHEMA), landing, "b")
    run_until_idle(text_streams.start_line_ingest(arriving_table(spark, landing, schema), out, ckpt))
    got = sorted(tuple(r) for r in text_streams.landed_lines(spark, out)
                 .select("line_id", "value").collect())
    assert got == sorted((r[0], r[3]) for r in first + second)


def test_band_stream_equals_batch_count(spark):
    t0 = dt.datetime(2026, 3, 1)
    values = ["d 35", "d 5", "d 30", "date temp", "d NaN", None, " 40 5", "d -1"]
    rows = [(i, 1, t0, t0 + dt.timedelta(minutes=i), values[i % len(values)]) for i in range(48)]
    landing = fresh_dir(spark, "landing").removeprefix("file:")
    out, quarantine, ckpt = fresh_dir(spark, "b"), fresh_dir(spark, "q"), fresh_dir(spark, "c")
    schema = spark.createDataFrame([], READING_SCHEMA).schema
    for name, part in (("a", rows[:20]), ("b", rows[20:])):
        _land(spark, spark.createDataFrame(part, READING_SCHEMA), landing, name)
        run_until_idle(reading_streams.start_band_count(arriving_table(spark, landing, schema),
                                                        out, quarantine, ckpt))
    got = {r["band"]: r["n"] for r in reading_streams.band_totals(spark, out).collect()}
    batch = rd.band_counts(rd.parse_readings(spark.createDataFrame(rows, READING_SCHEMA)))
    assert got == {r["band"]: r["n"] for r in batch.collect()}
    assert spark.read.parquet(quarantine).count() == 6


def test_late_lines_land_and_later_redeliveries_do_not(spark):
    landing = fresh_dir(spark, "landing").removeprefix("file:")
    out, ckpt = fresh_dir(spark, "lines"), fresh_dir(spark, "ckpt")
    schema = spark.createDataFrame([], TEXT_SCHEMA).schema
    first = _text_rows(300, 5)
    late = _text_rows(0, 1)
    assert first[-1][4] - late[0][4] > dt.timedelta(hours=3)
    for name, rows in (("a", first), ("b", late + first[:2]), ("c", late)):
        _land(spark, spark.createDataFrame(rows, TEXT_SCHEMA), landing, name)
        run_until_idle(text_streams.start_line_ingest(arriving_table(spark, landing, schema), out, ckpt))
    got = sorted(r[0] for r in text_streams.landed_lines(spark, out).select("line_id").collect())
    assert got == [0, 300, 301, 302, 303, 304]


def test_a_stop_during_a_batch_write_loses_and_repeats_nothing(spark):
    out = fresh_dir(spark, "batches")
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "word string, n long")
    # Stopped while writing: rows are there, Spark's mark of a finished write is not.
    rows.write.parquet(f"{out}/batch_id=0/attempt=attempt-0")
    os.rename(f"{out}/batch_id=0/attempt=attempt-0/_SUCCESS".removeprefix("file:"),
              f"{out}/batch_id=0/attempt=attempt-0/_unfinished".removeprefix("file:"))
    assert read_batches(spark, out, "word string, n long").count() == 0
    write_batch(rows, out, 0)
    # Stopped after writing: the replay finds the finished attempt.
    write_batch(rows, out, 0)
    assert sorted(tuple(r) for r in read_batches(spark, out, "").select("word", "n").collect()) == [("x", 1), ("y", 2)]
