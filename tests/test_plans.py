"""Physical plan checks: pruning, pushdown, pre-aggregation, no Python in hot paths."""

from __future__ import annotations

import os

from tallyframe.operators import readings as rd
from tallyframe.operators import wordcount as wc
from tallyframe.plans import reading_jobs, text_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_is_a_per_task_top_k(spark, sf001):
    plan = plan_of(text_jobs.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_reading_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_of(reading_jobs.temperature_bands_by_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(observed_at)]" in plan
    assert "ReadSchema: struct<reading_id:bigint,observed_at:timestamp_ntz,value:string>" in plan
    assert "SortAggregate" not in plan


def test_parsing_runs_once_per_line(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "reading_lines.parquet"))
    plan = plan_of(rd.band_counts(rd.parse_readings(raw)))
    # The split appears once, in the projection below the generator barrier.
    assert plan.count("split(regexp_replace(value") == 1
    assert "Generate inline" in plan


def test_no_python_in_text_and_reading_jobs(spark, sf001):
    for df in (text_jobs.word_count_whitespace_combined(spark, sf001),
               reading_jobs.station_temperature_summary(spark, sf001),
               wc.word_count(spark.read.parquet(os.path.join(sf001, "text_lines.parquet")),
                             "space_raw")):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PythonUDF" not in plan
