"""Reading parsing and band semantics, quantile accuracy and lateness counts."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from tallyframe.operators import readings as rd
from tallyframe.operators.series import stand_outs
from tallyframe.operators.spells import day_spells
from tallyframe.plans import reading_jobs

# Reading lines are made up for the tests.
# Lines covering the bounds, short lines, NaN, 32-bit rounding, shifted
# fields and infinity.
LINES = ["d1 35.5", "d2 30", "d3 10", "d4 9.9", "d5\t-4 extra", "d6", "d7 ", "",
         "d8 NaN", "d9 30.0000009", "d10 9.9999999", " 40 5", "d11 Infinity"]


def test_golden_band_counts(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "reading_id long, value string")
    got = {r["band"]: r["n"] for r in rd.band_counts(rd.parse_readings(df)).collect()}
    assert got == {"Cold": 2, "Hot": 3}


def test_bad_numbers_are_statuses_not_failures(spark):
    rows = [(1, "date temp"), (2, "d1 20"), (3, None), (4, "x 31,5"), (5, "x −12"),
            (6, "x +35"), (7, "x 1e1"), (8, "x -Infinity"), (9, "x 30.0\r")]
    df = spark.createDataFrame(rows, "reading_id long, value string")
    got = {r["reading_id"]: (r["status"], r["band"], r["temperature"])
           for r in rd.parse_readings(df).collect()}
    assert got[1][0] == "bad_number"
    assert got[2] == ("ok", None, 20.0)
    assert got[3][0] == "missing"
    assert got[4][0] == "bad_number" and got[5][0] == "bad_number"
    assert got[6] == ("ok", "Hot", 35.0)
    assert got[7] == ("ok", None, 10.0)
    assert got[8][:2] == ("ok", "Cold") and math.isinf(got[8][2])
    assert got[9] == ("ok", None, 30.0)


def test_station_counts_sum_to_distinct_band_counts(spark, sf001):
    per_station = reading_jobs.temperature_bands_by_station(spark, sf001)
    summed = {r["band"]: r["n"] for r in per_station.groupBy("band").agg(F.sum("n").alias("n")).collect()}
    parsed = reading_jobs.reading_parse(spark, sf001)
    distinct = {r["band"]: r["n"] for r in parsed.where(F.col("band").isNotNull())
                .groupBy("band").agg(F.count("*").alias("n")).collect()}
    assert summed == distinct


def test_quantiles_within_one_percent_rank(spark, sf001):
    got = reading_jobs.approx_temperature_quantiles(spark, sf001).collect()
    parsed = reading_jobs.reading_parse(spark, sf001)
    values = {}
    for r in parsed.where("status = 'ok'").collect():
        t = r["temperature"]
        if t is not None and math.isfinite(t) and r["label"] is not None:
            values.setdefault(r["station_id"], []).append(float(t))
    assert {r["station_id"] for r in got} == set(values)
    for r in got:
        vals = values[r["station_id"]]
        n = len(vals)
        at_most = sum(v <= r["temperature"] for v in vals)
        below = sum(v < r["temperature"] for v in vals)
        assert at_most >= (r["q"] - 0.01) * n
        assert below <= (r["q"] + 0.01) * n


def test_spells_match_a_plain_run_finder(spark):
    rng = random.Random(4)
    rows = [(key, datetime.date(2026, 2, 20) + datetime.timedelta(rng.randrange(40)))
            for key in ("a", "b", None) for _ in range(45)] + [("single", datetime.date(2026, 1, 1)), ("none", None)]
    df = spark.createDataFrame(rows, "key string, day date")
    got = sorted(map(tuple, day_spells(df, ["key"]).collect()), key=repr)
    want = []
    for key in {key for key, day in rows if day}:
        days = [day for other, day in rows if other == key]
        for day in sorted(set(days)):
            if want and want[-1][0] == key and (day - want[-1][2]).days == 1:
                want[-1] = (key, want[-1][1], day, want[-1][3] + 1, want[-1][4] + days.count(day))
            else:
                want.append((key, day, day, 1, days.count(day)))
    assert got == sorted(want, key=repr) and ("single", rows[-2][1], rows[-2][1], 1, 1) in got


def test_lateness_flags(spark):
    rows = [(1, 7, "2026-01-01 00:00:00", "2026-01-01 00:30:00"),
            (2, 7, "2026-01-01 00:00:00", "2026-01-01 02:00:00"),
            (3, 7, "2026-01-01 00:00:00", "2026-01-05 00:00:01"),
            (4, 7, "2026-01-02 00:00:00", "2026-01-01 23:59:58.5"),
            (5, 7, None, "2026-01-01 00:00:00")]
    df = (spark.createDataFrame(rows, "reading_id long, station_id long, o string, a string")
          .select("reading_id", "station_id", F.col("o").cast("timestamp_ntz").alias("observed_at"),
                  F.col("a").cast("timestamp_ntz").alias("arrived_at")))
    r = rd.arrival_lateness(df).first()
    assert (r["readings"], r["no_time"], r["late_1h"], r["late_72h"], r["early"]) == (5, 1, 2, 1, 1)
    assert r["max_lag_seconds"] == 4 * 86400 + 1


def test_stand_outs_do_not_depend_on_the_blocks(spark):
    rows = spark.range(400).selectExpr(
        "id", "cast(id > 120 as int) + cast(id > 123 as int) AS station",
        "CASE WHEN id % 37 = 0 THEN 90D ELSE double(id * 7919 % 11) END AS t")
    whole, cut = (sorted(stand_outs(rows, "station", ["id"], "t", block_rows=n).collect()) for n in (10_000, 12))
    assert whole == cut and {r.id for r in whole} >= {37, 74, 111, 148}
