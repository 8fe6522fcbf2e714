"""Temperature jobs over the ``reading_lines`` table.

``reading_lines`` has about 1.5% of rows delivered twice (identical rows with
the same ``reading_id``) and one station holding about a tenth of all rows.
The line-count job counts every delivered line, as the weather job over
text files does; the per-station and per-day jobs count each reading once.
Deduplication filters first and then keeps distinct rows (copies are
identical), so only candidate rows are shuffled, spread by reading id rather
than by the hot station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import readings as rd
from tallyframe.operators.series import fill_days, stand_outs
from tallyframe.operators.spells import day_spells
from tallyframe.session import checkpointed, fresh_dir
from tallyframe.sources.tables import read_table
from tallyframe.sources.textio import write_key_value_text


def _readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines", spread_by="reading_id").select(*cols)


def _once(df: DataFrame) -> DataFrame:
    # Copies of a reading are identical rows, so distinct rows are distinct
    # readings.  Grouping on every selected column keeps the aggregation a
    # hash aggregate, and a partitioning on reading_id already satisfies it.
    return df.distinct()


def temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and Cold line counts, written as ``band<TAB>n`` text.

    Lines whose temperature field is not a number are written to a
    quarantine folder beside the result instead of failing the job.
    """
    # Cached for its two uses: the quarantine and the counts.
    parsed = rd.parse_readings(_readings(spark, data_dir, "reading_id", "value")).persist()
    out = fresh_dir(spark, "temperature_bands")
    try:
        (parsed.where(F.col("status") == rd.BAD_NUMBER)
         .select("reading_id", "value", "status")
         .write.mode("errorifexists").parquet(out + "/quarantine"))
        counts = rd.band_counts(parsed).transform(checkpointed)
    finally:
        parsed.unpersist()
    write_key_value_text(counts, "band", "n", out + "/bands")
    return counts


def reading_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading with its label, temperature, band and status."""
    rows = _once(_readings(spark, data_dir, "reading_id", "station_id", "observed_at", "value"))
    parsed = rd.parse_readings(rows)
    return parsed.select("reading_id", "station_id", "observed_at", "label", "temperature",
                         "band", "status")


def temperature_bands_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and Cold counts of distinct readings per station."""
    parsed = rd.parse_readings(_readings(spark, data_dir, "reading_id", "station_id", "value"))
    banded = _once(parsed.where(F.col("band").isNotNull())
                   .select("reading_id", "station_id", "band"))
    return rd.band_counts(banded, by=["station_id"])


def temperature_bands_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and Cold counts of distinct readings per UTC observation day."""
    rows = _readings(spark, data_dir, "reading_id", "observed_at", "value").where(
        F.col("observed_at").isNotNull())
    parsed = rd.parse_readings(rows)
    banded = parsed.where(F.col("band").isNotNull()).select(
        "reading_id", rd.utc_day(parsed, "observed_at").alias("day"), "band")
    return rd.band_counts(_once(banded), by=["day"])


def _banded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid reading with a time: ``reading_id, station_id, day, band`` (NULL between the bands)."""
    rows = _readings(spark, data_dir, "reading_id", "station_id", "observed_at", "value").where(
        F.col("observed_at").isNotNull())
    parsed = rd.parse_readings(rows)
    return _once(parsed.where(F.col("status") == rd.OK).select(
        "reading_id", "station_id", rd.utc_day(parsed, "observed_at").alias("day"), "band"))


def station_band_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station its hot and cold spells: unbroken runs of days with such readings."""
    banded = _banded_days(spark, data_dir).where(F.col("band").isNotNull())
    return day_spells(banded, ["station_id", "band"], count="readings")


def station_weekly_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and ISO week the share of valid readings that are Hot and that are Cold."""
    readings = _banded_days(spark, data_dir)
    # A week belongs to the year of its Thursday.
    thursday = F.date_add(F.date_trunc("week", "day").cast("date"), 3)

    def share(band: str):
        return F.avg(F.when(F.col("band") == band, 1.0).otherwise(0.0))

    return readings.groupBy("station_id", F.year(thursday).alias("iso_year"),
                            F.weekofyear("day").alias("iso_week")).agg(
        F.count(F.lit(1)).alias("readings"), share(rd.HOT).alias("hot_share"), share(rd.COLD).alias("cold_share"))


def _valid_finite(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    parsed = rd.parse_readings(_readings(spark, data_dir, "reading_id", "station_id", "value"),
                               allow_specials=False)
    t = F.col("temperature")
    finite = ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    valid = parsed.where((F.col("status") == rd.OK) & finite)
    return _once(valid.select("reading_id", "station_id", "temperature"))


def _timed_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reading_id, station_id, observed_at, temperature`` of each distinct reading with a time and a finite number."""
    rows = _readings(spark, data_dir, "reading_id", "station_id", "observed_at", "value").where(
        F.col("observed_at").isNotNull())
    parsed = rd.parse_readings(rows, allow_specials=False)
    t = F.col("temperature").cast("double")
    return _once(parsed.where((F.col("status") == rd.OK) & (F.abs(t) < float("inf")))
                 .select("reading_id", "station_id", "observed_at", t.alias("temperature")))


def station_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station the mean temperature of every day from its first to its last, without gaps, for charts and forecasts."""
    readings = _timed_temperatures(spark, data_dir)
    daily = readings.groupBy("station_id", rd.utc_day(readings, "observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("t_mean"))
    return fill_days(daily, "station_id", "day", "readings", "t_mean").withColumn("t_mean", F.round("t_mean", 6))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that stand out from the same station's readings just before and after, such as sensor faults."""
    return stand_outs(_timed_temperatures(spark, data_dir), "station_id", ["observed_at", "reading_id"], "temperature")


def station_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: count, min, max and mean of valid finite temperatures."""
    return rd.temperature_summary(_valid_finite(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: approximate 5th, 50th and 95th percentile temperatures."""
    return rd.approx_quantiles(_valid_finite(spark, data_dir))


def reading_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how many distinct readings arrived late, very late or early."""
    rows = _once(_readings(spark, data_dir, "reading_id", "station_id", "observed_at",
                           "arrived_at"))
    return rd.arrival_lateness(rows)


def band_counts_in_files(spark: SparkSession, input_path: str, output_path: str,
                         cold: float = 10.0, hot: float = 30.0,
                         quarantine_path: str | None = None) -> DataFrame:
    """Temperature band counts from text files to a new folder of ``band<TAB>n`` lines.

    Every line counts.  A line whose temperature field is not a number fails
    the job, as a strict reader would, unless ``quarantine_path`` is given;
    then such lines are written there and left out.
    """
    from tallyframe.sources.tables import read_text_lines

    parsed = rd.parse_readings(read_text_lines(spark, input_path), cold=cold, hot=hot)
    bad = parsed.where(F.col("status") == rd.BAD_NUMBER).select("value")
    if quarantine_path is None:
        first_bad = bad.limit(1).collect()
        if first_bad:
            raise ValueError(f"temperature field is not a number: {first_bad[0]['value']!r}")
    else:
        bad.write.mode("errorifexists").text(quarantine_path)
    counts = rd.band_counts(parsed).transform(checkpointed)
    write_key_value_text(counts, "band", "n", output_path)
    return counts


def reading_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and parse status, how many distinct readings arrived.

    A feed-quality report: how many readings per station parse, are short,
    carry a non-numeric temperature or have no text, so a station sending
    bad lines stands out before its readings are quarantined.
    """
    rows = _once(_readings(spark, data_dir, "reading_id", "station_id", "value"))
    parsed = rd.parse_readings(rows)
    return parsed.groupBy("station_id", "status").agg(F.count(F.lit(1)).alias("readings"))


# Reference SQL (DuckDB dialect) over a view named reading_lines.

_PARSE_SQL = r"""
  SELECT *, len(f) AS nf, f[2] AS t_text,
         (regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS is_dec,
         f[2] IN ('NaN', 'Infinity', '-Infinity') AS is_special
  FROM (SELECT *, string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                     '[ \t\n\x0B\f\r]+') AS f
        FROM reading_lines WHERE value IS NOT NULL)"""

_BANDED_SQL = r"""
  SELECT *, CASE WHEN isnan(t) THEN NULL WHEN t > 30 THEN 'Hot' WHEN t < 10 THEN 'Cold' END AS band
  FROM (SELECT *, CASE WHEN nf >= 2 AND (is_dec OR is_special) THEN t_text::FLOAT END AS t
        FROM (""" + _PARSE_SQL + r"""))"""

TEMPERATURE_BANDS_SQL = r"""
SELECT band, count(*)::BIGINT AS n FROM (""" + _BANDED_SQL + r""") WHERE band IS NOT NULL GROUP BY band"""

TEMPERATURE_BANDS_BY_STATION_SQL = r"""
SELECT station_id, band, count(DISTINCT reading_id)::BIGINT AS n
FROM (""" + _BANDED_SQL + r""") WHERE band IS NOT NULL GROUP BY station_id, band"""

TEMPERATURE_BANDS_BY_DAY_SQL = r"""
SELECT CAST(observed_at AS DATE) AS day, band, count(DISTINCT reading_id)::BIGINT AS n
FROM (""" + _BANDED_SQL + r""") WHERE band IS NOT NULL AND observed_at IS NOT NULL
GROUP BY day, band"""

STATION_BAND_SPELLS_SQL = r"""
WITH d AS (SELECT station_id, band, CAST(observed_at AS DATE) AS day, count(DISTINCT reading_id) AS n
           FROM (""" + _BANDED_SQL + r""") WHERE band IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, day - (row_number() OVER (PARTITION BY station_id, band ORDER BY day))::INTEGER AS run FROM d)
SELECT station_id, band, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days,
       sum(n)::BIGINT AS readings
FROM r GROUP BY station_id, band, run"""

STATION_WEEKLY_BAND_SHARE_SQL = r"""
WITH d AS (SELECT DISTINCT reading_id, station_id, observed_at, band
           FROM (""" + _BANDED_SQL + r""") WHERE t IS NOT NULL AND observed_at IS NOT NULL)
SELECT station_id, isoyear(observed_at)::INTEGER AS iso_year, week(observed_at)::INTEGER AS iso_week,
       count(*)::BIGINT AS readings, avg((coalesce(band, '') = 'Hot')::INTEGER) AS hot_share,
       avg((coalesce(band, '') = 'Cold')::INTEGER) AS cold_share
FROM d GROUP BY ALL"""

READING_PARSE_SQL = r"""
WITH d AS (SELECT DISTINCT reading_id, station_id, observed_at, value FROM reading_lines),
p AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE
                 string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
                 END AS f FROM d),
s AS (SELECT *, CASE WHEN value IS NULL THEN 'missing' WHEN len(f) < 2 THEN 'short'
                WHEN regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     OR f[2] IN ('NaN', 'Infinity', '-Infinity') THEN 'ok'
                ELSE 'bad_number' END AS status FROM p),
t AS (SELECT *, CASE WHEN status = 'ok' THEN f[2]::FLOAT END AS temperature FROM s)
SELECT reading_id, station_id, observed_at, CASE WHEN len(f) >= 2 THEN f[1] END AS label,
       temperature,
       CASE WHEN isnan(temperature) THEN NULL WHEN temperature > 30 THEN 'Hot'
            WHEN temperature < 10 THEN 'Cold' END AS band,
       status
FROM t"""

STATION_TEMPERATURE_SUMMARY_SQL = r"""
WITH v AS (SELECT DISTINCT reading_id, station_id, t::DOUBLE AS t
           FROM (SELECT *, CASE WHEN nf >= 2 AND is_dec THEN t_text::FLOAT END AS t
                 FROM (""" + _PARSE_SQL + r"""))
           WHERE t IS NOT NULL AND isfinite(t))
SELECT station_id, count(*)::BIGINT AS n, min(t) AS t_min, max(t) AS t_max, avg(t) AS t_mean
FROM v GROUP BY station_id"""

_TIMED_SQL = r"""
WITH v AS (SELECT DISTINCT reading_id, station_id, observed_at, t::DOUBLE AS t
           FROM (SELECT *, CASE WHEN nf >= 2 AND is_dec THEN t_text::FLOAT END AS t
                 FROM (""" + _PARSE_SQL + r"""))
           WHERE t IS NOT NULL AND isfinite(t) AND observed_at IS NOT NULL)"""

STATION_DAILY_SERIES_SQL = _TIMED_SQL + r""",
d AS (SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS n, avg(t) AS m FROM v GROUP BY ALL),
a AS (SELECT station_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY station_id),
g AS (SELECT a.station_id, a.day, n, m,
             last_value(CASE WHEN n > 0 THEN a.day END IGNORE NULLS) OVER before AS day0, last_value(m IGNORE NULLS) OVER before AS m0,
             first_value(CASE WHEN n > 0 THEN a.day END IGNORE NULLS) OVER after AS day1, first_value(m IGNORE NULLS) OVER after AS m1
      FROM a LEFT JOIN d USING (station_id, day)
      WINDOW before AS (PARTITION BY a.station_id ORDER BY a.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             after AS (PARTITION BY a.station_id ORDER BY a.day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, day, coalesce(n, 0)::BIGINT AS readings,
       round(coalesce(m, m0 + (m1 - m0) * (day - day0) / (day1 - day0)), 6) AS t_mean
FROM g"""

READING_SPIKES_SQL = _TIMED_SQL + r""",
w AS (SELECT *, list_sort(list(t) OVER (PARTITION BY station_id ORDER BY observed_at, reading_id
                                        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS l FROM v),
e AS (SELECT *, (l[(len(l) + 1) // 2] + l[len(l) // 2 + 1]) / 2 AS expected FROM w),
x AS (SELECT *, list_sort(list_transform(l, lambda y: abs(y - expected))) AS far FROM e),
s AS (SELECT *, 1.4826::DOUBLE * ((far[(len(far) + 1) // 2] + far[len(far) // 2 + 1]) / 2) AS spread FROM x)
SELECT reading_id, station_id, observed_at, t AS temperature, expected, spread
FROM s WHERE abs(t - expected) > 3 * spread"""

READING_ARRIVAL_LATENESS_SQL = r"""
WITH d AS (SELECT DISTINCT reading_id, station_id, observed_at, arrived_at FROM reading_lines),
l AS (SELECT *, epoch_us(arrived_at) - epoch_us(observed_at) AS lag FROM d)
SELECT station_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE observed_at IS NULL)::BIGINT AS no_time,
       count(*) FILTER (WHERE lag > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag > 259200000000)::BIGINT AS late_72h,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early,
       floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM l GROUP BY station_id"""

READING_STATUS_COUNTS_SQL = r"""
WITH d AS (SELECT DISTINCT reading_id, station_id, value FROM reading_lines),
p AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE
                 string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
                 END AS f FROM d)
SELECT station_id,
       CASE WHEN value IS NULL THEN 'missing' WHEN len(f) < 2 THEN 'short'
            WHEN regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 OR f[2] IN ('NaN', 'Infinity', '-Infinity') THEN 'ok'
            ELSE 'bad_number' END AS status,
       count(*)::BIGINT AS readings
FROM p GROUP BY ALL"""
