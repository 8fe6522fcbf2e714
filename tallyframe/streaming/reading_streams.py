"""Streaming temperature jobs over arriving ``reading_lines`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import readings as rd
from tallyframe.streaming.common import (
    compact_batches,
    first_deliveries,
    read_batches,
    start,
    write_batch,
)

BAND_SCHEMA = "band STRING, n BIGINT"
QUARANTINE_SCHEMA = "reading_id BIGINT, value STRING, status STRING"
DAILY_SCHEMA = "station_id BIGINT, day DATE, readings BIGINT, hot BIGINT, cold BIGINT"
READING_SCHEMA = ("reading_id BIGINT, station_id BIGINT, observed_at TIMESTAMP_NTZ, "
                  "arrived_at TIMESTAMP_NTZ, temperature FLOAT")
HOUR_MICROS = 3_600_000_000


def start_band_count(stream: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                     **trigger):
    """Hot and Cold line counts per micro-batch, bad temperature fields quarantined."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rd.parse_readings(batch).persist()
        write_batch(parsed.where(F.col("status") == rd.BAD_NUMBER)
                    .select("reading_id", "value", "status"), quarantine_dir, batch_id)
        write_batch(rd.band_counts(parsed), out_dir, batch_id)
        parsed.unpersist()

    return start(stream.select("reading_id", "value"), handle, checkpoint, **trigger)


def _band_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("band").agg(F.sum("n").cast("bigint").alias("n"))


def band_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current Hot and Cold line counts."""
    return _band_sums(read_batches(spark, out_dir, BAND_SCHEMA))


def compact_band_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the per-batch band counts written so far into one snapshot."""
    return compact_batches(spark, out_dir, _band_sums)


def start_station_daily_bands(stream: DataFrame, out_dir: str, checkpoint: str,
                              max_lateness_hours: int = 72, **trigger):
    """Per (station, observation day) counts of distinct, timely, valid readings.

    Readings without an observation time or arriving more than
    ``max_lateness_hours`` after it are excluded; re-deliveries count once.
    """
    lag = rd.lag_micros(F.col("arrived_at"), F.col("observed_at"))
    timely = stream.where(F.col("observed_at").isNotNull()
                          & (lag <= F.lit(max_lateness_hours * HOUR_MICROS)))
    ids_dir = f"{out_dir.rstrip('/')}/_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, ids_dir, batch_id, "reading_id", "arrived_at").persist()
        parsed = rd.parse_readings(fresh).where(F.col("status") == rd.OK)
        daily = parsed.groupBy("station_id", rd.utc_day(parsed, "observed_at").alias("day")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("band") == rd.HOT, 1)).alias("hot"),
            F.count(F.when(F.col("band") == rd.COLD, 1)).alias("cold"))
        write_batch(daily, out_dir, batch_id)
        write_batch(fresh.select("reading_id", "arrived_at"), ids_dir, batch_id)
        fresh.unpersist()

    return start(timely, handle, checkpoint, **trigger)


def _daily_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("station_id", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("readings", "hot", "cold")])


def station_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per (station, day) counts."""
    return _daily_sums(read_batches(spark, out_dir, DAILY_SCHEMA))


def compact_station_daily(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the per-batch station-day counts written so far into one snapshot."""
    return compact_batches(spark, out_dir, _daily_sums)


def start_reading_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                         **trigger):
    """Land each distinct reading once: 'ok' rows in the table, the rest quarantined."""
    ids_dir = f"{table_dir.rstrip('/')}/_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, ids_dir, batch_id, "reading_id", "arrived_at")
        parsed = rd.parse_readings(fresh).withColumn(
            "status", F.when(F.col("status") == rd.MISSING, rd.SHORT).otherwise(F.col("status")))
        parsed = parsed.persist()
        write_batch(parsed.where(F.col("status") == rd.OK).select(
            "reading_id", "station_id", "observed_at", "arrived_at", "temperature"),
            table_dir, batch_id)
        write_batch(parsed.where(F.col("status") != rd.OK).select("reading_id", "value", "status"),
                    quarantine_dir, batch_id)
        write_batch(parsed.select("reading_id", "arrived_at"), ids_dir, batch_id)
        parsed.unpersist()

    return start(stream, handle, checkpoint, **trigger)


def landed_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The readings table's rows."""
    return read_batches(spark, table_dir, READING_SCHEMA).drop("batch_id")


# Reference SQL (DuckDB dialect) over a view reading_lines: the final results.

_TEMPERATURE_SQL = r"""
  SELECT *, CASE WHEN len(f) >= 2 AND (regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                       OR f[2] IN ('NaN', 'Infinity', '-Infinity'))
                 THEN f[2]::FLOAT END AS t
  FROM (SELECT *, string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
        FROM d WHERE value IS NOT NULL)"""

STATION_DAILY_BANDS_STREAMING_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM reading_lines WHERE observed_at IS NOT NULL
           AND epoch_us(arrived_at) - epoch_us(observed_at) <= 259200000000),
t AS (""" + _TEMPERATURE_SQL + r""")
SELECT station_id, CAST(observed_at AS DATE) AS day, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE NOT isnan(t) AND t > 30)::BIGINT AS hot,
       count(*) FILTER (WHERE NOT isnan(t) AND t < 10)::BIGINT AS cold
FROM t WHERE t IS NOT NULL GROUP BY station_id, CAST(observed_at AS DATE)"""

READING_STREAM_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM reading_lines),
t AS (""" + _TEMPERATURE_SQL + r""")
SELECT reading_id, station_id, observed_at, arrived_at, t AS temperature FROM t WHERE t IS NOT NULL"""
