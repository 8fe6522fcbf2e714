"""Temperature reading lines: parsing, banding and per-key counts.

A reading line is whitespace-separated fields whose second field is the
temperature (a leading blank shifts the fields, so the first visible field is
read then).  The temperature is rounded to a 32-bit float before it is
compared, and both band bounds are strict: above ``hot`` is Hot, below
``cold`` is Cold, NaN is neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.numbers import is_decimal_text, is_float_text, parse_float32
from tallyframe.functions.once import computed_once
from tallyframe.functions.text import whitespace_fields

HOT, COLD = "Hot", "Cold"
# Status of a parsed line.
OK, MISSING, SHORT, BAD_NUMBER = "ok", "missing", "short", "bad_number"


def band_of(temperature: Column, cold: float = 10.0, hot: float = 30.0) -> Column:
    """'Hot' above ``hot``, 'Cold' below ``cold``, NULL otherwise and for NaN.

    Spark orders NaN above every number, so NaN is caught before comparing.
    """
    return (F.when(F.isnan(temperature), F.lit(None).cast("string"))
            .when(temperature > hot, HOT)
            .when(temperature < cold, COLD))


def parse_readings(df: DataFrame, value: str = "value", allow_specials: bool = True,
                   cold: float = 10.0, hot: float = 30.0) -> DataFrame:
    """``df`` plus ``label, temperature, band, status`` parsed from ``value``.

    ``status`` is 'missing' for NULL, 'short' for under two fields,
    'bad_number' unless the second field is a decimal number (or, with
    ``allow_specials``, NaN, Infinity or -Infinity), else 'ok'.  ``label`` is
    the first field of lines with at least two fields.  ``temperature`` is
    set for 'ok' lines only.
    """
    # Each step is its own projection so the split runs once per line;
    # Catalyst keeps projections apart when merging them would repeat it.
    fields = df.withColumn("_fields", whitespace_fields(F.col(value)))
    fields = fields.withColumns({"_n": F.size("_fields"), "_second": F.get("_fields", 1)})
    second = F.col("_second")
    numeric = is_float_text(second) if allow_specials else is_decimal_text(second)
    status = (F.when(F.col(value).isNull(), MISSING)
              .when(F.col("_n") < 2, SHORT)
              .when(~numeric, BAD_NUMBER)
              .otherwise(OK))
    parsed = fields.withColumns({
        "status": status,
        "label": F.when(F.col("_n") >= 2, F.get("_fields", 0)),
    })
    parsed = parsed.withColumn("temperature",
                               F.when(F.col("status") == OK, parse_float32(F.col("_second"))))
    parsed = (parsed.withColumn("band", band_of(F.col("temperature"), cold, hot))
              .drop("_fields", "_n", "_second"))
    return computed_once(parsed, ["status", "label", "temperature", "band"])


def band_counts(parsed: DataFrame, by: list | None = None, name: str = "n") -> DataFrame:
    """``(by..., band, n)`` over lines that fall in a band."""
    by = list(by or [])
    banded = parsed.where(F.col("band").isNotNull())
    return banded.groupBy(*by, "band").agg(F.count(F.lit(1)).alias(name))


def utc_day(df: DataFrame, ts: str) -> Column:
    """UTC calendar date of timestamp column ``ts``, whatever the session time zone.

    A TIMESTAMP_NTZ column already holds UTC wall-clock time; a TIMESTAMP
    (instant) column is converted through its epoch microseconds.
    """
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.to_date(F.col(ts))
    micros = F.unix_micros(F.col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def lag_micros(arrived: Column, observed: Column) -> Column:
    """Arrival minus observation time in microseconds."""
    return F.timestamp_diff("MICROSECOND", observed, arrived)


def arrival_lateness(readings: DataFrame, key: str = "station_id") -> DataFrame:
    """Per ``key``: readings, missing times, late over 1h/72h, early, max lag."""
    hour = 3_600_000_000
    lag = lag_micros(F.col("arrived_at"), F.col("observed_at"))
    flagged = readings.select(key, lag.alias("_lag"),
                              F.col("observed_at").isNull().alias("_no_time"))

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1)).cast("bigint")

    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        count_if(F.col("_no_time")).alias("no_time"),
        count_if(F.col("_lag") > hour).alias("late_1h"),
        count_if(F.col("_lag") > 72 * hour).alias("late_72h"),
        count_if(F.col("_lag") < 0).alias("early"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def temperature_summary(valid: DataFrame, key: str = "station_id",
                        temperature: str = "temperature") -> DataFrame:
    """Per ``key``: count, min, max and mean of ``temperature`` as doubles."""
    t = F.col(temperature).cast("double")
    return valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(t).alias("t_min"), F.max(t).alias("t_max"),
        F.avg(t).alias("t_mean"))


def approx_quantiles(valid: DataFrame, key: str = "station_id", temperature: str = "temperature",
                     quantiles=(0.05, 0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """``(key, q, temperature)`` from a mergeable quantile sketch per key.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    in each task and merges them, so its rank error is at most 1/accuracy of
    the group size and no group is gathered in one place.
    """
    t = F.col(temperature).cast("double")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketched = valid.groupBy(key).agg(
        F.percentile_approx(t, list(quantiles), accuracy).alias("_values"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("_values").alias("v"))
    zipped = sketched.select(key, F.explode(pairs).alias("_z"))
    return zipped.select(key, F.col("_z.q").alias("q"), F.col("_z.v").alias(temperature))
