"""Shared pieces: arriving-table sources, idempotent batch writes, running queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyframe.sources.fs import attempt_name, children, committed


def arriving_table(spark: SparkSession, folder: str, schema: StructType,
                   files_per_batch: int = 1000) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _attempt(spark: SparkSession, folder: str, batch: str) -> str | None:
    """The earliest finished attempt at writing ``batch``, which is the one that counts."""
    for name in children(spark, f"{folder}/{batch}"):
        if committed(spark, f"{folder}/{batch}/{name}"):
            return f"{folder}/{batch}/{name}"
    return None


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``folder`` exactly once.

    Each attempt writes its own ``batch_id=<id>/attempt=<name>`` folder, which
    counts once Spark has marked it as finished.  A replayed batch with a
    finished attempt is skipped, and a stop at any moment before leaves only a
    folder that nobody reads.
    """
    folder = folder.rstrip("/")
    batch = f"batch_id={int(batch_id)}"
    if _attempt(df.sparkSession, folder, batch) is None:
        df.write.mode("errorifexists").parquet(f"{folder}/{batch}/attempt={attempt_name()}")


def first_deliveries(batch: DataFrame, ids_dir: str, batch_id: int, key: str,
                     time: str) -> DataFrame:
    """One row per ``key`` of ``batch``, without keys that an earlier batch had.

    Copies of a row share ``time``, so only the ids of the batch's own days are
    read back from ``ids_dir``, however late the rows come.  Replaying a batch
    gives the same rows.  Call :func:`write_batch` with the result's ``key`` and
    ``time`` on ``ids_dir`` afterwards.
    """
    day = F.to_date(time)
    days = [row[0] for row in batch.select(day).distinct().collect()]
    seen = (read_batches(batch.sparkSession, ids_dir, f"{key} BIGINT, {time} TIMESTAMP_NTZ")
            .where((F.col("batch_id") < F.lit(batch_id)) & (day.isin(days) | F.col(time).isNull())))
    return batch.dropDuplicates([key]).join(seen.select(key), key, "left_anti")


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
          interval: str = "30 seconds") -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over ``stream`` with a checkpoint.

    ``available_now`` processes what has arrived and stops, as a scheduled
    job would; otherwise the query keeps running at ``interval``.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _number(name: str) -> int:
    """The batch number in the name of a batch's or snapshot's folder."""
    return int(name.split("=")[1] if "=" in name else name.split("-")[1])


def _finished_batches(spark: SparkSession, folder: str, after: int = -1) -> DataFrame | None:
    """The rows of all finished batches with numbers over ``after``; None without any."""
    names = [name for name in children(spark, folder)
             if name.startswith("batch_id=") and _number(name) > after]
    paths = [path for name in names if (path := _attempt(spark, folder, name))]
    if not paths:
        return None
    return (spark.read.option("basePath", folder).parquet(*paths).drop("attempt")
            .withColumn("batch_id", F.col("batch_id").cast("bigint")))


def _latest_snapshot(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The last batch that a finished snapshot covers, and the snapshot's folder."""
    names = children(spark, f"{folder}/_snapshots")
    for name in sorted(names, key=_number, reverse=True):
        if committed(spark, f"{folder}/_snapshots/{name}"):
            return _number(name), f"{folder}/_snapshots/{name}"
    return None


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every finished micro-batch's rows under ``folder`` (empty if none).

    When the folder has been compacted, the latest snapshot stands for all
    batches up to it and only later batches are read individually.
    """
    folder = folder.rstrip("/")
    snapshot = _latest_snapshot(spark, folder)
    batches = _finished_batches(spark, folder, snapshot[0] if snapshot else -1)
    if snapshot is None:
        return spark.createDataFrame([], schema + ", batch_id BIGINT") if batches is None else batches
    base = spark.read.parquet(snapshot[1]).withColumn("batch_id", F.lit(snapshot[0]).cast("bigint"))
    return base if batches is None else base.unionByName(batches)


def compact_batches(spark: SparkSession, folder: str, merge) -> int | None:
    """Fold every finished batch so far into one snapshot; returns the last batch id folded.

    ``merge`` turns the current rows (with ``batch_id``) into the rows the
    snapshot keeps, e.g. summing partial counts per key.  Readers use a
    finished snapshot instead of the batches it covers.  Nothing is deleted,
    and running it while the stream keeps writing is safe: later batches stay
    separate.
    """
    folder = folder.rstrip("/")
    numbers = [_number(name) for name in children(spark, folder)
               if name.startswith("batch_id=") and _attempt(spark, folder, name)]
    if not numbers:
        return None
    upto = max(numbers)
    current = read_batches(spark, folder, "").where(F.col("batch_id") <= F.lit(upto))
    path = f"{folder}/_snapshots/{attempt_name('upto-' + str(upto))}"
    merge(current).drop("batch_id").write.mode("errorifexists").parquet(path)
    return upto
