"""Serving file ingest requests as they arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import file_jobs
from tallyframe.streaming.common import read_batches, start, write_batch

STATUS_SCHEMA = "request_id BIGINT, src STRING, dst STRING, status STRING, n_bytes BIGINT"


def start_file_ingest(stream: DataFrame, mapping: list, status_dir: str, work_dir: str,
                      checkpoint: str, partitions: int | None = None, **trigger):
    """Copy each micro-batch's ingest requests and append their outcomes.

    A batch's copy plan and finished copies are recorded under
    ``work_dir/batch=<id>``; a replayed batch reuses them, so its outcomes
    are those of its first attempt and no copy is repeated.  Targets written
    by earlier batches exist when later batches are planned, so outcomes
    follow request order across batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        result = file_jobs.copy_direction(spark, batch, "ingest", mapping,
                                          f"{work_dir.rstrip('/')}/batch={int(batch_id)}",
                                          partitions)
        write_batch(result.select(*file_jobs.RESULT_COLUMNS), status_dir, batch_id)

    return start(stream, handle, checkpoint, **trigger)


def ingest_statuses(spark: SparkSession, status_dir: str) -> DataFrame:
    """Outcome of every request served so far."""
    return read_batches(spark, status_dir, STATUS_SCHEMA).drop("batch_id")
