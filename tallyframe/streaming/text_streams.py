"""Streaming word counts and line landing over arriving ``text_lines`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import wordcount as wc
from tallyframe.streaming.common import (
    compact_batches,
    first_deliveries,
    read_batches,
    start,
    write_batch,
)

COUNT_SCHEMA = "word STRING, n BIGINT"
LINE_SCHEMA = ("line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, "
               "loaded_at TIMESTAMP_NTZ")


def start_word_count(stream: DataFrame, out_dir: str, checkpoint: str, **trigger):
    """Keep space-split word counts for every arriving row (re-deliveries included).

    Each micro-batch's partial counts become one partition of ``out_dir``;
    :func:`word_counts` merges them into the current totals.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(wc.word_count(batch, "space"), out_dir, batch_id)

    return start(stream.select("value"), handle, checkpoint, **trigger)


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the sum of every micro-batch's partial counts."""
    return wc.merge_counts(read_batches(spark, out_dir, COUNT_SCHEMA).select("word", "n"))


def compact_word_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the partial counts written so far into one snapshot of totals."""
    return compact_batches(spark, out_dir,
                           lambda rows: wc.merge_counts(rows.select("word", "n")))


def start_line_ingest(stream: DataFrame, table_dir: str, checkpoint: str, **trigger):
    """Append each distinct ``line_id`` to the line table once, however late it arrives."""
    ids_dir = f"{table_dir.rstrip('/')}/_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = first_deliveries(batch, ids_dir, batch_id, "line_id", "loaded_at").persist()
        write_batch(lines.select(*batch.columns), table_dir, batch_id)
        write_batch(lines.select("line_id", "loaded_at"), ids_dir, batch_id)
        lines.unpersist()

    return start(stream, handle, checkpoint, **trigger)


def landed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The line table's rows."""
    return read_batches(spark, table_dir, LINE_SCHEMA).drop("batch_id")


def compact_lines(spark: SparkSession, table_dir: str) -> int | None:
    """Rewrite the line table's batches written so far as one snapshot (fewer files)."""
    return compact_batches(spark, table_dir, lambda rows: rows)


# Reference SQL (DuckDB dialect) over a view text_lines: the final line table.
TEXT_LINES_STREAM_INGEST_SQL = """
SELECT DISTINCT line_id, file_name, line_no, value, loaded_at FROM text_lines"""
