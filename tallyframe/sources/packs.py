"""Many small files packed into few large ones.

Files are laid end to end in the order of their paths and cut every
``PACK / 2`` bytes: those that start between two cuts share a pack, which is
never larger than ``PACK`` as no file in it exceeds half of that.  Larger files
get a pack each.  So there is at most one pack for every ``PACK / 2`` bytes,
and one more, and each file's place follows from a running sum.

Packs are plain files of the packed bytes.  The index tells which pack holds a
file and where.  Tasks name packs uniquely, so a pack that a lost task left
behind is in no index.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_running_sum
from tallyframe.session import ship_by_value
from tallyframe.sources import bytefiles as files

ship_by_value(sys.modules[__name__])

PACK = 128 << 20


def plan_packs(sized: DataFrame, pack_bytes: int = PACK) -> DataFrame:
    """``sized (path, n_bytes, ...)`` plus ``number``, equal for the files of one pack, and ``start`` within all small files."""
    half = pack_bytes // 2
    small = with_running_sum(sized.where(F.col("n_bytes") <= half), ["path"], "n_bytes", "start")
    packed = small.withColumn("number", F.concat(F.lit("s"), F.floor(F.col("start") / half)))
    alone = sized.where(F.col("n_bytes") > half).select(
        "*", F.lit(0).cast("bigint").alias("start"), F.concat(F.lit("l"), F.xxhash64("path")).alias("number"))
    return packed.unionByName(alone)


def _sizes(batches):
    for pdf in batches:
        yield pdf.assign(n_bytes=[files.size_of(location) for location in pdf["location"]])


def _pack(folder: str):
    def run(batches):
        writer, number, name, at = None, None, None, 0
        try:
            for pdf in batches:
                rows = []
                for row in pdf.itertuples(index=False):
                    if row.number != number:
                        if writer:
                            writer.close()
                        number, name, at = row.number, f"pack-{uuid.uuid4().hex}", 0
                        writer = files.open_write(f"{folder}/{name}")
                    start = at
                    for chunk in files.read_chunks(row.location):
                        writer.write(chunk)
                        at += len(chunk)
                    rows.append((row.path, name, start, at - start))
                yield pd.DataFrame(rows, columns=["path", "pack", "start", "n_bytes"])
        finally:
            if writer:
                writer.close()
    return run


def pack_files(paths: DataFrame, folder: str, pack_bytes: int = PACK) -> DataFrame:
    """Pack the files at ``paths (path, location)`` into the new ``folder``; return the index.

    ``path`` names a file uniquely and ``location`` is where it lies now; one
    that doesn't exist fails the job.  The index ``(path, pack, start,
    n_bytes)`` is stored in ``folder/index``, which must not exist yet.
    """
    spark = paths.sparkSession
    sized = paths.select("path", "location").mapInPandas(_sizes, "path string, location string, n_bytes bigint")
    planned = plan_packs(sized, pack_bytes).select("path", "location", "number", "start")
    # Only names are dealt here; each task streams the bytes of its packs.
    dealt = planned.repartition(spark.sparkContext.defaultParallelism, "number").sortWithinPartitions("number", "start", "path")
    index = dealt.mapInPandas(_pack(folder), "path string, pack string, start bigint, n_bytes bigint")
    index.write.mode("errorifexists").parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _digests(folder: str):
    def run(batches):
        for pdf in batches:
            found = [files.digest(f"{folder}/{row.pack}", row.start, row.n_bytes) for row in pdf.itertuples(index=False)]
            yield pd.DataFrame({"path": pdf["path"], "pack": pdf["pack"], "n_bytes": [n for n, _ in found],
                                "sha256": [sha for _, sha in found]})
    return run


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, pack, n_bytes, sha256)`` of every packed file, as read back from its pack."""
    index = spark.read.parquet(f"{folder}/index").repartition(spark.sparkContext.defaultParallelism, "path")
    return index.mapInPandas(_digests(folder), "path string, pack string, n_bytes bigint, sha256 string")
