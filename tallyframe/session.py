"""Where jobs keep their intermediate and output folders.

Jobs that write (text sinks, checkpoints, streaming progress) put their
folders under the session's checkpoint directory, the shared folder a
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with no
such setting gets a private temporary folder, which is then registered as
its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write")
        configured = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back.

    Cuts the lineage (a retried task re-reads the saved rows instead of
    recomputing them) and pins the partitioning for later reads.  Use with
    ``df.transform(checkpointed)``.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module) -> None:
    """Serialize ``module``'s functions into each task instead of importing it there.

    Executor-side Python code (``mapInPandas`` functions) then runs even
    where this package is not installed on the executors' Python path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the scratch root that does not exist yet."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
