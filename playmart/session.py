"""Session helpers: the settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; a cluster sets its own sizes on top of these.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

#: Bytes of rows that a Python function gets at once.
PYTHON_BATCH_BYTES = 4 << 20


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the job settings that a session may change at run time."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def limit_python_batches(spark: SparkSession) -> None:
    """Bound by bytes what Spark hands to a Python function at once.

    Spark counts rows alone, and 10,000 long texts take much memory in the executor and again in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder, since there every task runs on this machine; on a
    cluster the folder must be storage every executor reaches, so it is
    required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="playmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def staging_path(spark: SparkSession, name: str) -> str:
    """A new folder path on shared storage for rows written once and read again."""
    return f"{checkpoint_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new folder on shared storage and return them read back.

    Later steps then read the files: nothing upstream is computed again, and a
    lost executor costs only its own tasks.
    """
    spark = rows.sparkSession
    path = staging_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
