"""The folder that the Spark session and all its executors share, and reading from it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, ready for ``checkpoint()``.

    Uses the context's checkpoint folder or ``spark.checkpoint.dir``. Only a
    single-process local session without either gets a fresh temporary
    folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="termsim-checkpoints-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a fresh shared folder and read it back.

    Later steps start from stored rows, so a lost executor costs a read and not
    a second run of everything before. Columns are compressed, unlike in
    ``checkpoint()``.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet folder, or None if it does not exist yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
