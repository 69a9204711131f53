"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session may do without it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = current.get() if current.isDefined() else None
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tradewind-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


# The folder of each table that ``stored`` wrote and that is still in use.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(frame: DataFrame, compression: str = "snappy") -> DataFrame:
    """``frame``, written once to the shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned, once nothing reads it any more."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
