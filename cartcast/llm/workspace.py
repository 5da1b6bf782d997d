"""Intermediate tables of multi-step jobs.

A job that needs a result several times, or that iterates, writes it as a
Parquet table in the folder that ``spark.checkpoint.dir`` names, which every
executor of a cluster shares. Reading it back cuts the lineage: after the loss
of an executor only the running step is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_made: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, else the folder
    set on the context, else the warehouse."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark() -> int:
    """A position for ``release``: folders made later than it are released."""
    return len(_made)


def release(spark: SparkSession, since: int = 0) -> None:
    """Delete the folders made by this process after ``since``. Frames that
    still read them must have been written or collected before."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while len(_made) > since:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)
