"""Fixing a DataFrame's rows once so that several jobs see the same rows.

Exact global ranks need two passes over one sorted result, and the shared
feature scan feeds several tables from one aggregate. Such results are
written once as a Parquet table in the cluster's checkpoint folder
(``spark.checkpoint.dir``) and read back: one job, columnar and compressed,
and the lineage is cut, so a lost executor re-reads the table instead of
recomputing it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(df: DataFrame, name: str) -> str | None:
    """A new folder under the checkpoint folder, or None when none is named."""
    root = checkpoint_dir(df)
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}" if root else None


def stabilize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once: a Parquet table under the checkpoint folder
    when the session names one, otherwise a persisted copy on memory and disk."""
    path = scratch_path(df, "stable")
    if path:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
