"""Batch ingestion of the action log and the comment counts.

Valid rows are written partitioned by calendar day, so later window filters
prune whole days; invalid rows go unchanged to a quarantine table. Writes
replace the previous output, so a rerun yields the same table, never a
second copy. No shuffle precedes the write: the log arrives mostly in time
order, so each task holds few days and writes few files per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.sources.tables import ACTIONS_SCHEMA, COMMENTS_SCHEMA, read_table

ACTION_LOG_COLUMNS = [f.name for f in ACTIONS_SCHEMA.fields] + ["action_date"]
COMMENT_COLUMNS = [f.name for f in COMMENTS_SCHEMA.fields]


def valid_action(df: DataFrame | None = None) -> Column:
    """Key, time and type present, type one of 1..5."""
    cond = (F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
            & F.col("action_time").isNotNull() & F.col("type").between(1, 5))
    return F.coalesce(cond, F.lit(False))


def valid_comment() -> Column:
    return F.coalesce(F.col("dt").isNotNull() & F.col("sku_id").isNotNull(), F.lit(False))


def typed_action_log(actions: DataFrame) -> DataFrame:
    """Valid actions with ``action_date``, the calendar day of ``action_time``."""
    return actions.where(valid_action()).withColumn("action_date", F.to_date("action_time"))


def ingest_actions(spark: SparkSession, source: str, out: str, quarantine: str,
                   fmt: str = "parquet") -> DataFrame:
    """Read the raw log at ``source``, write valid rows to ``out`` partitioned
    by ``action_date`` and invalid rows to ``quarantine``; return the written log."""
    raw = read_table(spark, source, "actions", fmt)
    typed_action_log(raw).write.mode("overwrite").partitionBy("action_date").parquet(out)
    raw.where(~valid_action()).write.mode("overwrite").parquet(quarantine)
    return read_action_log(spark, out)


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log written by :func:`ingest_actions` or the stream ingest."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("date").alias(c) if c == "action_date" else F.col(c)
                       for c in ACTION_LOG_COLUMNS])


def ingest_comments(spark: SparkSession, source: str, out: str, quarantine: str,
                    fmt: str = "parquet") -> DataFrame:
    """Write valid comment rows (dt and sku_id present) partitioned by ``dt``;
    repeats and re-crawls are all kept, null counts stay null."""
    raw = read_table(spark, source, "comments", fmt)
    raw.where(valid_comment()).write.mode("overwrite").partitionBy("dt").parquet(out)
    raw.where(~valid_comment()).write.mode("overwrite").parquet(quarantine)
    df = spark.read.parquet(out)
    return df.select(*[F.col(c).cast("date").alias(c) if c == "dt" else F.col(c) for c in COMMENT_COLUMNS])
