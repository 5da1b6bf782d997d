"""The action log read as a stream.

``action_stream_ingest`` appends valid rows to the typed log with Spark's
file sink, whose commit log makes each micro-batch land exactly once even
when the query is stopped and restarted from its checkpoint. Invalid rows go
to a quarantine through a second file sink on the same source.

``stream_user_sku_counts`` keeps running counts per ``(user_id, sku_id)``
without unbounded streaming state: each micro-batch writes its own partial
counts under its batch id (overwriting a replayed batch, so a restart never
doubles it), and the published table sums the partials. ``compact_counts`` folds the
committed partials into one table now and then, so reads do not grow with
the number of batches. A count can lag but never exceeds its final value. Late rows count like any other, since counts
are over the whole stream whatever the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.calendar import ACTION_TYPES
from cartcast.sources.ingest import typed_action_log, valid_action
from cartcast.sources.tables import ACTIONS_SCHEMA, apply_schema

COUNT_COLUMNS = [f"action_{k}" for k in ACTION_TYPES]


def read_action_stream(spark: SparkSession, source_dir: str, file_glob: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source_dir`` as an unbounded stream, in file order,
    with the declared schema applied by name."""
    reader = (spark.readStream.schema(ACTIONS_SCHEMA).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return apply_schema(reader.parquet(source_dir), ACTIONS_SCHEMA)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def action_stream_ingest(spark: SparkSession, source_dir: str, out: str, quarantine: str,
                         checkpoint: str, file_glob: str = "*",
                         max_files_per_trigger: int | None = None) -> None:
    """Drain the stream once (``availableNow``): valid rows appended to ``out``
    partitioned by ``action_date``, invalid rows to ``quarantine``. Rerunning
    resumes from ``checkpoint`` and adds only unseen files."""
    stream = read_action_stream(spark, source_dir, file_glob, max_files_per_trigger)
    good = (typed_action_log(stream).writeStream.format("parquet").partitionBy("action_date")
            .option("path", out).option("checkpointLocation", checkpoint.rstrip("/") + "/valid")
            .outputMode("append").trigger(availableNow=True).start())
    bad = (stream.where(~valid_action()).writeStream.format("parquet")
           .option("path", quarantine).option("checkpointLocation", checkpoint.rstrip("/") + "/quarantine")
           .outputMode("append").trigger(availableNow=True).start())
    run_to_end(good)
    run_to_end(bad)


def partial_counts(batch: DataFrame) -> DataFrame:
    """Counts of each type per pair within one micro-batch of valid rows."""
    return batch.where(valid_action()).groupBy("user_id", "sku_id").agg(
        *[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in ACTION_TYPES])


def stream_user_sku_counts(spark: SparkSession, source_dir: str, partials: str, checkpoint: str,
                           file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stream, writing each micro-batch's partial counts under its
    batch id, and return the published running counts."""
    stream = read_action_stream(spark, source_dir, file_glob, max_files_per_trigger)
    root = partials.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart carries the same rows and the same
        # id, so overwriting its folder keeps every row counted exactly once.
        partial_counts(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return published_counts(spark, root)


def _compacted_versions(spark: SparkSession, partials: str) -> list[int]:
    """Batch ids covered by completed compactions, newest last."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(partials.rstrip("/") + "_compacted")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def published_counts(spark: SparkSession, partials: str) -> DataFrame:
    """The running counts table: the newest completed compaction plus every
    committed batch's partials after it."""
    root = partials.rstrip("/")
    versions = _compacted_versions(spark, root)
    parts = spark.read.parquet(root)
    if versions:
        upto = versions[-1]
        base = spark.read.parquet(f"{root}_compacted/upto={upto}")
        parts = base.unionByName(parts.where(F.col("batch_id") > upto).drop("batch_id"))
    else:
        parts = parts.drop("batch_id")
    return parts.groupBy("user_id", "sku_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])


def compact_counts(spark: SparkSession, partials: str) -> int | None:
    """Fold every committed batch's partials into one table, so later reads
    of the running counts scan one table plus the batches that follow it.
    A compaction counts only once its write completes; an interrupted one is
    ignored and the next run writes it again. Returns the covered batch id."""
    root = partials.rstrip("/")
    newest = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    versions = _compacted_versions(spark, root)
    if versions and versions[-1] >= newest:
        return versions[-1]
    upto_rows = spark.read.parquet(root).where(F.col("batch_id") <= newest)
    # Sum again from the same committed batches the version will claim to cover.
    if versions:
        base = spark.read.parquet(f"{root}_compacted/upto={versions[-1]}")
        upto_rows = base.unionByName(
            upto_rows.where(F.col("batch_id") > versions[-1]).drop("batch_id"))
    else:
        upto_rows = upto_rows.drop("batch_id")
    counts = upto_rows.groupBy("user_id", "sku_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
    counts.write.mode("overwrite").parquet(f"{root}_compacted/upto={int(newest)}")
    return int(newest)
