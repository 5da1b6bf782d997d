"""Registered jobs run again over the same source, and storage reports."""

import shutil

from pyspark.sql import functions as F

from cartcast.operators import evaluation
from cartcast.plans import runs
from cartcast.sources.tables import Tables
from tests.helpers import rows_of


def test_a_new_checkpoint_folder_finds_the_same_outputs(spark, sf001):
    first = {f.__name__: f(spark, sf001).count() for f in (runs.ingest_comments, runs.action_stream_ingest, runs.stream_user_sku_counts)}
    parent = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    spark.sparkContext.setCheckpointDir(parent)
    assert {name: getattr(runs, name)(spark, sf001).count() for name in first} == first


def test_a_replaced_file_changes_the_input_version(spark, sf001, data_dir, scratch):
    for name in ("actions", "products", "users", "comments"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    before = Tables(spark, scratch).input_version()
    assert before == Tables(spark, scratch).input_version()
    shutil.copyfile(f"{data_dir}/odd/comments.parquet", f"{scratch}/comments.parquet")
    assert before != Tables(spark, scratch).input_version()


def test_streams_read_a_replaced_file(spark, sf001, sf01, scratch):
    for source in (sf001, sf01):
        shutil.copyfile(f"{source}/actions.parquet", f"{scratch}/actions.parquet")
        for stream in (runs.action_stream_ingest, runs.stream_user_sku_counts):
            assert rows_of(stream(spark, scratch).select("user_id", "sku_id").distinct()) == rows_of(
                stream(spark, source).select("user_id", "sku_id").distinct())


def test_streams_read_a_log_of_several_files(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/actions.parquet").repartition(3).write.parquet(f"{scratch}/actions.parquet")
    for stream in (runs.action_stream_ingest, runs.stream_user_sku_counts):
        assert rows_of(stream(spark, scratch)) == rows_of(stream(spark, sf001))


def test_coverage_grows_with_the_lookback(spark, sf001):
    t = Tables(spark, sf001)
    rows = evaluation.candidate_coverage(t.actions, t.products, runs.E).orderBy("lookback_days").collect()
    assert [r.lookback_days for r in rows] == list(range(1, 31))
    assert all(a <= b for x, y in zip(rows, rows[1:]) for a, b in zip(x, y))
    assert rows[19].candidates == runs.candidate_pairs(spark, sf001).count()
    assert rows[19].positives == runs.candidate_labels(spark, sf001).agg(F.sum("label")).first()[0]
