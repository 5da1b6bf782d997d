"""Joins of wide rows keep their parts small, whatever the stored size says."""

from pyspark.sql import functions as F

from cartcast.operators import wide_counts


def test_many_rows_are_dealt_by_number_and_not_broadcast(spark, monkeypatch):
    rows = spark.range(100).select((F.col("id") % 40).alias("k"), "id")
    table = spark.range(30).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    few = wide_counts.left_join(rows, table, ["k"], 100)
    monkeypatch.setattr(wide_counts, "ROWS_AT_ONCE", 5)
    many = wide_counts.left_join(rows, table, ["k"], 100)
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str) and many.count() == 100
    assert "BroadcastHashJoin" not in many._jdf.queryExecution().executedPlan().toString()
    assert many.rdd.getNumPartitions() == 21
