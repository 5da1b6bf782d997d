"""Joins with a key that holds a large part of the rows."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators import wide_counts


@pytest.fixture()
def plain_joins(spark):
    """No broadcasts and no adaptive splitting, so that tasks show how rows are dealt."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_parts_of_wide_counts_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(wide_counts, "ROWS_AT_ONCE", 100)
    rows = spark.range(1000).select(F.col("id").alias("user_id"), F.lit(1).alias("sku_id"))
    assert wide_counts.dealt(rows, ["user_id", "sku_id"]).rdd.getNumPartitions() == 11
