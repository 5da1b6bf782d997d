"""Materialized feature tables, keyed by name, parameters and input version.

A table is written once under a folder that encodes everything it depends
on; it is reused only when that folder holds a completed write (the
``_SUCCESS`` marker of the output committer). A changed parameter or input
version gives a new folder, and a run stopped midway recomputes only the
tables whose write never completed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str, input_version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.input_version = input_version
        self.built: list[str] = []

    def location(self, name: str, params: dict) -> str:
        key = json.dumps({"params": params, "input": self.input_version}, sort_keys=True, default=str)
        return f"{self.root}/{name}/{hashlib.sha1(key.encode()).hexdigest()[:20]}"

    def is_complete(self, name: str, params: dict) -> bool:
        return path_exists(self.spark, self.location(name, params) + "/_SUCCESS")

    def get_or_build(self, name: str, params: dict, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, written first if no completed copy exists."""
        path = self.location(name, params)
        if not path_exists(self.spark, path + "/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
            self.built.append(name)
        return self.spark.read.parquet(path)
