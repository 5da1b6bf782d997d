"""Typed access to the four input tables.

Each reader applies the declared schema by column name, so the physical
column order of a file does not matter, and keeps the plan lazy so that
Catalyst can push window predicates and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType,
                               StructField, StructType, TimestampNTZType)

ACTIONS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("sku_id", LongType()),
    StructField("action_time", TimestampNTZType()),
    StructField("module_id", LongType()),
    StructField("type", IntegerType()),
])

PRODUCTS_SCHEMA = StructType([
    StructField("sku_id", LongType()),
    StructField("brand", LongType()),
    StructField("shop_id", LongType()),
    StructField("cate", LongType()),
    StructField("market_time", DateType()),
])

USERS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("age", IntegerType()),
    StructField("sex", IntegerType()),
    StructField("user_reg_tm", DateType()),
    StructField("user_lv_cd", IntegerType()),
    StructField("city_level", IntegerType()),
    StructField("province", IntegerType()),
    StructField("city", IntegerType()),
    StructField("county", IntegerType()),
])

COMMENTS_SCHEMA = StructType([
    StructField("dt", DateType()),
    StructField("sku_id", LongType()),
    StructField("comments", LongType()),
    StructField("good_comments", LongType()),
    StructField("bad_comments", LongType()),
])

SCHEMAS = {
    "actions": ACTIONS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "users": USERS_SCHEMA,
    "comments": COMMENTS_SCHEMA,
}



def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    A column the source lacks becomes a typed null, so a reader never depends
    on the file's column order or on optional columns.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``path`` in ``fmt`` ('parquet' or 'csv')."""
    schema = SCHEMAS[name]
    if fmt == "csv":
        raw = read_csv(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return apply_schema(raw, schema)


def read_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comma-separated files with a header; values stay text until the
    declared schema is applied by name."""
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", False).csv(path))


class Tables:
    """The four inputs of one data set, read lazily from a folder that holds
    ``actions``, ``products``, ``users`` and ``comments``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix if suffix is not None else f".{fmt}"
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name, self.fmt)
        return self._cache[name]

    @property
    def actions(self) -> DataFrame:
        return self._get("actions")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def users(self) -> DataFrame:
        return self._get("users")

    @property
    def comments(self) -> DataFrame:
        return self._get("comments")

    def input_version(self, *names: str) -> str:
        """A version tag for the inputs: path, length and modification time of
        the files that back the named tables, all four by default, so a replaced
        file changes it."""
        paths = [self.path(name) for name in names or SCHEMAS]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        return f"{row[0]}-{(row[1] or 0) & (1 << 64) - 1:016x}"
