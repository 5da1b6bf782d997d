"""Action counts per pair and day, kept between runs and extended by deliveries.

Every windowed feature is a sum over days, so the raw log is needed once: a delivery
of actions is summed per user, product, day and type, and these sums are stored
under the delivery's name. Tables for a new cutoff read the stored sums of all
deliveries. Late actions carry their own day and so count where they belong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.calendar import (ACTION_TYPES, CATE_TRAILING_DAYS, CONVERSION_TYPES, PURCHASE, USER_SKU_TRAILING_DAYS,
                               Calendar, shift)
from cartcast.functions.expressions import date_literal, safe_ratio
from cartcast.operators.wide_counts import dealt
from cartcast.sources.feature_store import path_exists


class DailySums:
    """The sums of all deliveries taken in under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def take_in(self, delivery: str, actions: DataFrame) -> bool:
        """Add a delivery of actions. One whose name is known already is ignored,
        and so are rows without a time, which are in no window."""
        path = f"{self.root}/delivery={delivery}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return False
        # Decay counts whole days back from midnight, so an action at midnight is a day older than the rest of its day.
        midnight = F.col("action_time") == F.date_trunc("day", "action_time").cast("timestamp_ntz")
        (actions.where("action_time IS NOT NULL")
         .groupBy("user_id", "sku_id", F.to_date("action_time").alias("day"), midnight.alias("midnight"))
         .agg(*[F.count_if(F.col("type") == k).alias(f"n{k}") for k in ACTION_TYPES])
         .write.mode("overwrite").parquet(path))
        return True

    def read(self, start, end) -> DataFrame:
        """The sums of all deliveries for ``start <= day < end``."""
        stored = self.spark.read.option("basePath", self.root).parquet(f"{self.root}/delivery=*")
        return stored.where((F.col("day") >= date_literal(start)) & (F.col("day") < date_literal(end)))


def _since(day, k: int) -> Column:
    return F.sum(F.when(F.col("day") >= date_literal(day), F.col(f"n{k}")).otherwise(0))


def _any(columns: list[str]) -> Column:
    return sum((F.col(c) for c in columns), F.lit(0)) > 0


def refreshed_features(sums: DailySums, products: DataFrame, cal: Calendar) -> dict[str, DataFrame]:
    """The action features of one cutoff from stored sums: the same rows as
    computing them from the whole log."""
    e = cal.cutoff
    pair = ["user_id", "sku_id"]
    trailing = dealt(sums.read(shift(e, -max(USER_SKU_TRAILING_DAYS)), e), pair).groupBy(*pair).agg(
        *[_since(shift(e, -d), k).alias(f"us_a{k}_{d}d") for d in USER_SKU_TRAILING_DAYS for k in ACTION_TYPES])

    # One row per pair before the catalogue is joined, as in the other category features.
    age = F.date_diff(date_literal(e), "day") - F.when(F.col("midnight"), 0).otherwise(1)
    windows = [("all", cal.feature_start), *[(f"{d}d", shift(e, -d)) for d in CATE_TRAILING_DAYS]]
    counts = [f"uc_a{k}_{name}" for name, _ in windows for k in ACTION_TYPES]
    weights = [f"weights_action_{k}" for k in ACTION_TYPES]
    in_base = F.col("day") >= date_literal(cal.feature_start)
    pairs = dealt(sums.read(min(start for _, start in windows), e), pair).groupBy(*pair).agg(
        *[_since(start, k).alias(f"uc_a{k}_{name}") for name, start in windows for k in ACTION_TYPES],
        *[F.sum(F.when(in_base, F.col(f"n{k}") * F.exp(-age.cast("double"))).otherwise(0.0)).alias(f"weights_action_{k}") for k in ACTION_TYPES])
    known = pairs.join(products.select("sku_id", "cate", "shop_id").where("cate IS NOT NULL"), "sku_id")
    base = [f"uc_a{k}_all" for k in ACTION_TYPES]
    user_cate = known.groupBy("user_id", "cate").agg(*[F.sum(c).alias(c) for c in counts]).where(_any(base))
    decayed = known.where(F.col("shop_id").isNotNull() & _any(base)).groupBy("user_id", "cate", "shop_id").agg(*[F.sum(c).alias(c) for c in weights])

    def conversion(key: str, prefix: str) -> DataFrame:
        counted = sums.read(cal.history_start, e).groupBy(key).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in ACTION_TYPES])
        return counted.select(key, *[safe_ratio(F.col(f"n{PURCHASE}"), F.col(f"n{k}")).alias(f"{prefix}_action_{k}_ratio") for k in CONVERSION_TYPES])

    return {"user_sku_trailing": trailing, "user_cate_trailing": user_cate, "decayed_activity": decayed,
            "user_conversion": conversion("user_id", "user"), "sku_conversion": conversion("sku_id", "product")}


def table_changes(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """One row: rows of both tables, keys that only one of them has, and keys whose
    values differ (null equals null, floats by more than one part in 10^9)."""
    keys = [c for c in new.columns if c in ("user_id", "sku_id", "cate", "shop_id")]
    values = [c for c in new.columns if c not in keys]

    def differs(c: str) -> Column:
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(True))

    both = old.select(*keys, F.struct(*values).alias("o")).join(new.select(*keys, F.struct(*values).alias("n")), keys, "full")
    changed = F.lit(False)
    for c in values:
        changed = changed | differs(c)
    had, has = F.col("o").isNotNull(), F.col("n").isNotNull()
    return both.agg(F.count_if(had).alias("rows_before"), F.count_if(has).alias("rows_after"), F.count_if(has & ~had).alias("added_rows"),
                    F.count_if(had & ~has).alias("removed_rows"), F.count_if(had & has & changed).alias("changed_rows")).select(
        F.lit(name).alias("feature_name"), "*")


def refresh_features(sums: DailySums, products: DataFrame, cal: Calendar, folder: str) -> dict[str, DataFrame]:
    """Write the features of one cutoff under ``folder`` and return the written tables."""
    out = {}
    for name, table in refreshed_features(sums, products, cal).items():
        table.write.mode("overwrite").parquet(f"{folder}/{cal.cutoff}/{name}")
        out[name] = sums.spark.read.parquet(f"{folder}/{cal.cutoff}/{name}")
    return out
