"""Shares of a parent total: a child count divided by the sum over its parent.

Each share aggregates the parent total with a ``groupBy`` and joins it back on
the parent key instead of using a window partitioned by the parent, so a hot
parent (the flash-sale sku, the heaviest user) is summed by partial
aggregation, and its rows stay spread over all tasks in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.calendar import ACTION_TYPES
from cartcast.functions.expressions import safe_ratio
from cartcast.operators.features import action_window, user_sku_counts
from cartcast.operators.heavy_keys import heavy_keys, spread_join
from cartcast.operators.stable import stabilize


def _totals(counts: DataFrame, keys) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(f"action_{k}").alias(f"_t{k}") for k in ACTION_TYPES])


def _ratios(df: DataFrame, name) -> list:
    return [safe_ratio(F.col(f"action_{k}"), F.col(f"_t{k}")).alias(name(k)) for k in ACTION_TYPES]


def _share_of(pairs: DataFrame, key: str, name) -> DataFrame:
    """Each pair's counts over the totals of its ``key``, whose heavy values are
    known from the totals."""
    totals = stabilize(pairs.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"action_{k}").alias(f"_t{k}") for k in ACTION_TYPES]))
    joined = spread_join(pairs, totals.drop("rows"), key, heavy_keys(totals, key))
    return joined.select("user_id", "sku_id", *_ratios(joined, name))


def share_of_user(actions: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, sku_id)``: the pair's count of each type over the user's
    count of that type, ``u{k}_z{k}_ratio``; null when the user has none."""
    return _share_of(user_sku_counts(actions, start, end), "user_id", lambda k: f"u{k}_z{k}_ratio")


def share_of_user_cate(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, sku_id)``: the pair's count over the user's count in
    the sku's own category, ``u{k}_c{k}_ratio``; null for unknown skus."""
    pairs = user_sku_counts(actions, start, end).join(
        products.select("sku_id", "cate"), "sku_id", "left")
    totals = _totals(pairs.where(F.col("cate").isNotNull()), ["user_id", "cate"])
    joined = pairs.join(totals, ["user_id", "cate"], "left")
    return joined.select("user_id", "sku_id", *_ratios(joined, lambda k: f"u{k}_c{k}_ratio"))


def share_of_sku(actions: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, sku_id)``: the pair's count over the sku's count across
    all users, ``u{k}_p{k}_ratio``; null when the sku has none of that type."""
    return _share_of(user_sku_counts(actions, start, end), "sku_id", lambda k: f"u{k}_p{k}_ratio")


def sku_share_of_cate(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """For every catalogue sku: its count of each type over its category's
    count, ``p{k}_c{k}_ratio``; null when the sku has no action in the window
    or its category has none of that type."""
    window = action_window(actions, start, end)
    sku_counts = window.groupBy("sku_id").agg(
        *[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in ACTION_TYPES])
    catalogue = products.select("sku_id", "cate")
    known = sku_counts.join(catalogue.where(F.col("cate").isNotNull()), "sku_id", "inner")
    cate_totals = _totals(known, ["cate"])
    joined = (catalogue.join(sku_counts, "sku_id", "left")
              .join(cate_totals, "cate", "left"))
    return joined.select("sku_id", "cate", *_ratios(joined, lambda k: f"p{k}_c{k}_ratio"))
