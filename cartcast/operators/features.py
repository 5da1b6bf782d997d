"""Windowed action counts, decayed activity, conversion ratios and comment rates.

Every count is a conditional aggregate (``count_if``) in one ``groupBy``, so a
grain with many windows reads the log once and the partial aggregation runs
map-side before the shuffle. Category and shop grains aggregate at the
``(user, sku)`` or ``sku`` grain first and join the catalogue afterwards, so
the join sees one row per sku instead of one per action: the flash-sale sku
that holds a tenth of the log arrives at the join as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.calendar import (ACTION_TYPES, CATE_TRAILING_DAYS, CONVERSION_TYPES,
                               PURCHASE, USER_SKU_TRAILING_DAYS, as_date, shift)
from cartcast.functions.expressions import (action_indicator_columns, decay_weight,
                                            in_date_window, in_window, safe_ratio,
                                            ts_literal)
from cartcast.operators.wide_counts import dealt

ACTION_COLUMNS = ["user_id", "sku_id", "action_time", "module_id", "type"]


# --- projections -----------------------------------------------------------

def action_window(actions: DataFrame, start, end) -> DataFrame:
    """Actions with ``start <= action_time < end``, all columns, repeats kept. Of a
    log stored by ``action_date``, only the days of the window are read."""
    if "action_date" in actions.columns:
        actions = actions.where(in_date_window(start, end, "action_date"))
    return actions.where(in_window(start, end))


def with_action_indicators(actions: DataFrame, types=ACTION_TYPES) -> DataFrame:
    """Every action row with ``action_1`` .. ``action_5`` 0/1 columns."""
    return actions.select("*", *action_indicator_columns(types))


def product_attributes(products: DataFrame) -> DataFrame:
    return products.select("sku_id", "brand", "shop_id", "cate")


def enrich_actions(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of actions to the catalogue: unknown skus keep null brand,
    shop and category. One output row per action row."""
    return actions.join(product_attributes(products), "sku_id", "left").select(
        *ACTION_COLUMNS, "brand", "shop_id", "cate")


# --- conditional counts ----------------------------------------------------

def _type_counts(types=ACTION_TYPES, prefix: str = "action_", cond: Column | None = None,
                 suffix: str = "") -> list[tuple[str, Column]]:
    specs = []
    for k in types:
        c = F.col("type") == k
        if cond is not None:
            c = c & cond
        specs.append((f"{prefix}{k}{suffix}", c))
    return specs


def _aggregate(df: DataFrame, keys: Sequence[str], specs) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.count_if(c).alias(n) for n, c in specs])


def _through_products(actions: DataFrame, products: DataFrame, keys: Sequence[str],
                      specs, attrs: Sequence[str], having: Column | None = None,
                      sum_kind: str = "count") -> DataFrame:
    """Aggregate at the sku grain (with the non-catalogue keys), attach the
    catalogue attributes ``attrs`` by an inner join that drops unknown skus and
    null attributes, then sum up to ``keys``."""
    pre_keys = [k for k in keys if k not in attrs] + ["sku_id"]
    if sum_kind == "count":
        pre = _aggregate(actions, pre_keys, specs)
    else:
        pre = actions.groupBy(*pre_keys).agg(*[F.sum(c).alias(n) for n, c in specs])
    dim = products.select("sku_id", *attrs)
    for a in attrs:
        dim = dim.where(F.col(a).isNotNull())
    joined = pre.join(dim, "sku_id", "inner")
    out = joined.groupBy(*keys).agg(*[F.sum(n).alias(n) for n, _ in specs])
    if having is not None:
        out = out.where(having)
    return out


def user_sku_counts(actions: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, sku_id)`` with an action in ``[start, end)``, the count
    of each action type. Unknown skus and users are kept."""
    return _aggregate(action_window(actions, start, end), ["user_id", "sku_id"], _type_counts())


def cate_counts(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Per category, the count of each action type in ``[start, end)``;
    actions on skus missing from the catalogue are left out."""
    return _through_products(action_window(actions, start, end), products, ["cate"],
                             _type_counts(), ["cate"])


def user_cate_counts(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, cate)``, the count of each action type in ``[start, end)``."""
    return _through_products(action_window(actions, start, end), products,
                             ["user_id", "cate"], _type_counts(), ["cate"])


# --- decay -----------------------------------------------------------------

def decay_weights(actions: DataFrame, start, end) -> DataFrame:
    """Each action in the window with ``weight = exp(-whole days to end)``."""
    return action_window(actions, start, end).select(
        "user_id", "sku_id", "action_time", "type", decay_weight(end).alias("weight"))


def decayed_activity(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Per ``(user_id, cate, shop_id)``, the decayed weight of each action type
    summed over ``[start, end)``; skus without catalogue cate or shop are left
    out."""
    weighted = action_window(actions, start, end).withColumn("_w", decay_weight(end))
    specs = [(f"weights_action_{k}", F.when(F.col("type") == k, F.col("_w")).otherwise(0.0))
             for k in ACTION_TYPES]
    return _through_products(weighted, products, ["user_id", "cate", "shop_id"], specs,
                             ["cate", "shop_id"], sum_kind="sum")


# --- comments and conversion ----------------------------------------------

def comment_rates(comments: DataFrame, start, end) -> DataFrame:
    """Per sku over ``start <= dt < end``: summed comments, good and bad
    comments, and the good and bad shares as ratios of the sums (null when
    there are no comments). Every row counts, re-crawls included."""
    sums = (comments.where(in_date_window(start, end))
            .groupBy("sku_id")
            .agg(F.coalesce(F.sum("comments"), F.lit(0)).cast("long").alias("comments"),
                 F.coalesce(F.sum("good_comments"), F.lit(0)).cast("long").alias("good_comments"),
                 F.coalesce(F.sum("bad_comments"), F.lit(0)).cast("long").alias("bad_comments")))
    return sums.select("*",
                       safe_ratio(F.col("good_comments"), F.col("comments")).alias("good_comments_rate"),
                       safe_ratio(F.col("bad_comments"), F.col("comments")).alias("bad_comments_rate"))


def _conversion(actions: DataFrame, key: str, prefix: str, start, end, on_zero=None) -> DataFrame:
    counts = _aggregate(action_window(actions, start, end), [key], _type_counts(prefix="_n"))
    return counts.select(key, *[
        safe_ratio(F.col(f"_n{PURCHASE}"), F.col(f"_n{k}"), on_zero).alias(f"{prefix}_action_{k}_ratio")
        for k in CONVERSION_TYPES])


def user_conversion(actions: DataFrame, start, end, on_zero=None) -> DataFrame:
    """Per user, purchases per view, follow, comment and cart add in
    ``[start, end)``; null where the user has none of that type."""
    return _conversion(actions, "user_id", "user", start, end, on_zero)


def sku_conversion(actions: DataFrame, start, end, on_zero=None) -> DataFrame:
    """Per sku, purchases per view, follow, comment and cart add."""
    return _conversion(actions, "sku_id", "product", start, end, on_zero)


# --- trailing windows ------------------------------------------------------

def user_sku_trailing(actions: DataFrame, end, days: Iterable[int] = USER_SKU_TRAILING_DAYS,
                      prefix: str = "us") -> DataFrame:
    """Per ``(user_id, sku_id)`` active in the longest window, counts of each
    type over ``[end - d, end)`` for every ``d``, from a single scan."""
    days = sorted(days)
    specs = []
    for d in days:
        lo = F.col("action_time") >= ts_literal(shift(end, -d))
        specs += _type_counts(prefix=f"{prefix}_a", cond=lo, suffix=f"_{d}d")
    rows = action_window(actions, shift(end, -days[-1]), end).select("user_id", "sku_id", "action_time", "type")
    return _aggregate(dealt(rows, ["user_id", "sku_id"]), ["user_id", "sku_id"], specs)


def _cate_trailing_specs(start, end, days, prefix):
    specs = _type_counts(prefix=f"{prefix}_a", cond=F.col("action_time") >= ts_literal(start),
                         suffix="_all")
    for d in days:
        lo = F.col("action_time") >= ts_literal(shift(end, -d))
        specs += _type_counts(prefix=f"{prefix}_a", cond=lo, suffix=f"_{d}d")
    return specs


def _scan_start(start, end, days):
    return min(as_date(start), shift(end, -max(days)))


def cate_trailing(actions: DataFrame, products: DataFrame, start, end,
                  days: Iterable[int] = CATE_TRAILING_DAYS) -> DataFrame:
    """Per category active in ``[start, end)``: counts of each type in that base
    window (``cate_a{k}_all``) and in ``[end - d, end)`` for every ``d``, not
    clipped to ``start``."""
    days = list(days)
    specs = _cate_trailing_specs(start, end, days, "cate")
    active = sum((F.col(f"cate_a{k}_all") for k in ACTION_TYPES), F.lit(0)) > 0
    return _through_products(action_window(actions, _scan_start(start, end, days), end),
                             products, ["cate"], specs, ["cate"], having=active)


def user_cate_trailing(actions: DataFrame, products: DataFrame, start, end,
                       days: Iterable[int] = CATE_TRAILING_DAYS) -> DataFrame:
    """Per ``(user_id, cate)`` active in ``[start, end)``: the same 35 counts
    as :func:`cate_trailing`, named ``uc_a{k}_all`` and ``uc_a{k}_{d}d``."""
    days = list(days)
    specs = _cate_trailing_specs(start, end, days, "uc")
    active = sum((F.col(f"uc_a{k}_all") for k in ACTION_TYPES), F.lit(0)) > 0
    rows = action_window(actions, _scan_start(start, end, days), end).select("user_id", "sku_id", "action_time", "type")
    return _through_products(dealt(rows, ["user_id", "sku_id"]),
                             products, ["user_id", "cate"], specs, ["cate"], having=active)


def trailing_columns(prefix: str, days, with_all: bool) -> list[str]:
    names = [f"{prefix}_a{k}_all" for k in ACTION_TYPES] if with_all else []
    for d in days:
        names += [f"{prefix}_a{k}_{d}d" for k in ACTION_TYPES]
    return names
