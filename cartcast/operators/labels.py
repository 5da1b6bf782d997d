"""Candidates, labels and the purchase truth of a label week.

Rows are learned at the ``(user, sku)`` grain: a candidate is a pair with any
action in the days before the cutoff, labelled by whether that user bought
that sku in the following week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.calendar import CANDIDATE_DAYS, LABEL_DAYS, PURCHASE, shift
from cartcast.functions.expressions import in_window, pair_key


def candidate_pairs(actions: DataFrame, cutoff, days: int = CANDIDATE_DAYS) -> DataFrame:
    """Distinct ``(user_id, sku_id)`` with an action in ``[cutoff - days, cutoff)``."""
    return (actions.where(in_window(shift(cutoff, -days), cutoff))
            .select("user_id", "sku_id").distinct())


def bought_pairs(actions: DataFrame, products: DataFrame, cutoff,
                 days: int = LABEL_DAYS) -> DataFrame:
    """Distinct pairs with a purchase of a catalogue sku in ``[cutoff, cutoff + days)``."""
    purchases = actions.where(in_window(cutoff, shift(cutoff, days)) & (F.col("type") == PURCHASE))
    return (purchases.select("user_id", "sku_id").distinct()
            .join(products.select("sku_id"), "sku_id", "left_semi"))


def candidate_labels(actions: DataFrame, products: DataFrame, cutoff,
                     candidate_days: int = CANDIDATE_DAYS, label_days: int = LABEL_DAYS) -> DataFrame:
    """Each candidate pair with ``label`` 1 when it bought in the label week,
    else 0. Purchases by non-candidates add no row; a purchase of an unknown
    sku gives 0."""
    bought = bought_pairs(actions, products, cutoff, label_days).withColumn("_bought", F.lit(1))
    return (candidate_pairs(actions, cutoff, candidate_days)
            .join(bought, ["user_id", "sku_id"], "left")
            .select("user_id", "sku_id", F.coalesce("_bought", F.lit(0)).cast("int").alias("label")))


def purchase_truth(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """One row per purchase of a catalogue sku in ``[start, end)``, as
    ``(user_id, cate, shop_id)``; nothing is deduplicated."""
    purchases = actions.where(in_window(start, end) & (F.col("type") == PURCHASE))
    return (purchases.select("user_id", "sku_id")
            .join(products.select("sku_id", "cate", "shop_id"), "sku_id", "inner")
            .select("user_id", "cate", "shop_id"))


def pair_keys(pairs: DataFrame) -> DataFrame:
    """Each pair with its text key ``'<user_id>-<sku_id>'``."""
    return pairs.select("user_id", "sku_id", pair_key().alias("pair_key"))
