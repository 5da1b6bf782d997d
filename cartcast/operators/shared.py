"""All action-log features of one matrix from a single scan.

Every action feature of the matrix is a sum over actions, so all of them can
be summed first per ``(user_id, sku_id)`` in one pass over
the span that any of them needs and then re-summed to the user, sku, user x
category and user x category x shop grains. The log is read and shuffled
once instead of once per feature table; each later grain starts from one row
per pair, and the catalogue join sees pairs, not actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.calendar import (ACTION_TYPES, CATE_TRAILING_DAYS, CONVERSION_TYPES, PURCHASE,
                               USER_SKU_TRAILING_DAYS, Calendar, as_date, shift)
from cartcast.functions.expressions import decay_weight, in_window, safe_ratio, ts_literal
from cartcast.operators.heavy_keys import heavy_keys, spread_join
from cartcast.operators.stable import stabilize
from cartcast.operators.wide_counts import ROWS_AT_ONCE, dealt, left_join


def _since(day) -> Column:
    return F.col("action_time") >= ts_literal(day)


def _pair_days() -> list[int]:
    return sorted(set(USER_SKU_TRAILING_DAYS) | set(CATE_TRAILING_DAYS))


def pair_activity(actions: DataFrame, cal: Calendar) -> DataFrame:
    """One row per pair active between the earliest date that any window needs
    and the end of the label week, with every per-pair sum the matrix needs."""
    e = cal.cutoff
    before = F.col("action_time") < ts_literal(e)
    base = _since(cal.feature_start) & before
    earliest = min(as_date(cal.history_start), as_date(cal.feature_start), as_date(cal.candidate_start),
                   shift(e, -max(_pair_days())))
    typ = F.col("type")
    aggs = [F.count_if(_since(cal.candidate_start) & before).alias("_candidate"),
            F.count_if((typ == PURCHASE) & in_window(e, cal.label_end)).alias("_bought"),
            F.count_if(base).alias("_base")]
    aggs += [F.count_if((typ == k) & _since(cal.history_start) & before).alias(f"_h{k}") for k in ACTION_TYPES]
    # Pair-level counts over [e - d, e) for every length either grain needs;
    # a length shared by both grains is counted once.
    for d in _pair_days():
        aggs += [F.count_if((typ == k) & _since(shift(e, -d)) & before).alias(f"_a{k}_{d}d")
                 for k in ACTION_TYPES]
    aggs += [F.count_if((typ == k) & base).alias(f"_a{k}_all") for k in ACTION_TYPES]
    weight = decay_weight(e)
    aggs += [F.sum(F.when((typ == k) & base, weight)).alias(f"weights_action_{k}") for k in ACTION_TYPES]
    scan = actions.where(in_window(earliest, cal.label_end))
    return dealt(scan.select("user_id", "sku_id", "action_time", "type"), ["user_id", "sku_id"]).groupBy("user_id", "sku_id").agg(*aggs)


def shared_feature_tables(actions: DataFrame, products: DataFrame, cal: Calendar,
                          on_zero: float | None = None) -> dict[str, DataFrame]:
    """The action-derived tables of :func:`cartcast.operators.matrix.feature_tables`,
    all computed from :func:`pair_activity`. A conversion ratio ``x / 0`` is
    ``on_zero``.

    The pair aggregate is materialized once (checkpointed): each consumer
    needs different columns of it, so without materializing, column pruning
    would give every consumer its own aggregate and its own scan of the log."""
    pairs = stabilize(pair_activity(actions, cal))
    # A catalogue is many times larger in memory than stored, and each broadcast of it fills the
    # driver's memory twice. So only its number of products tells whether it may be broadcast.
    large = products.count() > ROWS_AT_ONCE
    if large:
        products = products.hint("merge")
    catalogue = products.select("sku_id", "cate", "shop_id").where(F.col("cate").isNotNull())

    bought = (pairs.where(F.col("_bought") > 0).select("user_id", "sku_id")
              .join(products.select("sku_id"), "sku_id", "left_semi").withColumn("_b", F.lit(1)))
    # Stored counts are mostly zeros and take few bytes, so one file split has very many pairs.
    n_pairs = pairs.count()
    labels = (left_join(pairs.where(F.col("_candidate") > 0).select("user_id", "sku_id"), bought, ["user_id", "sku_id"], n_pairs)
              .select("user_id", "sku_id", F.coalesce("_b", F.lit(0)).cast("int").alias("label")))

    longest = max(USER_SKU_TRAILING_DAYS)
    trailing = (pairs.where(sum((F.col(f"_a{k}_{longest}d") for k in ACTION_TYPES), F.lit(0)) > 0)
                .select("user_id", "sku_id", *[F.col(f"_a{k}_{d}d").alias(f"us_a{k}_{d}d")
                                               for d in USER_SKU_TRAILING_DAYS for k in ACTION_TYPES]))

    def conversion(key: str, prefix: str) -> DataFrame:
        sums = (pairs.where(sum((F.col(f"_h{k}") for k in ACTION_TYPES), F.lit(0)) > 0)
                .groupBy(key).agg(*[F.sum(f"_h{k}").alias(f"_h{k}") for k in ACTION_TYPES]))
        return sums.select(key, *[safe_ratio(F.col(f"_h{PURCHASE}"), F.col(f"_h{k}"), on_zero)
                                  .alias(f"{prefix}_action_{k}_ratio") for k in CONVERSION_TYPES])

    uc_cols = [(f"_a{k}_all", f"uc_a{k}_all") for k in ACTION_TYPES] + \
              [(f"_a{k}_{d}d", f"uc_a{k}_{d}d") for d in CATE_TRAILING_DAYS for k in ACTION_TYPES]
    heavy = heavy_keys(stabilize(pairs.groupBy("sku_id").agg(F.count(F.lit(1)).alias("rows"))), "sku_id") if large else []

    def known(rows: DataFrame, columns: list[str]) -> DataFrame:
        """The ``columns`` of pairs whose sku has a category, with category and shop."""
        rows = rows.select("user_id", "sku_id", *columns)
        return spread_join(rows, catalogue, "sku_id", heavy, n_pairs).where(F.col("cate").isNotNull()) if large else rows.join(catalogue, "sku_id")

    user_cate = (dealt(known(pairs, [src for src, _ in uc_cols]), ["user_id", "cate"], n_pairs).groupBy("user_id", "cate").agg(*[F.sum(src).alias(dst) for src, dst in uc_cols])
                 .where(sum((F.col(f"uc_a{k}_all") for k in ACTION_TYPES), F.lit(0)) > 0))

    w_cols = [f"weights_action_{k}" for k in ACTION_TYPES]
    decayed = (dealt(known(pairs.where(F.col("_base") > 0), w_cols).where(F.col("shop_id").isNotNull()), ["user_id", "cate", "shop_id"], n_pairs)
               .groupBy("user_id", "cate", "shop_id")
               .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in w_cols]))

    return {
        "candidate_labels": labels,
        "user_sku_trailing": trailing,
        "user_conversion": conversion("user_id", "user"),
        "sku_conversion": conversion("sku_id", "product"),
        "user_cate_trailing": user_cate,
        "decayed_activity": decayed,
    }
