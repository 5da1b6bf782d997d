"""Exact distinct users over any span of days, from the days each user was active.

Distinct counts of single days can't be added up. But a user counts in a window of n
days exactly when their last active day is less than n days old, so an active day
stands for itself and the following days up to the next active one, at most n. Every
day of every user is moved once, however many windows are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.calendar import PURCHASE
from cartcast.functions.expressions import date_literal


def daily_users(actions: DataFrame, products: DataFrame, longest: int = 30) -> DataFrame:
    """How many users were active (``kind`` 'active') or buying ('buyers') per category
    and day, by the days until they next were: cate, day, kind, lasts, n. ``lasts`` is at
    most ``longest``, also for users who never return. Actions without a time or on skus
    missing from ``products`` are left out."""
    days = (actions.where("action_time IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id", "sku_id", F.to_date("action_time").alias("day"))
            .agg(F.bool_or(F.col("type") == PURCHASE).alias("bought")))
    # Dealt by user and category, a user's days need no further exchange.
    of_cate = (days.join(products.select("sku_id", "cate"), "sku_id").repartition("user_id", "cate")
               .groupBy("user_id", "cate", "day").agg(F.bool_or("bought").alias("bought")))
    kinds = F.explode(F.when(F.col("bought"), F.array(F.lit("active"), F.lit("buyers"))).otherwise(F.array(F.lit("active")))).alias("kind")
    following = F.lead("day").over(Window.partitionBy("user_id", "cate", "kind").orderBy("day"))
    lasts = F.least(F.date_diff(following, "day"), F.lit(longest)).alias("lasts")  # a null is passed over
    return of_cate.select("user_id", "cate", "day", kinds).select("cate", "day", "kind", lasts).groupBy("cate", "day", "kind", "lasts").agg(F.count("*").alias("n"))


def users_in_window(daily: DataFrame, days: int) -> DataFrame:
    """Per category, day and kind the distinct users of the ``days`` days that end
    with it: cate, day, kind, n. Days without any have no row."""
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", F.least("lasts", F.lit(days)) - 1))).alias("day")
    return daily.select("cate", ends, "kind", "n").groupBy("cate", "day", "kind").agg(F.sum("n").alias("n"))


def active_user_trend(daily: DataFrame, products: DataFrame, first, last, windows=(1, 7, 30)) -> DataFrame:
    """For every category of ``products`` and every day from ``first`` to ``last``,
    distinct active and buying users in each window that ends with the day. No window
    may be longer than the ``longest`` that ``daily`` was counted for."""
    grid = products.select("cate").distinct().select(F.explode(F.sequence(date_literal(first), date_literal(last))).alias("day"), "cate")
    out = grid
    for n in windows:
        counted = users_in_window(daily, n).groupBy("cate", "day").agg(
            *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(f"{kind}_{n}d") for kind in ("active", "buyers")])
        out = out.join(counted, ["cate", "day"], "left")
    names = [f"{kind}_{n}d" for kind in ("active", "buyers") for n in windows]
    return out.select("day", "cate", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])
