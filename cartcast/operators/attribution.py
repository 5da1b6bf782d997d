"""Which page modules lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.calendar import PURCHASE
from cartcast.operators.features import action_window


def module_attribution(actions: DataFrame, start, end, *, hours: int = 480) -> DataFrame:
    """Touches and credited purchases of every page module in ``[start, end)``.

    A touch is any action but a purchase. A purchase credits the user's latest
    earlier touch of the same sku, if that is at most ``hours`` old; touches at
    the same instant share the credit equally. Repeated rows each count, and
    touches without a module make a row of their own.

    Rows are first added up per user, sku, instant and module. One window then
    carries the latest touches to each purchase, so the log is read once and
    never joined with itself.
    """
    instant = ["user_id", "sku_id", "action_time"]
    bought = F.col("type") == PURCHASE
    added = action_window(actions, start, end).groupBy(*instant, "module_id").agg(
        F.count_if(~bought).alias("touches"), F.count_if(bought).alias("purchases"))
    moments = added.groupBy(*instant).agg(
        F.sum("touches").alias("touches"), F.sum("purchases").alias("purchases"),
        F.collect_list(F.when(F.col("touches") > 0, F.struct("module_id", "touches"))).alias("modules"))

    before = Window.partitionBy("user_id", "sku_id").orderBy("action_time").rowsBetween(Window.unboundedPreceding, -1)
    touched = F.when(F.col("touches") > 0, F.struct("action_time", "touches", "modules"))
    moments = moments.withColumn("latest", F.last(touched, ignorenulls=True).over(before))
    recent = F.col("latest.action_time") >= F.col("action_time") - F.make_dt_interval(hours=F.lit(hours))

    own = F.transform("modules", lambda m: F.struct(
        m["module_id"].alias("module_id"), m["touches"].alias("touches"), F.lit(0.0).alias("purchases")))
    credited = F.transform("latest.modules", lambda m: F.struct(
        m["module_id"].alias("module_id"), F.lit(0).cast("bigint").alias("touches"),
        (F.col("purchases") * m["touches"] / F.col("latest.touches")).alias("purchases")))
    parts = F.when((F.col("purchases") > 0) & recent, F.concat(own, credited)).otherwise(own)
    return moments.select(F.inline(parts)).groupBy("module_id").agg(
        F.sum("touches").alias("touches"), F.sum("purchases").alias("purchases"))
