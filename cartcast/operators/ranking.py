"""Scored triples: roll-up, exact ranks, top k and candidate thresholds.

Exact ranks never use a window over the whole table (which runs in a single
task). The table is range-partitioned and sorted by ``orderBy``; each row gets
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits); per-partition row counts, one row per partition, give running
offsets; and rank = offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.stable import stabilize

TRIPLE_KEYS = ["user_id", "cate", "shop_id"]
_POSITION_BITS = 33


def score_order(score: str = "pred_prob") -> list[Column]:
    """Highest score first, ties by ascending user, category and shop."""
    return [F.col(score).desc_nulls_last(), *[F.col(k).asc() for k in TRIPLE_KEYS]]


def rollup_scores(scored_pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Sum sku-level ``pred_prob`` and ``label`` per ``(user_id, cate, shop_id)``
    of the sku; an unknown sku or null attribute counts as 0, so unknown skus
    form a ``(user_id, 0, 0)`` triple. Sums are never capped."""
    attrs = products.select("sku_id", "cate", "shop_id")
    joined = scored_pairs.join(attrs, "sku_id", "left")
    return (joined.groupBy("user_id",
                           F.coalesce("cate", F.lit(0)).cast("long").alias("cate"),
                           F.coalesce("shop_id", F.lit(0)).cast("long").alias("shop_id"))
            .agg(F.sum("label").cast("long").alias("label"),
                 F.sum("pred_prob").alias("pred_prob")))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order``, which must be a
    total order (end it with a unique key). Distributed: no single-task window."""
    ordered = stabilize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is small by construction.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    pos = F.col("_rid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + pos + 1).cast("long"))
            .drop("_rid", "_part", "_offset"))


def rank_scores(triples: DataFrame) -> DataFrame:
    """Triples numbered 1..n by summed score, highest first."""
    return global_rank(triples, score_order())


def top_k_scores(triples: DataFrame, k: int = 20001) -> DataFrame:
    """The best ``k`` triples with their ranks; exactly ``min(k, n)`` rows."""
    best = triples.orderBy(*score_order()).limit(k)
    # At most k rows remain, so ranking them in one window is bounded by k.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*score_order())).cast("long"))


def wanted_ranks(spark, n: int, groups: int) -> DataFrame:
    """For ``i`` in 1..groups-1, ``rank_i = max(1, floor(i * n / groups))``."""
    return spark.range(1, groups).select(
        F.col("id").cast("int").alias("i"),
        F.greatest(F.lit(1), F.floor(F.col("id") * F.lit(n) / F.lit(groups))).cast("long").alias("rank_i"))


def rank_thresholds(triples: DataFrame, groups: int = 1000) -> DataFrame:
    """Candidate thresholds: the summed score at evenly spaced ranks."""
    ranked = rank_scores(triples)
    n = ranked.count()
    if n == 0:
        return wanted_ranks(triples.sparkSession, 0, 1).withColumn("threshold", F.lit(None).cast("double"))
    wanted = wanted_ranks(triples.sparkSession, n, groups)
    # The wanted ranks number groups - 1 rows, a fixed bound, so they are broadcast.
    return (ranked.select(F.col("rank").alias("rank_i"), F.col("pred_prob").alias("threshold"))
            .join(F.broadcast(wanted), "rank_i")
            .select("i", "rank_i", "threshold"))


def approx_rank_thresholds(triples: DataFrame, groups: int = 1000,
                           relative_error: float = 0.0005) -> DataFrame:
    """Thresholds from approximate quantiles of the summed score: one
    aggregate pass whose rank error stays within ``relative_error * n``."""
    spark = triples.sparkSession
    n = triples.count()
    if n == 0:
        return spark.range(0).select(F.col("id").cast("int").alias("i"),
                                     F.lit(None).cast("double").alias("threshold"))
    ranks = [max(1, (i * n) // groups) for i in range(1, groups)]
    # Descending rank r sits at ascending position n - r + 1.
    fractions = [min(1.0, max(0.0, (n - r + 0.5) / n)) for r in ranks]
    accuracy = int(round(1.0 / relative_error))
    q = triples.agg(F.percentile_approx("pred_prob", fractions, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "threshold")).select(
        (F.col("pos") + 1).cast("int").alias("i"), "threshold")
