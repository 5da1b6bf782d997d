"""Evaluation of scored triples against a week's purchases.

Predictions are judged at two grains: ``(user_id, cate)`` pairs, a pair being
selected once any of its triples is (its score is the maximum over its
shops), and ``(user_id, cate, shop_id)`` triples. ``N`` counts distinct
selected keys, ``TP`` those present in the truth and ``T`` the truth's raw row
count, so ``precision = TP / N`` and ``recall = TP / T``.

The weighted score is ``0.4 * 3TP_pair / (2N_pair + T) + 0.6 * 5TP_triple /
(2N_triple + 3T)``, the F-scores written in counts so that a grain without hits
scores 0 instead of dividing by zero.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.calendar import LABEL_DAYS, shift
from cartcast.functions.expressions import in_window, ts_literal
from cartcast.operators.labels import bought_pairs, purchase_truth
from cartcast.operators.ranking import TRIPLE_KEYS
from cartcast.operators.stable import stabilize

PAIR_KEYS = ["user_id", "cate"]
GRAINS = ("user_cate", "user_cate_shop")
PAIR_WEIGHT, TRIPLE_WEIGHT = 0.4, 0.6


def check_grains(grains) -> tuple[str, ...]:
    grains = tuple(grains)
    for g in grains:
        if g not in GRAINS:
            raise ValueError(f"unknown grain {g!r}; expected one of {GRAINS}")
    return grains


def flagged_keys(triples: DataFrame, truth: DataFrame) -> DataFrame:
    """Distinct predicted keys of both grains with their score and a hit flag:
    ``grain, user_id, cate, shop_id, pred_prob, hit``. Pair keys carry a null
    shop and the best score over their shops."""
    hit_triples = truth.select(*TRIPLE_KEYS).distinct().withColumn("hit", F.lit(True))
    hit_pairs = truth.select(*PAIR_KEYS).distinct().withColumn("hit", F.lit(True))
    trip = (triples.groupBy(*TRIPLE_KEYS).agg(F.max("pred_prob").alias("pred_prob"))
            .join(hit_triples, TRIPLE_KEYS, "left")
            .select(F.lit("user_cate_shop").alias("grain"), *TRIPLE_KEYS, "pred_prob",
                    F.coalesce("hit", F.lit(False)).alias("hit")))
    pair = (triples.groupBy(*PAIR_KEYS).agg(F.max("pred_prob").alias("pred_prob"))
            .join(hit_pairs, PAIR_KEYS, "left")
            .select(F.lit("user_cate").alias("grain"), *PAIR_KEYS,
                    F.lit(None).cast("long").alias("shop_id"), "pred_prob",
                    F.coalesce("hit", F.lit(False)).alias("hit")))
    return pair.unionByName(trip)


def f_terms(n_pair: Column, tp_pair: Column, n_triple: Column, tp_triple: Column,
            truth_rows: Column) -> tuple[Column, Column, Column]:
    """``(f_pair, f_triple, score)`` from counts; a term without hits is 0."""
    f_pair = F.when(tp_pair > 0, 3.0 * tp_pair / (2.0 * n_pair + truth_rows)).otherwise(0.0)
    f_triple = F.when(tp_triple > 0, 5.0 * tp_triple / (2.0 * n_triple + 3.0 * truth_rows)).otherwise(0.0)
    return f_pair, f_triple, PAIR_WEIGHT * f_pair + TRIPLE_WEIGHT * f_triple


def counts_at_threshold(triples: DataFrame, truth: DataFrame, threshold: float) -> DataFrame:
    """One row: ``n_pair, tp_pair, n_triple, tp_triple, truth_rows`` at ``threshold``,
    from one aggregate over the flagged keys and the truth rows."""
    keys = flagged_keys(triples, truth).select(
        "grain", (F.col("pred_prob") >= F.lit(float(threshold))).alias("sel"), "hit")
    rows = truth.select(F.lit("truth").alias("grain"), F.lit(False).alias("sel"),
                        F.lit(False).alias("hit"))
    both = keys.unionByName(rows)
    g, sel, hit = F.col("grain"), F.col("sel"), F.col("hit")
    return both.agg(
        F.count_if((g == "user_cate") & sel).alias("n_pair"),
        F.count_if((g == "user_cate") & sel & hit).alias("tp_pair"),
        F.count_if((g == "user_cate_shop") & sel).alias("n_triple"),
        F.count_if((g == "user_cate_shop") & sel & hit).alias("tp_triple"),
        F.count_if(g == "truth").alias("truth_rows"))


def weighted_f_score(triples: DataFrame, truth: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The weighted F-score of the triples selected at ``threshold``, with its parts."""
    c = counts_at_threshold(triples, truth, threshold)
    f_pair, f_triple, score = f_terms(F.col("n_pair"), F.col("tp_pair"), F.col("n_triple"),
                                      F.col("tp_triple"), F.col("truth_rows"))
    return c.select("*", f_pair.alias("f_pair"), f_triple.alias("f_triple"), score.alias("score"))


def precision_at_threshold(triples: DataFrame, truth: DataFrame, threshold: float = 1.0,
                           grains=GRAINS) -> DataFrame:
    """Per grain: ``n``, ``tp`` and ``precision = tp / n`` (null when n is 0)."""
    grains = check_grains(grains)
    c = counts_at_threshold(triples, truth, threshold)
    parts = {"user_cate": ("n_pair", "tp_pair"), "user_cate_shop": ("n_triple", "tp_triple")}
    out = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(parts[g][0]).alias("n"),
                                       F.col(parts[g][1]).alias("tp")) for g in grains]))
    return c.select(out.alias("r")).select(
        "r.grain", "r.n", "r.tp",
        F.when(F.col("r.n") > 0, F.col("r.tp") / F.col("r.n")).alias("precision"))


def recall_at_threshold(triples: DataFrame, truth: DataFrame, threshold: float = 1.0,
                        grains=GRAINS) -> DataFrame:
    """Per grain: ``tp``, ``truth_rows`` and ``recall = tp / truth_rows``,
    against raw purchase rows (null when there are none)."""
    grains = check_grains(grains)
    c = counts_at_threshold(triples, truth, threshold)
    tp = {"user_cate": "tp_pair", "user_cate_shop": "tp_triple"}
    out = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(tp[g]).alias("tp"))
                              for g in grains]))
    return c.select(out.alias("r"), "truth_rows").select(
        "r.grain", "r.tp", "truth_rows",
        F.when(F.col("truth_rows") > 0, F.col("r.tp") / F.col("truth_rows")).alias("recall"))


def match_predictions(triples: DataFrame, truth: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Each distinct selected key per grain with ``hit``: true when the truth
    has it at that grain. Pair keys have a null shop."""
    return (flagged_keys(triples, truth).where(F.col("pred_prob") >= F.lit(float(threshold)))
            .select("grain", "user_id", "cate", "shop_id", "hit"))


def select_by_threshold(triples: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Triples whose summed score reaches ``threshold``."""
    return triples.where(F.col("pred_prob") >= F.lit(float(threshold)))


def threshold_curve(triples: DataFrame, truth: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The weighted score and its counts at every ``(i, threshold)`` row of
    ``thresholds``, in one pass over the keys.

    Each key falls in the bucket of the highest threshold at or below its
    score (binary search by ``Bucketizer`` over the at most G distinct
    thresholds); counts per bucket, summed from the top, give ``N`` and ``TP``
    at every threshold, ties included."""
    spark = triples.sparkSession
    # Thresholds are G - 1 values at most; they reach the driver as split points.
    levels = sorted({r[0] for r in thresholds.select("threshold").where(
        F.col("threshold").isNotNull()).distinct().collect()})
    truth_rows = truth.count()
    if not levels:
        return thresholds.select("i", "threshold", *[F.lit(0).cast("long").alias(c) for c in
                                                     ("n_pair", "tp_pair", "n_triple", "tp_triple")],
                                 F.lit(truth_rows).cast("long").alias("truth_rows"),
                                 F.lit(0.0).alias("score"))
    splits = [float("-inf")] + [float(v) for v in levels] + [float("inf")]
    keys = flagged_keys(triples, truth).where(F.col("pred_prob").isNotNull())
    bucketed = Bucketizer(splits=splits, inputCol="pred_prob", outputCol="_b").transform(keys)
    g, hit = F.col("grain"), F.col("hit")
    per_bucket = (bucketed.where(F.col("_b") >= 1)
                  .groupBy(F.col("_b").cast("int").alias("level"))
                  .agg(F.count_if(g == "user_cate").alias("_np"),
                       F.count_if((g == "user_cate") & hit).alias("_tp"),
                       F.count_if(g == "user_cate_shop").alias("_nt"),
                       F.count_if((g == "user_cate_shop") & hit).alias("_tt")))
    level_df = spark.createDataFrame([(j + 1, v) for j, v in enumerate(levels)],
                                     "level int, threshold double")
    # One row per distinct threshold: a bounded table, so an unpartitioned
    # running sum over it is cheap.
    from_top = Window.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = (level_df.join(per_bucket, "level", "left").na.fill(0)
               .select("threshold",
                       *[F.sum(c).over(from_top).cast("long").alias(n) for c, n in
                         (("_np", "n_pair"), ("_tp", "tp_pair"), ("_nt", "n_triple"), ("_tt", "tp_triple"))]))
    t = F.lit(truth_rows).cast("long")
    _, _, score = f_terms(F.col("n_pair"), F.col("tp_pair"), F.col("n_triple"), F.col("tp_triple"), t)
    return (thresholds.join(F.broadcast(running), "threshold", "left")
            .select("i", "threshold", "n_pair", "tp_pair", "n_triple", "tp_triple",
                    t.alias("truth_rows"), score.alias("score")))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the highest score; among equal scores the highest
    threshold wins."""
    return (curve.orderBy(F.col("score").desc(), F.col("threshold").desc())
            .limit(1).select("threshold", "score"))


def threshold_sweep(triples: DataFrame, truth: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row: the best threshold of ``thresholds`` and its weighted score."""
    return best_threshold(threshold_curve(triples, truth, thresholds))


def sku_level_report(predicted_pairs: DataFrame, truth_actions: DataFrame) -> DataFrame:
    """Precision and recall of predicted ``(user_id, sku_id)`` rows, over
    distinct users (``f11 = 6RP / (5R + P)``) and over raw pair rows, nothing
    deduplicated (``f12 = 5PR / (2R + 3P)``); ``score = 0.4 f11 + 0.6 f12``.
    ``truth_actions`` are the purchase rows of the judged week."""
    truth_pairs = truth_actions.select("user_id", "sku_id").distinct().withColumn("hit", F.lit(True))
    truth_users = truth_actions.select("user_id").distinct()
    pairs = (predicted_pairs.select("user_id", "sku_id")
             .join(truth_pairs, ["user_id", "sku_id"], "left")
             .select(F.lit("pair").alias("part"), F.coalesce("hit", F.lit(False)).alias("hit")))
    users = (predicted_pairs.select("user_id").distinct()
             .join(truth_users.withColumn("hit", F.lit(True)), "user_id", "left")
             .select(F.lit("user").alias("part"), F.coalesce("hit", F.lit(False)).alias("hit")))
    truth_rows = truth_actions.select(F.lit("truth_row").alias("part"), F.lit(False).alias("hit"))
    truth_u = truth_users.select(F.lit("truth_user").alias("part"), F.lit(False).alias("hit"))
    p, h = F.col("part"), F.col("hit")
    c = pairs.unionByName(users).unionByName(truth_rows).unionByName(truth_u).agg(
        F.count_if(p == "user").alias("n_users"),
        F.count_if((p == "user") & h).alias("tp_users"),
        F.count_if(p == "truth_user").alias("truth_users"),
        F.count_if(p == "pair").alias("n_pairs"),
        F.count_if((p == "pair") & h).alias("tp_pairs"),
        F.count_if(p == "truth_row").alias("truth_rows"))

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    c = c.select("*", ratio("tp_users", "n_users").alias("user_precision"),
                 ratio("tp_users", "truth_users").alias("user_recall"),
                 ratio("tp_pairs", "n_pairs").alias("pair_precision"),
                 ratio("tp_pairs", "truth_rows").alias("pair_recall"))
    up, ur, pp, pr = (F.col(x) for x in ("user_precision", "user_recall", "pair_precision", "pair_recall"))
    f11 = F.when(F.col("tp_users") > 0, 6 * ur * up / (5 * ur + up)).otherwise(0.0)
    f12 = F.when(F.col("tp_pairs") > 0, 5 * pp * pr / (2 * pr + 3 * pp)).otherwise(0.0)
    return c.select("n_users", "tp_users", "truth_users", "user_precision", "user_recall",
                    "n_pairs", "tp_pairs", "truth_rows", "pair_precision", "pair_recall",
                    f11.alias("f11"), f12.alias("f12"), (0.4 * f11 + 0.6 * f12).alias("score"))


def candidate_coverage(actions: DataFrame, products: DataFrame, cutoff, longest: int = 30,
                       label_days: int = LABEL_DAYS) -> DataFrame:
    """What a model could still find when candidates are the pairs active in the
    last ``c`` days before ``cutoff``, for every ``c`` up to ``longest``.

    Each pair, triple and purchase is counted once, at the shortest lookback
    that holds it; running sums over the lookbacks give the rest. Returns
    lookback_days, candidates, positives, triples, covered_rows, truth_rows
    and perfect_score, the weighted F-score of choosing exactly the triples
    that are bought.
    """
    end = ts_literal(cutoff)
    # An action exactly c days before the cutoff is still within c days.
    age = F.ceil(F.timestamp_diff("MICROSECOND", F.col("action_time"), end) / F.lit(86_400_000_000)).cast("int")
    pairs = (actions.where(in_window(shift(cutoff, -longest), cutoff)).groupBy("user_id", "sku_id").agg(F.min(age).alias("age"))
             .join(bought_pairs(actions, products, cutoff, label_days).withColumn("_bought", F.lit(True)), ["user_id", "sku_id"], "left")
             .join(products.select("sku_id", F.coalesce("cate", F.lit(0)).alias("cate"),
                                   F.coalesce("shop_id", F.lit(0)).alias("shop_id")), "sku_id", "left")
             .na.fill(0, ["cate", "shop_id"]))
    pairs = stabilize(pairs)
    bought = (purchase_truth(actions, products, cutoff, shift(cutoff, label_days))
              .groupBy(*TRIPLE_KEYS).agg(F.count("*").alias("rows")))
    triples = pairs.groupBy(*TRIPLE_KEYS).agg(F.min("age").alias("age")).join(bought, TRIPLE_KEYS, "left")
    triples = stabilize(triples)
    found = triples.where("rows IS NOT NULL")
    by_age = (pairs.groupBy("age").agg(F.count("*").alias("candidates"), F.count_if("_bought").alias("positives"))
              .join(triples.groupBy("age").agg(F.count("*").alias("triples"), F.sum("rows").alias("covered_rows"),
                                               F.count("rows").alias("hits")), "age", "full")
              .join(found.groupBy(*PAIR_KEYS).agg(F.min("age").alias("age")).groupBy("age").agg(F.count("*").alias("pair_hits")),
                    "age", "full"))
    days = actions.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("lookback_days"))
    so_far = Window.orderBy("lookback_days")  # one row per lookback
    running = days.join(by_age, days.lookback_days == by_age.age, "left").select("lookback_days", *[
        F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c)
        for c in ("candidates", "positives", "triples", "covered_rows", "hits", "pair_hits")])
    truth_rows = F.lit(bought.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]).cast("bigint")
    n, pair_n = F.col("hits"), F.col("pair_hits")
    return running.select(
        "lookback_days", "candidates", "positives", "triples", "covered_rows", truth_rows.alias("truth_rows"),
        f_terms(pair_n, pair_n, n, n, truth_rows)[2].alias("perfect_score"))
