"""Exact distributed ranks, thresholds and the one-pass sweep, checked
against brute force on small scored triples built here (ties included)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cartcast.operators import evaluation as ev
from cartcast.operators import ranking

TRIPLE_SCHEMA = "user_id long, cate long, shop_id long, label long, pred_prob double"


@pytest.fixture(scope="module")
def triples(spark):
    rng = random.Random(7)
    rows = []
    for u in range(1, 120):
        for c in (1, 2):
            for s in (10, 20):
                if rng.random() < 0.6:
                    # coarse scores so that many triples tie
                    rows.append((u, c, s, rng.randint(0, 1), rng.randint(0, 40) / 20.0))
    return spark.createDataFrame(rows, TRIPLE_SCHEMA).repartition(7)


@pytest.fixture(scope="module")
def truth(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 130), rng.choice([1, 2, 3]), rng.choice([10, 20, None])) for _ in range(90)]
    return spark.createDataFrame(rows, "user_id long, cate long, shop_id long")


def brute_order(rows):
    return sorted(rows, key=lambda r: (-r["pred_prob"], r["user_id"], r["cate"], r["shop_id"]))


def test_rank_scores_is_exact(triples):
    got = {(r["user_id"], r["cate"], r["shop_id"]): r["rank"] for r in ranking.rank_scores(triples).collect()}
    want = {(r["user_id"], r["cate"], r["shop_id"]): i + 1 for i, r in enumerate(brute_order(triples.collect()))}
    assert got == want


def test_top_k(triples):
    top = ranking.top_k_scores(triples, 25).orderBy("rank").collect()
    want = brute_order(triples.collect())[:25]
    assert [(r["user_id"], r["cate"], r["shop_id"]) for r in top] == \
           [(r["user_id"], r["cate"], r["shop_id"]) for r in want]
    assert ranking.top_k_scores(triples, 10 ** 6).count() == triples.count()


def test_rank_thresholds(triples):
    rows = brute_order(triples.collect())
    n = len(rows)
    got = {r["i"]: r["threshold"] for r in ranking.rank_thresholds(triples, 100).collect()}
    assert len(got) == 99
    for i in range(1, 100):
        assert got[i] == rows[max(1, (i * n) // 100) - 1]["pred_prob"]


def test_approx_rank_thresholds_stay_close(triples):
    rows = brute_order(triples.collect())
    n = len(rows)
    scores = [r["pred_prob"] for r in rows]
    got = {r["i"]: r["threshold"] for r in ranking.approx_rank_thresholds(triples, 100).collect()}
    for i, t in got.items():
        target = max(1, (i * n) // 100)
        ranks = [k + 1 for k, s in enumerate(scores) if s == t]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)
    ordered = [got[i] for i in sorted(got)]
    assert all(a >= b for a, b in zip(ordered, ordered[1:]))


def brute_score(trip_rows, truth_rows, t):
    truth_t = {(r["user_id"], r["cate"], r["shop_id"]) for r in truth_rows if r["shop_id"] is not None}
    truth_p = {(r["user_id"], r["cate"]) for r in truth_rows}
    sel_t = {(r["user_id"], r["cate"], r["shop_id"]) for r in trip_rows if r["pred_prob"] >= t}
    sel_p = {(u, c) for u, c, _ in sel_t}
    T = len(truth_rows)
    tp_p, tp_t = len(sel_p & truth_p), len(sel_t & truth_t)
    fp = 3 * tp_p / (2 * len(sel_p) + T) if tp_p else 0.0
    ft = 5 * tp_t / (2 * len(sel_t) + 3 * T) if tp_t else 0.0
    return len(sel_p), tp_p, len(sel_t), tp_t, 0.4 * fp + 0.6 * ft


def test_weighted_f_score_matches_brute_force(triples, truth):
    r = ev.weighted_f_score(triples, truth, 1.0).first()
    n_p, tp_p, n_t, tp_t, score = brute_score(triples.collect(), truth.collect(), 1.0)
    assert (r["n_pair"], r["tp_pair"], r["n_triple"], r["tp_triple"]) == (n_p, tp_p, n_t, tp_t)
    assert r["truth_rows"] == 90 and r["score"] == pytest.approx(score)


def test_sweep_equals_threshold_by_threshold(triples, truth):
    thr = ranking.rank_thresholds(triples, 50)
    curve = {r["i"]: r for r in ev.threshold_curve(triples, truth, thr).collect()}
    trip_rows, truth_rows = triples.collect(), truth.collect()
    best = None
    for r in thr.collect():
        n_p, tp_p, n_t, tp_t, score = brute_score(trip_rows, truth_rows, r["threshold"])
        c = curve[r["i"]]
        assert (c["n_pair"], c["tp_pair"], c["n_triple"], c["tp_triple"]) == (n_p, tp_p, n_t, tp_t)
        assert c["score"] == pytest.approx(score)
        key = (score, r["threshold"])
        best = key if best is None or key > best else best
    got = ev.threshold_sweep(triples, truth, thr).first()
    assert got["threshold"] == best[1] and got["score"] == pytest.approx(best[0])


def test_precision_recall_and_unknown_grain(triples, truth):
    p = {r["grain"]: r for r in ev.precision_at_threshold(triples, truth, 1.0).collect()}
    r = {r["grain"]: r for r in ev.recall_at_threshold(triples, truth, 1.0).collect()}
    n_p, tp_p, n_t, tp_t, _ = brute_score(triples.collect(), truth.collect(), 1.0)
    assert p["user_cate"]["precision"] == pytest.approx(tp_p / n_p)
    assert r["user_cate_shop"]["recall"] == pytest.approx(tp_t / 90)
    with pytest.raises(ValueError):
        ev.precision_at_threshold(triples, truth, 1.0, grains=("user",))


def test_empty_truth_scores_zero(spark, triples):
    empty = spark.createDataFrame([], "user_id long, cate long, shop_id long")
    r = ev.weighted_f_score(triples, empty, 0.5).first()
    assert r["score"] == 0.0 and r["truth_rows"] == 0


def test_rollup_keeps_unknown_skus_as_zero_triple(spark):
    pairs = spark.createDataFrame([(1, 5, 1, 0.5), (1, 6, 0, 0.75), (1, 99, 1, 0.25)],
                                  "user_id long, sku_id long, label int, pred_prob double")
    prods = spark.createDataFrame([(5, 1, 2, 3), (6, 1, None, 3)], "sku_id long, brand long, shop_id long, cate long")
    got = {(r["user_id"], r["cate"], r["shop_id"]): (r["label"], r["pred_prob"])
           for r in ranking.rollup_scores(pairs, prods).collect()}
    assert got == {(1, 3, 2): (1, 0.5), (1, 3, 0): (0, 0.75), (1, 0, 0): (1, 0.25)}


def test_log_score_orders_like_score(triples):
    from cartcast.functions.expressions import log_score
    rows = triples.where("pred_prob > 0").select("pred_prob", log_score().alias("l")).collect()
    assert all(math.isclose(math.log(r["pred_prob"]), r["l"]) for r in rows)
