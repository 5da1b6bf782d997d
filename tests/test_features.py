"""Window edges, decay, nulls, repeats and unknown keys on hand-built rows,
plus properties of the count, share and matrix operators on real tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cartcast.calendar import Calendar
from cartcast.calendar import DEFAULT_CALENDAR as CAL
from cartcast.operators import features as fx
from cartcast.operators import labels, matrix, shares
from cartcast.sources.tables import Tables
from tests.helpers import actions_df, comments_df, products_df, rows_of, users_df

S, E = CAL.feature_start, CAL.cutoff


@pytest.fixture(scope="module")
def small(spark):
    acts = actions_df(spark, [
        (1, 1, "2018-04-09 00:00:00", 1),   # exactly at the cutoff: outside
        (1, 1, "2018-03-01 00:00:00", 1),   # exactly at the start: inside
        (1, 1, "2018-04-08 12:00:00", 2),   # noon of the last day
        (1, 1, "2018-04-08 12:00:00", 2),   # logged twice: counts twice
        (1, 1, "2018-04-08 00:00:00", 5),   # midnight starting the last day
        (1, 1, None, 1),                    # null time: in no window
        (1, 2, "2018-04-01 10:00:00", 1),
        (2, 9, "2018-04-01 10:00:00", 1),   # sku missing from the catalogue
        (2, 1, "1970-01-01 00:00:00", 2),   # reset clock
        (2, 1, "2018-12-22 00:00:00", 2),   # clock far ahead
        (1, 1, "2018-04-10 09:00:00", 2),   # purchase in the label week
        (2, 9, "2018-04-10 09:00:00", 2),   # purchase of an unknown sku
        (3, 1, "2018-04-11 09:00:00", 2),   # buyer who is not a candidate
    ])
    prods = products_df(spark, [(1, 10, 100, 1), (2, None, None, 2), (3, 30, 300, 1)])
    users = users_df(spark, [(1, -1, None, 3, 1, 5, None, None), (3, 2, 1, 1, 1, 1, 1, 1)])
    comm = comments_df(spark, [("2018-03-05", 1, 4, 3, 1), ("2018-03-05", 1, 4, 3, 1),
                               ("2018-03-06", 2, 0, None, None), ("2018-04-09", 1, 9, 9, 0)])
    return acts, prods, users, comm


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_window_is_half_open_and_counts_repeats(small):
    acts, *_ = small
    c = by_key(fx.user_sku_counts(acts, S, E), "user_id", "sku_id")
    assert (c[(1, 1)]["action_1"], c[(1, 1)]["action_2"], c[(1, 1)]["action_5"]) == (1, 2, 1)
    assert (2, 1) not in c            # 1970 and far-future stamps fall outside
    assert c[(2, 9)]["action_1"] == 1  # unknown skus are kept at the pair grain


def test_adjacent_windows_add_up(small):
    acts, *_ = small
    whole = fx.action_window(acts, S, E).count()
    mid = "2018-03-20"
    assert fx.action_window(acts, S, mid).count() + fx.action_window(acts, mid, E).count() == whole


def test_decay_counts_whole_days(small):
    acts, prods, *_ = small
    w = {(r["action_time"].hour, r["type"]): r["weight"] for r in
         fx.decay_weights(acts, S, E).where("action_time >= '2018-04-08'").collect()}
    assert w[(12, 2)] == pytest.approx(1.0)
    assert w[(0, 5)] == pytest.approx(math.exp(-1))
    d = by_key(fx.decayed_activity(acts, prods, S, E), "user_id", "cate", "shop_id")
    assert d[(1, 1, 100)]["weights_action_2"] == pytest.approx(2.0)
    assert d[(1, 1, 100)]["weights_action_3"] == 0.0
    # sku 2 has null shop, sku 9 is unknown: neither forms a triple
    assert set(d) == {(1, 1, 100)}


def test_trailing_windows(small):
    acts, prods, *_ = small
    t = by_key(fx.user_sku_trailing(acts, E), "user_id", "sku_id")[(1, 1)]
    assert (t["us_a2_1d"], t["us_a5_1d"], t["us_a1_1d"]) == (2, 1, 0)
    assert t["us_a1_30d"] == 0          # 2018-03-01 is 39 days back
    uc = by_key(fx.user_cate_trailing(acts, prods, S, E), "user_id", "cate")
    assert uc[(1, 1)]["uc_a1_all"] == 1 and uc[(1, 1)]["uc_a2_1d"] == 2
    assert (2, None) not in uc


def test_category_counts_drop_unknown_skus(small):
    acts, prods, *_ = small
    cc = by_key(fx.cate_counts(acts, prods, S, E), "cate")
    assert set(cc) == {(1,), (2,)}
    assert cc[(2,)]["action_1"] == 1


def test_comment_rates_are_ratios_of_sums(small):
    *_, comm = small
    r = by_key(fx.comment_rates(comm, S, E), "sku_id")
    assert (r[(1,)]["comments"], r[(1,)]["good_comments"]) == (8, 6)
    assert r[(1,)]["good_comments_rate"] == pytest.approx(0.75)
    assert r[(2,)]["good_comments"] == 0 and r[(2,)]["good_comments_rate"] is None


def test_conversion_ratios(small):
    acts, *_ = small
    u = by_key(fx.user_conversion(acts, CAL.history_start, E), "user_id")[(1,)]
    assert u["user_action_1_ratio"] == pytest.approx(1.0)   # 2 purchases / 2 views
    assert u["user_action_3_ratio"] is None                 # no follows
    assert u["user_action_5_ratio"] == pytest.approx(2.0)


def test_labels(small):
    acts, prods, *_ = small
    lab = by_key(labels.candidate_labels(acts, prods, E), "user_id", "sku_id")
    assert lab[(1, 1)]["label"] == 1
    assert lab[(2, 9)]["label"] == 0     # unknown sku: never a positive
    assert (3, 1) not in lab             # buyers who are not candidates add no row
    truth = rows_of(labels.purchase_truth(acts, prods, E, CAL.label_end))
    assert truth == [(1, 1, 100), (3, 1, 100)]


def test_fill_and_cast_leaves_no_nulls(small):
    acts, prods, users, _ = small
    out = matrix.attach_attributes(labels.candidate_pairs(acts, E), prods, users)
    row = by_key(out, "user_id", "sku_id")
    assert row[(1, 1)]["age"] == -1 and row[(1, 1)]["sex"] == 0
    assert row[(2, 9)]["cate"] == 0 and row[(2, 9)]["age"] == 0
    assert out.where(" OR ".join(f"{c} IS NULL" for c in out.columns)).count() == 0


def test_shares_sum_to_one(spark, sf001):
    t = Tables(spark, sf001)
    s = shares.share_of_user(t.actions, S, E)
    sums = s.groupBy("user_id").agg(F.sum("u1_z1_ratio").alias("s")).where("s IS NOT NULL")
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    sc = shares.sku_share_of_cate(t.actions, t.products, S, E)
    assert sc.count() == t.products.count()
    sums = sc.groupBy("cate").agg(F.sum("p2_c2_ratio").alias("s")).where("s IS NOT NULL")
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_counts_never_fall_as_window_grows(spark, sf001):
    t = Tables(spark, sf001)
    tr = fx.user_sku_trailing(t.actions, E)
    days = (1, 2, 3, 5, 7, 10, 15, 21, 30)
    bad = " OR ".join(f"us_a{k}_{a}d > us_a{k}_{b}d" for k in range(1, 6) for a, b in zip(days, days[1:]))
    assert tr.where(bad).count() == 0


def test_partitioning_does_not_change_results(spark, sf001):
    t = Tables(spark, sf001)
    one = fx.user_cate_trailing(t.actions.repartition(1), t.products, S, E)
    many = fx.user_cate_trailing(t.actions.repartition(13, "sku_id"), t.products.repartition(5), S, E)
    assert rows_of(one) == rows_of(many)


def test_matrix_has_no_leakage_and_one_row_per_candidate(spark, sf001):
    t = Tables(spark, sf001)
    m = matrix.training_matrix(t.actions, t.products, t.users, t.comments)
    assert len(m.columns) == 111 and len(matrix.feature_columns(m.columns)) == 109
    n = m.count()
    assert n == labels.candidate_pairs(t.actions, E).count()
    assert m.select("user_id", "sku_id").distinct().count() == n
    # Rewrite everything at or after the cutoff: features must not move.
    moved = t.actions.withColumn("type", F.when(F.col("action_time") >= F.lit("2018-04-09").cast("timestamp_ntz"),
                                                F.lit(2)).otherwise(F.col("type")))
    m2 = matrix.training_matrix(moved, t.products, t.users, t.comments)
    feats = [c for c in m.columns if c != "label"]
    assert rows_of(m.select(*feats)) == rows_of(m2.select(*feats))


def test_model_inputs(spark, sf001):
    t = Tables(spark, sf001)
    mi = matrix.model_inputs(spark)
    rows = mi.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 110))
    assert rows[0]["feature"] == "user_id"
    assert {r["feature"] for r in rows if r["categorical"]} == {"user_id", "brand", "shop_id", "cate"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_shared_scan_gives_the_same_tables(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    short_history = Calendar(dt.date(2018, 3, 1), dt.date(2018, 3, 12), history_start=dt.date(2018, 2, 25))
    for cal in (CAL, CAL.later(7), short_history):
        s, e, h = cal.feature_start, cal.cutoff, cal.history_start
        shared = matrix.feature_tables(t.actions, t.products, t.users, t.comments, cal)
        separate = {
            "candidate_labels": labels.candidate_labels(t.actions, t.products, e, cal.candidate_days, cal.label_days),
            "user_sku_trailing": fx.user_sku_trailing(t.actions, e),
            "user_conversion": fx.user_conversion(t.actions, h, e),
            "sku_conversion": fx.sku_conversion(t.actions, h, e),
            "user_cate_trailing": fx.user_cate_trailing(t.actions, t.products, s, e),
            "decayed_activity": fx.decayed_activity(t.actions, t.products, s, e)}
        for name, table in separate.items():
            assert rows_of(shared[name].select(*table.columns)) == rows_of(table), name


def test_matrix_tells_buyers_without_follows_from_others(spark):
    actions = actions_df(spark, [(1, 1, "2018-04-08 10:00:00", 2), (2, 1, "2018-04-08 10:00:00", 1)])
    found = matrix.training_matrix(actions, products_df(spark, [(1, 1, 1, 1)]), users_df(spark, []), comments_df(spark, []))
    assert {r.user_id: r.user_action_3_ratio for r in found.collect()} == {1: 1e9, 2: 0.0}
