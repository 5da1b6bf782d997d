"""Features from stored daily sums equal those from the whole log."""

from pyspark.sql import functions as F

from cartcast.calendar import SCORING_CALENDAR as CAL
from cartcast.operators import features as fx
from cartcast.sources.daily_sums import DailySums, refreshed_features, table_changes
from cartcast.sources.tables import Tables


def test_any_deliveries_give_the_features_of_the_whole_log(spark, sf001, scratch):
    t = Tables(spark, sf001)
    s, e, h = CAL.feature_start, CAL.cutoff, CAL.history_start
    expected = {"user_sku_trailing": fx.user_sku_trailing(t.actions, e), "user_cate_trailing": fx.user_cate_trailing(t.actions, t.products, s, e),
                "decayed_activity": fx.decayed_activity(t.actions, t.products, s, e), "user_conversion": fx.user_conversion(t.actions, h, e),
                "sku_conversion": fx.sku_conversion(t.actions, h, e)}
    sums = DailySums(spark, scratch)
    for part in range(3):
        own = t.actions.where(F.pmod(F.xxhash64("user_id", "action_time"), F.lit(3)) == part)
        assert sums.take_in(f"part{part}", own) and not sums.take_in(f"part{part}", t.actions)
    for name, table in refreshed_features(sums, t.products, CAL).items():
        row = table_changes(expected[name], table, name).first()
        assert row["rows_before"] == row["rows_after"] > 0 == row["added_rows"] == row["removed_rows"] == row["changed_rows"], row


def test_table_changes(spark):
    old = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, None)], "user_id long, x double")
    new = spark.createDataFrame([(1, 1.0 + 1e-12), (2, None), (3, 4.0), (4, 0.0), (5, 1.0)], "user_id long, x double")
    assert table_changes(old, new, "t").first()[1:] == (4, 5, 1, 0, 2)
