"""Ingestion with quarantine, exports, the feature store, dimension checks and
the streaming jobs' restart behaviour."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators import dimensions, features as fx
from cartcast.operators.ranking import rank_scores
from cartcast.plans import jobs
from cartcast.sources import ingest
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.tables import Tables
from cartcast.streaming import actions as streams
from tests.helpers import actions_df, products_df, rows_of


def test_ingest_quarantines_and_reruns_idempotently(spark, scratch):
    src = f"{scratch}/raw"
    actions_df(spark, [
        (1, 1, "2018-04-01 10:00:00", 1), (1, 1, "2018-04-01 10:00:00", 1),  # repeat kept
        (1, 2, None, 1), (None, 2, "2018-04-01 10:00:00", 1),                # null time, null user
        (2, 2, "2018-04-02 10:00:00", 7), (2, 3, "1970-01-01 00:00:00", 2),  # bad type, reset clock
    ]).write.parquet(src)
    out, quarantine = f"{scratch}/log", f"{scratch}/quarantine"
    log = ingest.ingest_actions(spark, src, out, quarantine)
    assert log.count() == 3 and spark.read.parquet(quarantine).count() == 3
    assert log.columns[-1] == "action_date"
    first = rows_of(log)
    again = ingest.ingest_actions(spark, src, out, quarantine)
    assert rows_of(again) == first
    assert spark.read.parquet(quarantine).count() == 3


def test_csv_source_uses_header_names(spark, scratch):
    path = f"{scratch}/products.csv"
    with open(path, "w") as f:
        f.write("cate,sku_id,shop_id,brand\n3,10,7,\n4,11,,2\n")
    t = Tables(spark, scratch, fmt="csv")
    assert rows_of(t.products.select("sku_id", "brand", "shop_id", "cate")) == [(10, None, 7, 3), (11, 2, None, 4)]


def test_dimension_fails_on_repeated_key(spark):
    prods = products_df(spark, [(1, 1, 1, 1), (1, 2, 2, 2), (3, 3, 3, 3)])
    with pytest.raises(Exception, match="repeated"):
        dimensions.product_dimension(prods).collect()
    assert dimensions.product_dimension(prods.where("sku_id = 3")).count() == 1


def test_feature_store_reuses_complete_tables(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = FeatureStore(spark, f"{scratch}/store", "v1")
    report, stored = jobs.store_feature_tables(store, t)
    assert len(store.built) == 9
    counts = {r["feature_name"]: r["row_count"] for r in report.collect()}
    assert counts["user_sku_trailing"] == fx.user_sku_trailing(t.actions, "2018-04-09").count()
    again = FeatureStore(spark, f"{scratch}/store", "v1")
    jobs.store_feature_tables(again, t)
    assert again.built == []
    changed = FeatureStore(spark, f"{scratch}/store", "v2")
    jobs.store_feature_tables(changed, t)
    assert len(changed.built) == 9


def _landing(spark, sf001, scratch, parts=3):
    """The action log cut into ``parts`` files; returns the log and the files."""
    import glob
    acts = Tables(spark, sf001).actions
    ordered = acts.withColumn("_n", F.monotonically_increasing_id())
    for i in range(parts):
        ordered.where(F.col("_n") % parts == i).drop("_n").coalesce(1).write.parquet(f"{scratch}/src/part{i}")
    return acts, sorted(glob.glob(f"{scratch}/src/part*/*.parquet"))


def _arrive(files, landing, upto):
    import os
    import shutil
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = f"{landing}/a{i}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_stream_ingest_survives_restart(spark, sf001, scratch):
    acts, files = _landing(spark, sf001, scratch)
    landing, out, q, ck = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/q", f"{scratch}/ck"
    _arrive(files, landing, 1)
    streams.action_stream_ingest(spark, landing, out, q, ck, max_files_per_trigger=1)
    first = ingest.read_action_log(spark, out).count()
    _arrive(files, landing, len(files))    # the rest arrive while the job is stopped
    streams.action_stream_ingest(spark, landing, out, q, ck, max_files_per_trigger=1)
    streams.action_stream_ingest(spark, landing, out, q, ck)   # nothing new: nothing doubled
    final = ingest.read_action_log(spark, out)
    assert 0 < first < final.count()
    assert rows_of(final) == rows_of(ingest.typed_action_log(acts))
    assert final.count() + spark.read.parquet(q).count() == acts.count()


def test_stream_counts_survive_restart(spark, sf001, scratch):
    acts, files = _landing(spark, sf001, scratch)
    landing, partials, ck = f"{scratch}/landing", f"{scratch}/partials", f"{scratch}/ck"
    _arrive(files, landing, 1)
    early = rows_of(streams.stream_user_sku_counts(spark, landing, partials, ck, max_files_per_trigger=1))
    _arrive(files, landing, len(files))
    streams.stream_user_sku_counts(spark, landing, partials, ck, max_files_per_trigger=1)
    final = streams.stream_user_sku_counts(spark, landing, partials, ck)
    valid = ingest.typed_action_log(acts)
    want = valid.groupBy("user_id", "sku_id").agg(
        *[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in range(1, 6)])
    final_rows = rows_of(final)
    assert final_rows == rows_of(want)
    # an earlier count never exceeds the final one
    fin = {r[:2]: r[2:] for r in final_rows}
    assert all(all(a <= b for a, b in zip(r[2:], fin[r[:2]])) for r in early)


def test_compaction_keeps_the_published_counts(spark, sf001, scratch):
    acts, files = _landing(spark, sf001, scratch)
    landing, partials, ck = f"{scratch}/landing", f"{scratch}/partials", f"{scratch}/ck"
    _arrive(files, landing, 2)
    streams.stream_user_sku_counts(spark, landing, partials, ck, max_files_per_trigger=1)
    before = rows_of(streams.published_counts(spark, partials))
    covered = streams.compact_counts(spark, partials)
    assert covered == 1
    assert rows_of(streams.published_counts(spark, partials)) == before
    assert streams.compact_counts(spark, partials) == 1          # nothing new: no new version
    _arrive(files, landing, len(files))
    final = streams.stream_user_sku_counts(spark, landing, partials, ck, max_files_per_trigger=1)
    want = ingest.typed_action_log(acts).groupBy("user_id", "sku_id").agg(
        *[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in range(1, 6)])
    assert rows_of(final) == rows_of(want)
    assert streams.compact_counts(spark, partials) == 2
    assert rows_of(streams.published_counts(spark, partials)) == rows_of(want)
