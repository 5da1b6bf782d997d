"""Runnable entry points: each takes a SparkSession and the folder holding the
``actions``, ``products``, ``users`` and ``comments`` tables, and returns the
result with default parameters (training cutoff 2018-04-09, features from
2018-03-01, history from 2018-02-01).

Entry points that write (ingestion, exports, the feature store, streams)
write under the session's checkpoint folder (``spark.checkpoint.dir``), the
shared folder a cluster names for reliable intermediate data.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartcast.calendar import DEFAULT_CALENDAR as CAL, SCORING_CALENDAR, shift
from cartcast.operators import features as fx
from cartcast.operators import activity, attribution, dimensions, evaluation, labels, matrix, quality, sampling, shares
from cartcast.operators import model as ml
from cartcast.operators.stable import stabilize
from cartcast.plans import jobs
from cartcast.sources import ingest
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.tables import Tables
from cartcast.streaming import actions as streams

S, E, H = CAL.feature_start, CAL.cutoff, CAL.history_start

def work_root(spark: SparkSession) -> str:
    """Folder for written outputs, the same in every session: under the folder
    that ``spark.checkpoint.dir`` names, else the one set on the context, else
    the warehouse."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    current = spark.sparkContext.getCheckpointDir()
    if not configured and current:
        configured = current.rsplit("/", 1)[0]  # Spark adds a folder of its own per session
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/cartcast"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The output folder of one job over one source, found again by a rerun."""
    return f"{work_root(spark)}/{name}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:20]}"


def stream_dir(spark: SparkSession, name: str, sf_dir: str) -> str:
    """The output folder of one stream over one version of the action log. A
    stream skips paths it has read, so a replaced file needs a new folder."""
    return lasting_dir(spark, name, f"{sf_dir.rstrip('/')}/{_t(spark, sf_dir).input_version('actions')}")


def stream_source(spark: SparkSession, sf_dir: str) -> str:
    """The action log, one file or a folder of files, for a stream to read. Streams
    take a single file only as a pattern, so this is one that nothing else matches."""
    path = _t(spark, sf_dir).path("actions")
    return f"{path[:-1]}[{path[-1]}]"


def fresh_dir(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def _t(spark, sf_dir) -> Tables:
    return Tables(spark, sf_dir)


# --- projections, joins, counts ------------------------------------------------

def action_window(spark, sf_dir):
    return fx.action_window(_t(spark, sf_dir).actions, S, E)


def action_indicators(spark, sf_dir):
    return fx.with_action_indicators(_t(spark, sf_dir).actions)


def enrich_actions(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.enrich_actions(t.actions, t.products)


def candidate_pairs(spark, sf_dir):
    return labels.candidate_pairs(_t(spark, sf_dir).actions, E)


def candidate_labels(spark, sf_dir):
    t = _t(spark, sf_dir)
    return labels.candidate_labels(t.actions, t.products, E)


def purchase_truth(spark, sf_dir):
    t = _t(spark, sf_dir)
    return labels.purchase_truth(t.actions, t.products, E, CAL.label_end)


def pair_keys(spark, sf_dir):
    return labels.pair_keys(labels.candidate_pairs(_t(spark, sf_dir).actions, E))


def user_sku_counts(spark, sf_dir):
    return fx.user_sku_counts(_t(spark, sf_dir).actions, S, E)


def cate_counts(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.cate_counts(t.actions, t.products, S, E)


def user_cate_counts(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.user_cate_counts(t.actions, t.products, S, E)


def decay_weights(spark, sf_dir):
    return fx.decay_weights(_t(spark, sf_dir).actions, S, E)


def decayed_activity(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.decayed_activity(t.actions, t.products, S, E)


def comment_rates(spark, sf_dir):
    return fx.comment_rates(_t(spark, sf_dir).comments, S, E)


def user_conversion(spark, sf_dir):
    return fx.user_conversion(_t(spark, sf_dir).actions, H, E)


def sku_conversion(spark, sf_dir):
    return fx.sku_conversion(_t(spark, sf_dir).actions, H, E)


def user_sku_trailing(spark, sf_dir):
    return fx.user_sku_trailing(_t(spark, sf_dir).actions, E)


def cate_trailing(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.cate_trailing(t.actions, t.products, S, E)


def user_cate_trailing(spark, sf_dir):
    t = _t(spark, sf_dir)
    return fx.user_cate_trailing(t.actions, t.products, S, E)


def share_of_user(spark, sf_dir):
    return shares.share_of_user(_t(spark, sf_dir).actions, S, E)


def share_of_user_cate(spark, sf_dir):
    t = _t(spark, sf_dir)
    return shares.share_of_user_cate(t.actions, t.products, S, E)


def share_of_sku(spark, sf_dir):
    return shares.share_of_sku(_t(spark, sf_dir).actions, S, E)


def sku_share_of_cate(spark, sf_dir):
    t = _t(spark, sf_dir)
    return shares.sku_share_of_cate(t.actions, t.products, S, E)


def window_bounds(spark, sf_dir):
    return quality.window_bounds(_t(spark, sf_dir).actions)


def action_type_summary(spark, sf_dir):
    t = _t(spark, sf_dir)
    return quality.action_type_summary(t.actions, t.products, E, CAL.label_end)


def approx_action_type_summary(spark, sf_dir):
    t = _t(spark, sf_dir)
    return quality.approx_action_type_summary(t.actions, t.products, E, CAL.label_end)


def reference_check(spark, sf_dir):
    t = _t(spark, sf_dir)
    return quality.reference_check(t.actions, t.products, t.users, t.comments)


def column_profile(spark, sf_dir):
    t = _t(spark, sf_dir)
    return quality.column_profile({"actions": t.actions, "products": t.products,
                                   "users": t.users, "comments": t.comments})


def product_dimension(spark, sf_dir):
    """The product dimension, written under the work folder and read back."""
    dim = dimensions.product_dimension(_t(spark, sf_dir).products)
    path = fresh_dir(spark, "product_dimension")
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_dimension(spark, sf_dir):
    dim = dimensions.user_dimension(_t(spark, sf_dir).users)
    path = fresh_dir(spark, "user_dimension")
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fill_and_cast(spark, sf_dir):
    t = _t(spark, sf_dir)
    return matrix.attach_attributes(labels.candidate_pairs(t.actions, E), t.products, t.users)


def training_matrix(spark, sf_dir):
    t = _t(spark, sf_dir)
    return matrix.training_matrix(t.actions, t.products, t.users, t.comments, CAL)


def model_inputs(spark, sf_dir):
    return matrix.model_inputs(spark)


# --- sampling and model preparation -------------------------------------------

def _labelled(spark, sf_dir, cal=CAL):
    """The rows of a matrix without its features: keys, label and category."""
    t = _t(spark, sf_dir)
    return stabilize(matrix.with_category(labels.candidate_labels(t.actions, t.products, cal.cutoff), t.products))


def _matrices(spark, sf_dir):
    return jobs.build_matrices(_t(spark, sf_dir), CAL)


def trainable_categories(spark, sf_dir):
    return sampling.trainable_categories(_labelled(spark, sf_dir), _labelled(spark, sf_dir, SCORING_CALENDAR))


def stratified_split(spark, sf_dir):
    return sampling.stratified_split(_labelled(spark, sf_dir), seed=4).select("user_id", "sku_id", "label", "cate", "is_validation")


def class_weights(spark, sf_dir):
    return sampling.class_weights(sampling.stratified_split(_labelled(spark, sf_dir), seed=4))


def downsample_negatives(spark, sf_dir):
    return sampling.downsample_negatives(stabilize(candidate_labels(spark, sf_dir)), percent=1.0, seed=0)


def _split(spark, sf_dir):
    return stabilize(sampling.stratified_split(stabilize(training_matrix(spark, sf_dir)), seed=4))


def encode_categoricals(spark, sf_dir):
    """The learned encodings: one row per (column, value) with its training
    rows, positives and smoothed mean label."""
    return ml.encoding_table(ml.encode_categoricals(_split(spark, sf_dir).where(~F.col("is_validation"))))


def train_gbt(spark, sf_dir):
    """Fit summary: AUC and log loss of training and validation rows, and per fit
    the best round and the round at which patience ran out."""
    split = _split(spark, sf_dir)
    model = ml.train_gbt(split)
    fits = model.fits.select("fit", "best_round", F.size("curve").alias("rounds"))
    metrics = ml.validation_metrics(model.score(split, ["label", "is_validation"]))
    return metrics.join(F.broadcast(fits.agg(F.sort_array(F.collect_list(F.struct("fit", "best_round", "rounds"))).alias("fits"))))


def boosting_round_curve(spark, sf_dir):
    return ml.boosting_round_curve(ml.train_gbt(_split(spark, sf_dir), refit=True))


def predict_scores(spark, sf_dir):
    train, score = _matrices(spark, sf_dir)
    model = ml.train_gbt(stabilize(sampling.stratified_split(train, seed=4)))
    rows = [model.score(m, ["user_id", "sku_id"]).select(F.lit(name).alias("matrix"), "user_id", "sku_id", "pred_prob")
            for name, m in (("train", train), ("score", score))]
    return rows[0].unionByName(rows[1])


def train_per_category(spark, sf_dir):
    train, score = _matrices(spark, sf_dir)
    split, model = jobs.fit_categories(train, score)
    counts = split.groupBy("cate").agg(F.count_if(~F.col("is_validation")).alias("train_rows"),
                                       F.count_if("is_validation").alias("validation_rows"))
    return counts.join(jobs.category_auc(split, model), "cate", "left").select(
        "cate", "train_rows", "validation_rows", F.col("auc").alias("validation_auc"))


def predict_per_category(spark, sf_dir):
    train, score = _matrices(spark, sf_dir)
    _, model = jobs.fit_categories(train, score)
    rows = [model.score(m, ["user_id", "sku_id", "cate"]).select(F.lit(name).alias("matrix"), "user_id", "sku_id", "cate", "pred_prob")
            for name, m in (("train", train), ("score", score))]
    return rows[0].unionByName(rows[1])


# --- ingestion, storage and streams -----------------------------------------

def ingest_actions(spark, sf_dir):
    root = lasting_dir(spark, "ingest_actions", sf_dir)
    return ingest.ingest_actions(spark, f"{sf_dir}/actions.parquet", f"{root}/log", f"{root}/quarantine")


def ingest_comments(spark, sf_dir):
    root = lasting_dir(spark, "ingest_comments", sf_dir)
    return ingest.ingest_comments(spark, f"{sf_dir}/comments.parquet", f"{root}/table", f"{root}/quarantine")


def action_stream_ingest(spark, sf_dir):
    root = stream_dir(spark, "action_stream_ingest", sf_dir)
    streams.action_stream_ingest(spark, stream_source(spark, sf_dir), f"{root}/log", f"{root}/quarantine", f"{root}/checkpoint")
    return ingest.read_action_log(spark, f"{root}/log")


def stream_user_sku_counts(spark, sf_dir):
    root = stream_dir(spark, "stream_user_sku_counts", sf_dir)
    return streams.stream_user_sku_counts(spark, stream_source(spark, sf_dir), f"{root}/partials", f"{root}/checkpoint")


def feature_materialization(spark, sf_dir):
    t = _t(spark, sf_dir)
    store = FeatureStore(spark, f"{work_root(spark)}/feature_store", t.input_version())
    return jobs.store_feature_tables(store, t, CAL)[0]


def global_purchase_job(spark, sf_dir):
    root = fresh_dir(spark, "global_purchase_job")
    return jobs.global_purchase_job(_t(spark, sf_dir), f"{root}/score", f"{root}/submission", f"{root}/report").submission


def per_category_purchase_job(spark, sf_dir):
    root = fresh_dir(spark, "per_category_purchase_job")
    return jobs.per_category_purchase_job(_t(spark, sf_dir), f"{root}/score", f"{root}/submission", f"{root}/report").submission


def next_week_evaluation(spark, sf_dir):
    return jobs.next_week_evaluation(_t(spark, sf_dir), CAL)


def daily_scoring_job(spark, sf_dir):
    """Likely buyers on each of eight days, from a model stored before the first."""
    root, t = fresh_dir(spark, "daily_scoring_job"), _t(spark, sf_dir)
    jobs.store_purchase_model(t, f"{root}/model", CAL.later(-7))
    return jobs.daily_scores(t, f"{root}/model", [CAL.later(days) for days in range(8)], f"{root}/submissions")


def active_user_trend(spark, sf_dir):
    """Distinct active and buying users of each category by day, week and month,
    over the whole log."""
    t = _t(spark, sf_dir)
    return activity.active_user_trend(stabilize(activity.daily_users(t.actions, t.products)), t.products, H, shift(CAL.label_end, -1))


def module_attribution(spark, sf_dir):
    """Touches and credited purchases of each page module, over the whole log."""
    return attribution.module_attribution(_t(spark, sf_dir).actions, H, CAL.label_end)


# --- storage and coverage --------------------------------------------------------

def candidate_coverage(spark, sf_dir):
    t = _t(spark, sf_dir)
    return evaluation.candidate_coverage(t.actions, t.products, E)


def narrow_numeric_types(spark, sf_dir):
    """Writes all four tables with narrowed integer columns, reads them back and
    reports what that saves and which values have changed."""
    t = _t(spark, sf_dir)
    return quality.narrow_tables({name: getattr(t, name) for name in ("actions", "products", "users", "comments")},
                                 fresh_dir(spark, "narrow_tables"))


def score_matrix_features(spark, sf_dir):
    """The matrix a week later, whose candidates are scored."""
    t = _t(spark, sf_dir)
    return matrix.training_matrix(t.actions, t.products, t.users, t.comments, SCORING_CALENDAR)
