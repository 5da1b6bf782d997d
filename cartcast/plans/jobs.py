"""End-to-end purchase-prediction jobs.

Both jobs build a training matrix and a scoring matrix a week later, fit
boosted trees, roll sku-level probabilities up to ``(user, cate, shop)``
triples, tune a threshold against the training week's purchases and export
the triples of the scoring week.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.calendar import DEFAULT_CALENDAR, Calendar, as_date, shift
from cartcast.functions.expressions import in_window
from cartcast.operators.boosting import BoostingSettings
from cartcast.operators.evaluation import select_by_threshold, threshold_sweep, weighted_f_score
from cartcast.operators.labels import candidate_labels, purchase_truth
from cartcast.operators.features import sku_conversion, user_conversion
from cartcast.operators.matrix import RATIO_WITHOUT_BASE, assemble_matrix, feature_tables, training_matrix
from cartcast.operators.model import PurchaseModel, grouped_auc, train_gbt, validation_metrics
from cartcast.operators.ranking import rank_scores, rank_thresholds, rollup_scores, top_k_scores
from cartcast.operators.sampling import stratified_split, trainable_categories
from cartcast.operators.stable import stabilize
from cartcast.sources.export import write_scores, write_submission
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.tables import Tables


@dataclass
class JobResult:
    """The chosen triples, and the report written beside them."""

    submission: DataFrame
    threshold: float | None
    in_sample_score: float | None
    report: DataFrame


@dataclass
class TunedModel:
    """A purchase model, the threshold for summed scores that did best in the
    training week, and how model and threshold did there."""

    model: PurchaseModel
    threshold: float | None
    in_sample_score: float | None
    metrics: DataFrame
    triples: DataFrame


def build_matrix(t: Tables, cal: Calendar) -> DataFrame:
    return stabilize(training_matrix(t.actions, t.products, t.users, t.comments, cal))


def build_matrices(t: Tables, cal: Calendar = DEFAULT_CALENDAR, week: int = 7):
    """Training matrix at ``cal`` and scoring matrix ``week`` days later, each
    materialized once (they feed several fits and scorings)."""
    return build_matrix(t, cal), build_matrix(t, cal.later(week))


def truth_of(t: Tables, cal: Calendar) -> DataFrame:
    return purchase_truth(t.actions, t.products, cal.cutoff, cal.label_end)


def _tune(triples: DataFrame, t: Tables, cal: Calendar, groups: int):
    best = threshold_sweep(triples, truth_of(t, cal), rank_thresholds(triples, groups)).first()
    return (None, None) if best is None else (best["threshold"], best["score"])


def tuned_model(t: Tables, train: DataFrame, cal: Calendar, settings: BoostingSettings | None = None,
                groups: int = 1000, seed: int = 4) -> TunedModel:
    """Fit one model to the matrix ``train`` of ``cal`` and tune its threshold
    against that week's purchases."""
    split = stabilize(stratified_split(train, seed=seed))
    model = train_gbt(split, settings)
    scored = stabilize(model.score(split, ["user_id", "sku_id", "label", "is_validation"]))
    triples = stabilize(rollup_scores(scored, t.products))
    return TunedModel(model, *_tune(triples, t, cal, groups), stabilize(validation_metrics(scored)), triples)


def score_triples(t: Tables, model: PurchaseModel, matrix: DataFrame) -> DataFrame:
    """Summed scores of the matrix rows per user, category and shop."""
    return stabilize(rollup_scores(model.score(matrix, ["user_id", "sku_id", "label"]), t.products))


def _reaching(triples: DataFrame, threshold: float | None) -> DataFrame:
    return triples.limit(0) if threshold is None else select_by_threshold(triples, threshold)


def _write_report(report: DataFrame, threshold: float | None, in_sample: float | None, path: str) -> DataFrame:
    (report.select("*", F.lit(threshold).cast("double").alias("threshold"), F.lit(in_sample).cast("double").alias("in_sample_score"))
     .write.mode("overwrite").parquet(path))
    return report.sparkSession.read.parquet(path)


def global_purchase_job(t: Tables, score_path: str, submission_path: str, report_path: str,
                        cal: Calendar = DEFAULT_CALENDAR, settings: BoostingSettings | None = None,
                        groups: int = 1000, seed: int = 4) -> JobResult:
    """One model for all categories; exports the scoring triples whose summed
    score reaches the threshold tuned (in sample) on the training week. The report
    has AUC and log loss of training and validation rows, the threshold and its
    in-sample score."""
    train, score = build_matrices(t, cal)
    tuned = tuned_model(t, train, cal, settings, groups, seed)
    triples = score_triples(t, tuned.model, score)
    write_scores(rank_scores(triples), score_path, log=True)
    sub = write_submission(_reaching(triples, tuned.threshold), submission_path)
    report = _write_report(tuned.metrics, tuned.threshold, tuned.in_sample_score, report_path)
    return JobResult(sub, tuned.threshold, tuned.in_sample_score, report)


def fit_categories(train: DataFrame, score: DataFrame, settings: BoostingSettings | None = None, seed: int = 4):
    """The rows of all trainable categories, split, and a model for each."""
    cats = trainable_categories(train, score).select("cate")
    split = stabilize(stratified_split(stabilize(train.join(cats, "cate", "left_semi")), seed=seed, by="cate"))
    return split, train_gbt(split, settings, by="cate")


def category_auc(split: DataFrame, model: PurchaseModel) -> DataFrame:
    """Validation AUC of each category's model, all from one scoring pass."""
    return grouped_auc(model.score(split.where("is_validation"), ["cate", "label"]), ["cate"])


def per_category_purchase_job(t: Tables, score_path: str, submission_path: str, report_path: str,
                              cal: Calendar = DEFAULT_CALENDAR, settings: BoostingSettings | None = None,
                              groups: int = 100, k: int = 20001, seed: int = 4) -> JobResult:
    """One model per trainable category; exports the best ``k`` scoring triples.
    The report has each category's validation AUC, and the tuned threshold, which
    isn't applied, with its in-sample score."""
    train, score = build_matrices(t, cal)
    split, model = fit_categories(train, score, settings, seed)
    threshold, in_sample = _tune(score_triples(t, model, train), t, cal, groups)
    triples = score_triples(t, model, score)
    write_scores(rank_scores(triples), score_path, log=False)
    sub = write_submission(top_k_scores(triples, k), submission_path)
    return JobResult(sub, threshold, in_sample, _write_report(category_auc(split, model), threshold, in_sample, report_path))


# --- a model carried forward in time --------------------------------------------

def next_week_evaluation(t: Tables, cal: Calendar = DEFAULT_CALENDAR, settings: BoostingSettings | None = None,
                         groups: int = 1000) -> DataFrame:
    """Fit and tune a week before ``cal`` and judge the same model and threshold at
    ``cal``, by purchases that neither has seen. One row per cutoff; AUC and log
    loss are those of the held-out rows at the first and of all rows at the second."""
    earlier = cal.later(-7)
    train, later = build_matrix(t, earlier), build_matrix(t, cal)
    tuned = tuned_model(t, train, earlier, settings, groups)
    scored = stabilize(tuned.model.score(later, ["user_id", "sku_id", "label"]))
    at_cal = validation_metrics(scored.withColumn("is_validation", F.lit(True)))
    parts = []
    for c, matrix, metrics, triples in ((earlier, train, tuned.metrics, tuned.triples), (cal, later, at_cal, rollup_scores(scored, t.products))):
        counts = matrix.agg(F.count("*").alias("candidates"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("positives"))
        judged = weighted_f_score(triples, truth_of(t, c), float("inf") if tuned.threshold is None else tuned.threshold)
        # Each of the three has one row.
        parts.append(counts.join(metrics.where("part = 'validation'").select("auc", "logloss"), how="left").join(judged).select(
            F.lit(c.cutoff).alias("cutoff"), "candidates", "positives", "truth_rows", "auc", "logloss",
            F.lit(tuned.threshold).cast("double").alias("threshold"), "n_pair", "tp_pair", "n_triple", "tp_triple", "score"))
    return parts[0].unionByName(parts[1])


def store_purchase_model(t: Tables, folder: str, cal: Calendar, settings: BoostingSettings | None = None) -> None:
    """Fit and tune a model at ``cal`` and write it to ``folder`` with its threshold."""
    tuned = tuned_model(t, build_matrix(t, cal), cal, settings)
    tuned.model.save(folder, threshold=tuned.threshold)


def daily_scores(t: Tables, folder: str, days: list[Calendar], submissions: str, parallelism: int = 4) -> DataFrame:
    """The triples that a stored model picks at each cutoff of ``days``, with their
    summed scores, and a submission file per cutoff. Nothing is fitted, and a cutoff
    reads no action at or after it."""
    model, about = PurchaseModel.load(t.spark, folder)

    def one(cal: Calendar) -> DataFrame:
        before = t.actions.where(in_window(None, cal.cutoff))
        matrix = stabilize(training_matrix(before, t.products, t.users, t.comments, cal))
        chosen = _reaching(score_triples(t, model, matrix), about["threshold"])
        write_submission(chosen, f"{submissions}/{cal.cutoff}")
        return chosen.select(F.lit(cal.cutoff).alias("cutoff"), "user_id", "cate", "shop_id", "pred_prob")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, days))


def weekly_backtest(t: Tables, cutoffs, score_pairs: Callable[[DataFrame], DataFrame],
                    groups: int = 1000, parallelism: int = 4) -> DataFrame:
    """At each cutoff: candidates, positives, scored triples, truth rows and
    the best threshold and score of ``score_pairs`` (a function adding
    ``pred_prob`` to labelled candidate pairs). Each cutoff reads only
    actions before its label week ends; cutoffs are independent and run as
    concurrent jobs."""

    def one(cutoff):
        e = as_date(cutoff)
        labels = stabilize(candidate_labels(t.actions, t.products, e))
        counts = labels.agg(F.count(F.lit(1)).alias("c"), F.sum("label").alias("p")).first()
        triples = stabilize(rollup_scores(score_pairs(labels), t.products))
        truth = purchase_truth(t.actions, t.products, e, shift(e, 7))
        n_triples, truth_rows = triples.count(), truth.count()
        best = threshold_sweep(triples, truth, rank_thresholds(triples, groups)).first()
        return (e, counts["c"], counts["p"] or 0, n_triples, truth_rows,
                None if best is None else best["threshold"], None if best is None else best["score"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one, list(cutoffs)))
    return t.spark.createDataFrame(rows, "cutoff date, candidates long, positives long, triples long, "
                                         "truth_rows long, threshold double, score double")


def store_feature_tables(store: FeatureStore, t: Tables,
                         cal: Calendar = DEFAULT_CALENDAR) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write (or reuse) every feature table of one matrix. Returns a report
    ``feature_name, window_start, window_end, row_count`` and the stored tables."""
    tables = feature_tables(t.actions, t.products, t.users, t.comments, cal)
    s, e, h = cal.feature_start, cal.cutoff, cal.history_start
    windows = {
        "user_sku_trailing": (shift(e, -30), e),
        "product_dimension": (None, None),
        "user_dimension": (None, None),
        "user_conversion": (h, e),
        "sku_conversion": (h, e),
        "comment_rates": (s, e),
        "decayed_activity": (s, e),
        "user_cate_trailing": (s, e),
        "candidate_labels": (e, cal.label_end),
    }
    stored, rows = {}, []
    for name, (ws, we) in windows.items():
        params = {"start": ws, "end": we, "feature_start": s, "cutoff": e, "history_start": h,
                  "candidate_days": cal.candidate_days, "label_days": cal.label_days}
        stored[name] = store.get_or_build(name, params, lambda name=name: tables[name])
        rows.append((name, ws, we, stored[name].count()))
    report = t.spark.createDataFrame(
        rows, "feature_name string, window_start date, window_end date, row_count long")
    return report, stored


def matrix_from_store(store: FeatureStore, t: Tables, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The training matrix assembled from stored feature tables. Stored ratios
    are null where there is nothing to divide by, so the matrix, which tells
    buyers from others there, computes its two conversion tables itself."""
    ratios = {"user_conversion": user_conversion(t.actions, cal.history_start, cal.cutoff, RATIO_WITHOUT_BASE),
              "sku_conversion": sku_conversion(t.actions, cal.history_start, cal.cutoff, RATIO_WITHOUT_BASE)}
    return assemble_matrix(store_feature_tables(store, t, cal)[1] | ratios)
