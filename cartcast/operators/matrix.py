"""The labelled training matrix: one row per candidate pair, 109 features.

Feature blocks are aggregated separately, those of one key are joined into one
table, and each of these is joined onto the labelled candidates with a left join.
AQE turns joins with small sides into broadcasts at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from cartcast.calendar import (ACTION_TYPES, CATE_TRAILING_DAYS, CONVERSION_TYPES,
                               DEFAULT_CALENDAR, USER_SKU_TRAILING_DAYS, Calendar)
from cartcast.operators import features as fx
from cartcast.operators.dimensions import (PRODUCT_ATTRIBUTES, USER_ATTRIBUTES,
                                           product_dimension, user_dimension)
from cartcast.operators.heavy_keys import heavy_keys, spread_join
from cartcast.operators.shared import shared_feature_tables
from cartcast.operators.stable import stabilize
from cartcast.operators.wide_counts import left_join

CATEGORICAL_FEATURES = ("user_id", "brand", "shop_id", "cate")
ID_COLUMNS = ("user_id", "cate", "shop_id", "brand")


def matrix_columns(us_days=USER_SKU_TRAILING_DAYS, uc_days=CATE_TRAILING_DAYS) -> list[str]:
    """Column order of the matrix: keys, label, then the feature blocks."""
    return (["user_id", "sku_id", "label"]
            + fx.trailing_columns("us", us_days, with_all=False)
            + PRODUCT_ATTRIBUTES + USER_ATTRIBUTES
            + [f"user_action_{k}_ratio" for k in CONVERSION_TYPES]
            + [f"product_action_{k}_ratio" for k in CONVERSION_TYPES]
            + ["comments", "good_comments", "bad_comments", "good_comments_rate", "bad_comments_rate"]
            + fx.trailing_columns("uc", uc_days, with_all=True)
            + [f"weights_action_{k}" for k in ACTION_TYPES])


def feature_columns(columns=None) -> list[str]:
    """The model's features in matrix order: everything but sku_id and label."""
    columns = columns if columns is not None else matrix_columns()
    return [c for c in columns if c not in ("sku_id", "label")]


def with_category(labels: DataFrame, products: DataFrame) -> DataFrame:
    """Labelled pairs with their ``cate`` as in the matrix, 0 for an unknown sku:
    all that sampling needs of it."""
    return labels.join(products.select("sku_id", "cate"), "sku_id", "left").select(
        "user_id", "sku_id", "label", F.coalesce("cate", F.lit(0)).cast("long").alias("cate"))


def fill_and_cast(df: DataFrame) -> DataFrame:
    """Set every gap left by the left joins to 0 and make ids integers."""
    filled = df.na.fill(0)
    return filled.select(*[F.col(c).cast("long").alias(c) if c in ID_COLUMNS else F.col(c)
                           for c in filled.columns])


def attach_attributes(pairs: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Candidate pairs with their sku's brand, shop and category and their
    user's attributes; unknown keys and nulls give 0."""
    out = (pairs.join(product_dimension(products, check_unique=False), "sku_id", "left")
           .join(user_dimension(users, check_unique=False), "user_id", "left"))
    return fill_and_cast(out.select(*pairs.columns, *PRODUCT_ATTRIBUTES, *USER_ATTRIBUTES))


# What a purchase ratio is for buyers without a single action of the other type.
# Those without purchases have no ratio and get 0.
RATIO_WITHOUT_BASE = 1e9


class FeatureTables(Mapping):
    """The tables a matrix joins, by name. The tables that come from the action
    log share one scan of it, which runs when the first of them is asked for."""

    ACTION_TABLES = ("candidate_labels", "user_sku_trailing", "user_conversion", "sku_conversion",
                     "user_cate_trailing", "decayed_activity")

    def __init__(self, others: dict[str, DataFrame], from_actions: Callable[[], dict[str, DataFrame]]):
        self._others = others
        self._from_actions = cache(from_actions)

    def __getitem__(self, name: str) -> DataFrame:
        return self._from_actions()[name] if name in self.ACTION_TABLES else self._others[name]

    def __iter__(self):
        return iter((*self.ACTION_TABLES, *self._others))

    def __len__(self) -> int:
        return len(self.ACTION_TABLES) + len(self._others)


def feature_tables(actions: DataFrame, products: DataFrame, users: DataFrame, comments: DataFrame,
                   cal: Calendar = DEFAULT_CALENDAR, on_zero: float | None = None) -> FeatureTables:
    """Every table the matrix joins, by name, for one calendar. Conversion
    ratios ``x / 0`` are ``on_zero``, null by default."""
    return FeatureTables({
        "product_dimension": product_dimension(products, check_unique=False),
        "user_dimension": user_dimension(users, check_unique=False),
        "comment_rates": fx.comment_rates(comments, cal.feature_start, cal.cutoff),
    }, lambda: shared_feature_tables(actions, products, cal, on_zero))


def assemble_matrix(t: Mapping[str, DataFrame]) -> DataFrame:
    """Join the feature tables onto the labelled candidates; one row per candidate.

    The tables of one key are joined into one first, so the candidates are moved once
    per key, and products and users with very many candidates don't fill a task."""
    candidates = t["candidate_labels"]
    counts = stabilize(candidates.select(F.explode(F.array(
        F.struct(F.lit("sku_id").alias("key"), F.col("sku_id").alias("value")), F.struct(F.lit("user_id").alias("key"), F.col("user_id").alias("value"))))
        .alias("k")).groupBy("k.key", "k.value").agg(F.count(F.lit(1)).alias("rows")))
    heavy = {key: heavy_keys(counts.where(F.col("key") == key), "value") for key in ("sku_id", "user_id")}
    of_sku = (t["product_dimension"].join(t["sku_conversion"], "sku_id", "full").join(t["comment_rates"], "sku_id", "full"))
    of_user = t["user_dimension"].join(t["user_conversion"], "user_id", "full")
    n = counts.where("key = 'sku_id'").agg(F.sum("rows")).first()[0] or 0
    m = left_join(candidates, t["user_sku_trailing"], ["user_id", "sku_id"], n)
    m = spread_join(spread_join(m, of_sku, "sku_id", heavy["sku_id"], n), of_user, "user_id", heavy["user_id"], n)
    # These keys need the sku's cate and shop from the catalogue.
    m = left_join(m, t["user_cate_trailing"], ["user_id", "cate"], n)
    m = left_join(m, t["decayed_activity"], ["user_id", "cate", "shop_id"], n)
    return fill_and_cast(m.select(*matrix_columns()))


def training_matrix(actions: DataFrame, products: DataFrame, users: DataFrame,
                    comments: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The labelled matrix for one calendar: candidates from the days before
    the cutoff, labels from the week after, features from before the cutoff
    only, so nothing at or after the cutoff leaks into a feature."""
    return assemble_matrix(feature_tables(actions, products, users, comments, cal, RATIO_WITHOUT_BASE))


def model_inputs(spark: SparkSession) -> DataFrame:
    """The ordered features of the matrix with their categorical flags."""
    rows = [(i + 1, c, c in CATEGORICAL_FEATURES) for i, c in enumerate(feature_columns())]
    schema = StructType([StructField("position", IntegerType(), False),
                         StructField("feature", StringType(), False),
                         StructField("categorical", BooleanType(), False)])
    return spark.createDataFrame(rows, schema)
