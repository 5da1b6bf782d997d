"""Product and user dimensions.

Both are keyed tables; a repeated key makes the job fail at run time (via
``raise_error``) rather than silently multiplying rows in later joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_ATTRIBUTES = ["age", "sex", "user_lv_cd", "city_level", "province", "city", "county"]
PRODUCT_ATTRIBUTES = ["brand", "shop_id", "cate"]




def product_dimension(products: DataFrame, check_unique: bool = True) -> DataFrame:
    """``sku_id, brand, shop_id, cate`` per catalogue sku; nulls stay null.
    Rows with a null sku_id are set aside."""
    dim = products.where(F.col("sku_id").isNotNull()).select("sku_id", *PRODUCT_ATTRIBUTES)
    return _unique(dim, "sku_id", "sku_id") if check_unique else dim


def user_dimension(users: DataFrame, check_unique: bool = True) -> DataFrame:
    """User attributes with every missing value set to 0; the registration
    date is dropped. Codes such as age -1 are kept."""
    dim = users.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in USER_ATTRIBUTES])
    return _unique(dim, "user_id", "user_id") if check_unique else dim


def _unique(dim: DataFrame, key: str, what: str) -> DataFrame:
    # The check must survive column pruning, so it is folded into a column
    # that the output keeps: the key itself, unchanged unless repeated.
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    guarded = F.when(n > 1, F.raise_error(F.concat(F.lit(f"repeated {what} "),
                                                   F.col(key).cast("string")))
                     .cast(dim.schema[key].dataType)).otherwise(F.col(key))
    return dim.select(guarded.alias(key), *[c for c in dim.columns if c != key])
