"""Column expressions: window predicates, decay weights, safe ratios, keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
constant bounds fold into literals that reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from cartcast.calendar import ACTION_TYPES, as_date


def ts_literal(day) -> Column:
    """Midnight starting ``day`` as a zone-less timestamp literal."""
    return F.lit(as_date(day).isoformat()).cast(TimestampNTZType())


def date_literal(day) -> Column:
    return F.lit(as_date(day).isoformat()).cast(DateType())


def in_window(start, end, col: str = "action_time") -> Column:
    """``start <= col < end`` on a zone-less timestamp column. A null time is
    in no window. ``start=None`` leaves the window open on the left."""
    c = F.col(col)
    cond = c < ts_literal(end)
    if start is not None:
        cond = (c >= ts_literal(start)) & cond
    return cond


def in_date_window(start, end, col: str = "dt") -> Column:
    """``start <= col < end`` on a date column."""
    c = F.col(col)
    return (c >= date_literal(start)) & (c < date_literal(end))


def decay_weight(cutoff, col: str = "action_time") -> Column:
    """``exp(-d)`` with ``d`` the whole 24-hour periods from the action to the
    cutoff, rounded down: noon of the last day weighs 1, midnight starting the
    last day weighs ``exp(-1)``."""
    days = F.timestamp_diff("DAY", F.col(col), ts_literal(cutoff))
    return F.exp(-days.cast("double"))


def safe_ratio(num: Column, den: Column, on_zero=None) -> Column:
    """``num / den`` that never raises: ``0 / 0`` is null and ``x / 0`` is
    ``on_zero`` (null by default)."""
    num_d, den_d = num.cast("double"), den.cast("double")
    zero = F.lit(None).cast("double") if on_zero is None else F.lit(float(on_zero))
    return (F.when(den_d.isNull() | num_d.isNull(), F.lit(None).cast("double"))
            .when(den_d != 0, num_d / den_d)
            .when(num_d == 0, F.lit(None).cast("double"))
            .otherwise(zero))


def log_score(col: str = "pred_prob") -> Column:
    """Natural log of a score; null when the score is not positive."""
    c = F.col(col)
    return F.when(c > 0, F.log(c)).otherwise(F.lit(None).cast("double"))


def pair_key(user_col: str = "user_id", sku_col: str = "sku_id") -> Column:
    """Text key ``'<user_id>-<sku_id>'``; it splits back into the pair."""
    return F.concat_ws("-", F.col(user_col).cast("string"), F.col(sku_col).cast("string"))


def action_indicator_columns(types=ACTION_TYPES, prefix: str = "action_") -> list[Column]:
    """One 0/1 column per action type; every type gets a column whether or
    not it occurs."""
    return [(F.col("type") == k).cast("int").alias(f"{prefix}{k}") for k in types]
