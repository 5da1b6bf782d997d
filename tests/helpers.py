"""Small hand-built inputs for the tests."""

import datetime as dt
import math

from cartcast.sources.tables import ACTIONS_SCHEMA, COMMENTS_SCHEMA, PRODUCTS_SCHEMA, USERS_SCHEMA


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def actions_df(spark, rows):
    """rows: (user_id, sku_id, 'YYYY-MM-DD HH:MM:SS' or None, type)."""
    return spark.createDataFrame([(u, s, ts(t), None, k) for u, s, t, k in rows], ACTIONS_SCHEMA)


def products_df(spark, rows):
    """rows: (sku_id, brand, shop_id, cate)."""
    return spark.createDataFrame([(s, b, sh, c, None) for s, b, sh, c in rows], PRODUCTS_SCHEMA)


def users_df(spark, rows):
    """rows: (user_id, age, sex, user_lv_cd, city_level, province, city, county)."""
    return spark.createDataFrame([(u, a, s, None, lv, cl, p, c, co) for u, a, s, lv, cl, p, c, co in rows],
                                 USERS_SCHEMA)


def comments_df(spark, rows):
    """rows: ('YYYY-MM-DD', sku_id, comments, good, bad)."""
    return spark.createDataFrame([(dt.date.fromisoformat(d), s, c, g, b) for d, s, c, g, b in rows],
                                 COMMENTS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
