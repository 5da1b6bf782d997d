"""Distinct users over windows of days, against a plain count."""

import datetime as dt
import random

from cartcast.operators.activity import active_user_trend, daily_users
from tests.helpers import actions_df, products_df


def test_windows_count_each_user_once(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(6), rng.randrange(5), f"2018-02-{rng.randrange(1, 29):02d} 10:00:00", rng.choice([1, 1, 2])) for _ in range(60)]
    products = products_df(spark, [(s, 1, 1, s % 2) for s in range(4)])  # 4 is unknown
    trend = active_user_trend(daily_users(actions_df(spark, rows + rows[:9] + [(1, 1, None, 2)]), products), products, dt.date(2018, 2, 10), dt.date(2018, 3, 20))
    found = {(r["day"], r["cate"]): tuple(r)[2:] for r in trend.collect()}
    assert len(found) == 39 * 2
    for (day, cate), counts in found.items():
        def users(n, types):
            days = {f"{day - dt.timedelta(k)} 10:00:00" for k in range(n)}
            return len({u for u, s, t, k in rows if t in days and k in types and s < 4 and s % 2 == cate})
        assert counts == tuple(users(n, types) for types in ((1, 2), (2,)) for n in (1, 7, 30))


def test_what_windows_read_does_not_grow_with_users(spark):
    products = products_df(spark, [(1, 1, 1, 1)])
    of = lambda users: daily_users(actions_df(spark, [(u * 100_000, 1, f"2018-02-0{d} 10:00:00", 1) for u in range(users) for d in (1, 3)]), products)
    assert of(2).count() == of(40).count() == 2
