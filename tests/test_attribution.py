import datetime as dt

from cartcast.operators.attribution import module_attribution

DAY = dt.datetime(2018, 3, 1)


def test_credits_go_to_the_latest_earlier_touch(spark):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    rows = [
        (1, 10, at(0), 1, 100), (1, 10, at(1), 1, 200), (1, 10, at(1), 3, 300), (1, 10, at(1), 3, 300),  # three share the latest instant
        (1, 10, at(2), 2, 900), (1, 10, at(3), 2, 900), (1, 10, at(3), 2, 900),  # three purchases, none blocks another
        (2, 10, at(5), 1, None), (2, 10, at(485), 2, 100),  # exactly 480 hours later
        (3, 10, at(5), 1, 400), (3, 10, at(486), 2, 100),  # an hour too late
        (4, 10, at(6), 1, 400), (4, 10, at(6), 2, 400),  # not earlier
        (5, 10, None, 1, 500), (5, 10, at(-1), 1, 500), (5, 10, at(1), 2, 500),  # outside the span
    ]
    actions = spark.createDataFrame(rows, "user_id long, sku_id long, action_time timestamp, type int, module_id long")
    found = {r.module_id: (r.touches, round(r.purchases, 9)) for r in module_attribution(actions, "2018-03-01", "2018-04-01").collect()}
    assert {k: v for k, v in found.items() if v[0]} == {100: (1, 0.0), 200: (1, 1.0), 300: (2, 2.0), 400: (2, 0.0), None: (1, 1.0)}
    assert set(found) == {100, 200, 300, 400, None}
    assert module_attribution(actions.where("false"), "2018-03-01", "2018-04-01").count() == 0
