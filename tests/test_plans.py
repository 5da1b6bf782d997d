"""Physical plans: time bounds reach the Parquet scan, only needed columns are
read, and no Python UDF runs in the feature plans."""

from cartcast.operators import features as fx
from cartcast.operators import matrix
from cartcast.sources import ingest
from cartcast.sources.tables import Tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_are_pushed_into_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(fx.user_sku_counts(t.actions, "2018-03-01", "2018-04-09"))
    assert "PushedFilters: [IsNotNull(action_time), GreaterThanOrEqual(action_time" in plan
    assert "module_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_matrix_plan_has_no_python_and_prunes_columns(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(matrix.training_matrix(t.actions, t.products, t.users, t.comments))
    assert "Python" not in plan and "ArrowEval" not in plan
    for line in plan.split("\n"):
        if "ReadSchema" in line and "market_time" in line:
            raise AssertionError("catalogue scan reads market_time")


def test_windows_read_only_their_days_of_a_stored_log(spark, sf001, scratch):
    log = ingest.ingest_actions(spark, f"{sf001}/actions.parquet", f"{scratch}/log", f"{scratch}/quarantine")
    window = fx.action_window(log, "2018-03-01", "2018-03-04")
    assert "PartitionFilters: [isnotnull(action_date" in plan_of(window) and "action_date#" in plan_of(window).split("PartitionFilters: ")[1].split("]")[0]
    assert len(window.inputFiles()) and window.count() == fx.action_window(Tables(spark, sf001).actions, "2018-03-01", "2018-03-04").count()
