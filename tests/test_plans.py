"""Physical plans: no Python in batch jobs, few shuffles, pushed-down scans."""

import pytest

from roadpulse.plans import alerts as A
from roadpulse.plans import detection as D
from roadpulse.plans import fleet as Fl
from roadpulse.plans import gateway as G
from roadpulse.plans import points as P
from roadpulse.plans import reports as R
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.count()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [D.force_windows, D.threshold_alerts, D.crash_context, A.suppress_alerts,
        A.alert_feed, G.sensor_table, G.reading_channels, Fl.vehicle_state,
        Fl.vehicle_trail, P.store_points, P.route_panel, P.late_rows, R.session_summary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_force_windows_shuffles_twice(spark):
    plan = _plan(D.force_windows(spark, data_dir("sf0.01")))
    # one exchange spreads the scan by offset (which also removes replays),
    # one groups the windows; the offset partitioning is reused by the dedup
    assert plan.count("Exchange hashpartitioning") == 2, plan


def _read_schema(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("ReadSchema: ")[1].split("\n")[0]


def test_scans_read_only_needed_columns(spark):
    frames = D.frames(spark, data_dir("sf0.01")).select("rec_offset", "event_ms")
    assert _read_schema(frames) == "struct<rec_offset:bigint,value:string>"
    panel = P.accelerometer_panel(spark, data_dir("sf0.01"))
    plan = panel._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "_measurement" in pushed and "_field" in pushed
