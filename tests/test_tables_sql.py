"""Points, panels, fleet, report and sample jobs equal their reference SQL."""

import pytest

from roadpulse.plans import fleet as Fl
from roadpulse.plans import model as Mo
from roadpulse.plans import points as P
from roadpulse.plans import reports as R
from tests.compare import assert_same, data_dir, duck

CASES = [
    (P.store_points, P.STORE_POINTS_SQL),
    (P.downsample_series, P.DOWNSAMPLE_SERIES_SQL),
    (P.accelerometer_panel, P.ACCELEROMETER_PANEL_SQL),
    (P.route_panel, P.ROUTE_PANEL_SQL),
    (P.late_rows, P.LATE_ROWS_SQL),
    (P.archive_points, P.ARCHIVE_POINTS_SQL),
    (P.upsert_points, P.UPSERT_POINTS_SQL),
    (Fl.vehicle_state, Fl.VEHICLE_STATE_SQL),
    (Fl.vehicle_state_as_of, Fl.VEHICLE_STATE_AS_OF_SQL),
    (Fl.vehicle_trail, Fl.VEHICLE_TRAIL_SQL),
    (Fl.accelerometer_chart, Fl.ACCELEROMETER_CHART_SQL),
    (Fl.vehicle_roster, Fl.VEHICLE_ROSTER_SQL),
    (R.session_summary, R.SESSION_SUMMARY_SQL),
    (R.channel_coverage, R.CHANNEL_COVERAGE_SQL),
    (R.detector_lateness, R.DETECTOR_LATENESS_SQL),
    (R.alert_aftermath, R.ALERT_AFTERMATH_SQL),
    (Mo.tune_force_threshold, Mo.TUNE_FORCE_THRESHOLD_SQL),
    (Mo.prepare_training_samples, Mo.PREPARE_TRAINING_SAMPLES_SQL),
    (Mo.evaluate_threshold_rule, Mo.EVALUATE_THRESHOLD_RULE_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, which, job, sql):
    folder = data_dir(which)
    assert_same(job(spark, folder), duck(folder), sql)
