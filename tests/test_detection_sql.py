"""Detection and alert jobs equal their reference SQL on the landed tables."""

import pytest

from roadpulse.plans import alerts as A
from roadpulse.plans import detection as D
from tests.compare import assert_same, duck

CASES = [
    (D.force_windows, D.FORCE_WINDOWS_SQL),
    (D.crash_candidates, D.CRASH_CANDIDATES_SQL),
    (D.threshold_alerts, D.THRESHOLD_ALERTS_SQL),
    (D.crash_context, D.CRASH_CONTEXT_SQL),
    (D.flag_crash_windows, D.FLAG_CRASH_WINDOWS_SQL),
    (D.collect_windows, D.COLLECT_WINDOWS_SQL),
    (A.decode_alerts, A.DECODE_ALERTS_SQL),
    (A.suppress_alerts, A.SUPPRESS_ALERTS_SQL),
    (A.alert_buckets, A.ALERT_BUCKETS_SQL),
    (A.running_alert_counts, A.RUNNING_ALERT_COUNTS_SQL),
    (A.daily_alert_counts, A.DAILY_ALERT_COUNTS_SQL),
    (A.alert_history, A.ALERT_HISTORY_SQL),
    (A.unread_alerts, A.UNREAD_ALERTS_SQL),
    (A.alert_feed, A.ALERT_FEED_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, which, job, sql):
    from tests.compare import data_dir
    folder = data_dir(which)
    assert_same(job(spark, folder), duck(folder), sql)
