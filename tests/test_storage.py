"""What later batches do to stored data: nothing is lost, retyped or renamed.

All rows are made up for the tests.
"""

from pyspark.sql import functions as F

from roadpulse.operators import archive as Ar
from roadpulse.plans.points import scan_points, write_points
from roadpulse.session import use_json_settings
from tests.rows import records


def test_wide_numbers_with_a_fraction_are_numbers(spark):
    use_json_settings(spark)
    recs = records(spark, [(0, "k", 0, '{"a": 1234567890123456789.0, "b": 1234567890123456789}')])
    kinds = {r.name: r.first_kind for r in Ar.infer_columns(Ar.object_records(recs)).collect()}
    assert kinds == {"a": "number", "b": "integer"}


def test_point_batches_of_one_day_are_all_kept(spark, tmp_path):
    store = str(tmp_path / "store")
    key = "_measurement string, sessionId string, deviceId string, _time long, _field string"

    def batch(*rows):
        return spark.createDataFrame(
            [("m", "s", None, t, "x", v) for t, v in rows], key + ", _value double")

    write_points(batch((1, 1.0), (2, 2.0)), store, 0)
    for _ in range(2):
        write_points(batch((2, 20.0), (3, 3.0)), store, 1)
    got = scan_points(spark, store).select("_time", "_value").orderBy(F.col("_time")).collect()
    assert [tuple(r) for r in got] == [(1, 1.0), (2, 20.0), (3, 3.0)]
