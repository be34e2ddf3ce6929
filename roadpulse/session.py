"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# JSON bodies may repeat a member name; like common JSON parsers, the last
# occurrence wins instead of the whole document being refused.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    **JSON_SETTINGS,
}


def build_session(app_name: str = "roadpulse", master: str | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_json_settings(spark)
    return spark


def use_json_settings(spark: SparkSession) -> None:
    """Apply the runtime settings that JSON decoding depends on."""
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; every executor can read it,
    so a table written there survives the loss of any executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let the Python workers of the session run this package's functions.

    The functions travel inside the tasks that call them, so no executor
    needs the package installed or a copy of its files.
    """
    import roadpulse
    cloudpickle.register_pickle_by_value(roadpulse)
