"""Observing a stage without changing its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count the rows passing a stage as the job runs.

    Returns the same rows and an ``Observation`` whose ``get`` holds
    ``{"rows": n}`` once an action over the returned frame has finished;
    the count is gathered with the job's own tasks, with no extra pass.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
