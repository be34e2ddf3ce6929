"""Line protocol text: escaping and number formatting.

``measurement,tag=value field=value time``. Commas and spaces are escaped
with a backslash in the measurement; commas, equals signs and spaces in
tag keys, tag values and field keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def escape_measurement(col) -> Column:
    return F.regexp_replace(col, r"([, ])", r"\\$1")


def escape_key(col) -> Column:
    return F.regexp_replace(col, r"([,= ])", r"\\$1")


@F.pandas_udf(T.StringType())
def float_text(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back as the same double.

    Plain with at least one fraction digit for magnitudes from 1e-4 to
    below 1e16, else exponent form ('1e-05', '1.5e+16'). The JVM's own
    double-to-text rendering switches notation at other magnitudes and is
    not always the shortest, so this small Arrow-batched helper renders it.
    """
    return values.map(lambda v: None if v is None or v != v else repr(float(v)))
