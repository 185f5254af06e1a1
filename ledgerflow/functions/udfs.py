"""Vectorised pandas UDFs, registered so SQL can call them.

Built-in expressions are preferred everywhere; these exist for callers who need a
Python function over a column, and run on Arrow batches rather than row by row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _scale(values: pd.Series, factor: pd.Series) -> pd.Series:
    """values x factor as float, batch by batch."""
    return (values.astype("float64") * factor.astype("float64")).astype("float32")


def scale_series():
    """The ``values x factor`` pandas UDF (float result)."""
    return pandas_udf(_scale, T.FloatType())


def register_udfs(spark: SparkSession) -> None:
    """Make the UDFs callable from SQL: ``scale_series(col, factor)``."""
    spark.udf.register("scale_series", scale_series())
