"""Readers for header-less CSV and relational databases, and the matching CSV writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Quotes inside a value are doubled, and values keep their spaces and line breaks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType | str,
                         sep: str = ",", null_value: str | None = None) -> DataFrame:
    """CSV without a header, columns named by position from ``schema``; ``null_value``
    (such as '?') reads as NULL. Quoted values may hold separators, quotes and line breaks."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, header="false", sep=sep, multiLine="true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def write_csv_exactly(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV to a new folder so that every text comes back unchanged."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, header=str(header).lower()).csv(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A database table or ``(SELECT ...) q`` subquery, split into ``partitions`` range
    reads on a numeric ``partition_column`` so the read is parallel."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)
