"""Toll stream entry points: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import table_path
from ledgerflow.streaming import toll


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ingest_to_tables(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Run the streaming ingest over the stored topic records until it has caught up;
    returns the events and rejects table paths."""
    root = scratch_path(spark, "toll")
    events, rejects = f"{root}/events", f"{root}/rejects"
    source = table_path(tables_dir, "toll_messages")
    if _is_folder(spark, source):
        folder, file_filter = source, None
    else:
        folder, file_filter = tables_dir, source.rsplit("/", 1)[-1]
    query = toll.start_toll_ingest(spark, folder, events, rejects, f"{root}/checkpoint",
                                   file_filter=file_filter)
    query.awaitTermination()
    return events, rejects


def toll_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, _ = ingest_to_tables(spark, tables_dir)
    return spark.read.schema(toll.EVENT_SCHEMA).parquet(events)


def toll_traffic_by_plaza_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toll.traffic_by_plaza_hour(toll_stream_ingest(spark, tables_dir))
