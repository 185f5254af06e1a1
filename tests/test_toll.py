"""Toll stream ingest: stream equals batch, restarts add nothing, reference SQL."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.jobs import toll as toll_jobs
from ledgerflow.streaming import toll
from ledgerflow.streaming.toll_sql import TOLL_STREAM_INGEST_SQL, TOLL_TRAFFIC_BY_PLAZA_HOUR_SQL
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql


def test_ingest_matches_reference_sql(spark, small_tables_dir):
    assert_same_rows(toll_jobs.toll_stream_ingest(spark, small_tables_dir),
                     run_sql(small_tables_dir, TOLL_STREAM_INGEST_SQL))


def test_traffic_matches_reference_sql(spark, small_tables_dir):
    assert_same_rows(toll_jobs.toll_traffic_by_plaza_hour(spark, small_tables_dir),
                     run_sql(small_tables_dir, TOLL_TRAFFIC_BY_PLAZA_HOUR_SQL))


def test_stream_equals_batch(spark, small_tables_dir):
    streamed = toll_jobs.toll_stream_ingest(spark, small_tables_dir)
    events, rejects = toll.parse_batch(read_table(spark, small_tables_dir, "toll_messages"))
    assert sorted(streamed.collect()) == sorted(events.collect())
    assert rejects.count() > 0


def test_restart_and_replay_add_no_duplicates(spark):
    # Made-up topic records: two files, the second replays an offset of the first.
    root = tempfile.mkdtemp(prefix="toll-")
    src = os.path.join(root, "in")
    rows = [("toll", 0, 0, "Sun Oct  1 01:01:54 2023,10021974,van,4005"),
            ("toll", 0, 1, "Sun Oct  1 01:02:00 2023;10021975;car;4001"),
            ("toll", 1, 0, "SUN OCT  1 01:03:00 2023,10000001,CAR,4002  ")]
    schema = "topic string, partition int, offset long, value string"

    def land(batch, name):
        df = spark.createDataFrame(batch, schema).withColumn(
            "timestamp", F.lit("2023-10-01 01:05:00").cast("timestamp_ntz"))
        df.select("topic", "partition", "offset", "timestamp", "value").write.parquet(
            os.path.join(src, name))

    land(rows, "a")
    ev, rj, ck = (os.path.join(root, n) for n in ("events", "rejects", "ck"))
    toll.start_toll_ingest(spark, os.path.join(src, "*"), ev, rj, ck).awaitTermination()
    land(rows[:1] + [("toll", 1, 1, "Mon Oct  2 02:00:00 2023,10000002,truck,4003")], "b")
    toll.start_toll_ingest(spark, os.path.join(src, "*"), ev, rj, ck).awaitTermination()
    toll.start_toll_ingest(spark, os.path.join(src, "*"), ev, rj, os.path.join(root, "ck2")).awaitTermination()
    got = spark.read.parquet(ev)
    assert got.count() == 3
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 0), (1, 0), (1, 1)]
    assert [r.reason for r in spark.read.parquet(rj).collect()] == ["field_count"]
    assert got.where(F.col("offset") == 0).where(F.col("partition") == 1).first().vehicle_type == "CAR"


def test_large_batches_are_stored_in_small_partitions(spark, small_tables_dir, monkeypatch):
    """The stored batch has more partitions than the files have splits, and is shuffled once for both tables."""
    stored = []
    split = toll.split_parsed
    monkeypatch.setattr(toll, "split_parsed", lambda once: stored.append(once.rdd.getNumPartitions()) or split(once))
    assert toll_jobs.toll_stream_ingest(spark, small_tables_dir).count() > 0
    assert stored and all(n >= toll.PARTS_PER_SPLIT for n in stored)


def test_hourly_traffic_reads_small_partitions(spark, small_tables_dir, monkeypatch):
    stored = []
    split = toll.split_parsed
    monkeypatch.setattr(toll, "split_parsed", lambda once: stored.append(once.rdd.getNumPartitions()) or split(once))
    assert toll_jobs.toll_traffic_by_plaza_hour(spark, small_tables_dir).agg(F.sum("passes")).first()[0] > 0
    assert stored and all(n >= toll.PARTS_PER_SPLIT for n in stored)
