"""Shared operators on small built rows, each against a brute-force or direct statement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.functions import numbers
from ledgerflow.functions.dates import calendar_months_between, cycle_end, parse_ctime, service_months
from ledgerflow.functions.text import blank_to_null, sentinels_to_null, split_piece
from ledgerflow.functions.tiers import band_at_least, band_below
from ledgerflow.functions.udfs import register_udfs
from ledgerflow.operators import joins, sinks
from ledgerflow.operators.intervals import join_interval
from ledgerflow.operators.snapshots import join_offset_snapshot

D = dt.date


def test_interval_join_equals_brute_force_with_a_hot_key(spark):
    spans = [(i, "hot" if i % 3 else f"a{i}", D(2024, 1, 1) + dt.timedelta(days=i * 5),
              D(2024, 1, 1) + dt.timedelta(days=i * 5 + 40)) for i in range(30)]
    events = [("hot" if j % 4 else f"a{j % 30}", D(2023, 12, 20) + dt.timedelta(days=j)) for j in range(250)]
    s = spark.createDataFrame(spans, "sid int, account string, start date, end date")
    e = spark.createDataFrame(events, "account string, day date").distinct()
    got = sorted((r.sid, r.day) for r in join_interval(s, e, ["account"], "start", "end", "day").collect())
    want = sorted((sid, day) for sid, acc, a, b in spans for acc2, day in set(events)
                  if acc == acc2 and a <= day <= b)
    assert got == want


def test_offset_snapshot_reads_each_shifted_day(spark):
    daily = spark.createDataFrame([("x", D(2024, 1, 30), "1a1"), ("x", D(2024, 1, 31), "1a2"),
                                   ("x", D(2024, 2, 29), "1a3")], "account string, day date, b string")
    facts = spark.createDataFrame([(1, "x", D(2024, 1, 31)), (2, "x", D(2024, 1, 30)), (3, "y", D(2024, 1, 31))],
                                  "id int, account string, d date")
    out = join_offset_snapshot(facts, daily, ["account"], "day",
                               {"on": F.col("d"), "prev": F.date_sub("d", 1), "next": F.add_months("d", 1)},
                               ["b"], required="on")
    got = {r.id: (r.on_b, r.prev_b, r.next_b) for r in out.collect()}
    # 30 January plus one month clamps to 29 February.
    assert got == {1: ("1a2", "1a1", "1a3"), 2: ("1a1", None, "1a3")}


def test_validity_window_keeps_every_check(spark):
    facts = spark.createDataFrame([(1, "x", D(2024, 3, 10)), (2, "y", D(2024, 3, 10))], "fid int, account string, d date")
    checks = spark.createDataFrame([("x", D(2024, 2, 10), "A"), ("x", D(2024, 3, 1), "B"), ("x", D(2024, 2, 9), "C")],
                                   "account string, check_date date, grp string")
    out = joins.join_validity_window(facts, checks, ["account"], "d", "check_date")
    assert sorted((r.fid, r.grp) for r in out.collect()) == [(1, "A"), (1, "B"), (2, None)]


def test_case_insensitive_join_and_priority_union(spark):
    left = spark.createDataFrame([(" Field Region 1 ",), ("CIC",)], "team string")
    right = spark.createDataFrame([("FIELD REGION 1", "FIELD")], "label string, book string")
    assert [r.book for r in joins.join_case_insensitive(left, right, "team", "label").collect()] == ["FIELD"]
    p = spark.createDataFrame([(1, "p")], "k int, v string")
    f = spark.createDataFrame([(1, "f"), (2, "f")], "k int, v string")
    assert sorted(tuple(r) for r in joins.union_with_priority(p, f, ["k"]).collect()) == [(1, "p"), (2, "f")]


def test_text_and_number_functions(spark):
    df = spark.createDataFrame([("  ", "?", "GM-Lan-x", "1,234.5", 10.0), ("a", "None", "FM", "—", None)],
                               "a string, b string, c string, n string, inch double")
    r = df.select(blank_to_null("a").alias("a"), sentinels_to_null("b").alias("b"),
                  split_piece("c", "-", 2).alias("c"), numbers.parse_number("n").alias("n"),
                  numbers.convert_units("inch", numbers.INCH_TO_METRE).alias("m")).collect()
    assert [tuple(x) for x in r] == [(None, None, "Lan", 1234.5, 0.25), ("a", None, None, None, None)]


def test_date_rules(spark):
    df = spark.createDataFrame([(D(2024, 1, 31), D(2023, 12, 10), D(2023, 12, 11))], "d date, a date, b date")
    r = df.select(cycle_end("d").alias("e"), calendar_months_between("d", "a").alias("m"),
                  service_months("a", "d").alias("s10"), service_months("b", "d").alias("s11"),
                  parse_ctime(F.lit("Sun Oct  1 01:01:54 2023")).alias("t")).first()
    assert (r.e, r.m, r.s10, r.s11) == (D(2024, 2, 28), 1, 2, 1)
    assert r.t == dt.datetime(2023, 10, 1, 1, 1, 54)


def test_tier_bounds(spark):
    df = spark.createDataFrame([(744,), (745,), (1006,), (None,)], "s int")
    got = [r[0] for r in df.select(band_below(F.col("s"), ((745, "R5"), (832, "R4")), "R1")).collect()]
    assert got == ["R5", "R4", "R1", None]
    df2 = spark.createDataFrame([(0.69,), (0.7,), (0.9,)], "p double")
    got2 = [r[0] for r in df2.select(band_at_least(F.col("p"), ((0.7, 0.3), (0.9, 0.5)), 0.0)).collect()]
    assert got2 == [0.0, 0.3, 0.5]


def test_sinks(spark):
    root = tempfile.mkdtemp(prefix="sinks-")
    path = os.path.join(root, "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id int, v string")
    sinks.insert_absent(rows, path, ["id"])
    sinks.insert_absent(spark.createDataFrame([(2, "x"), (3, "c")], "id int, v string"), path, ["id"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    sinks.append_stamped(rows, os.path.join(root, "s"), "load_date", D(2024, 4, 1))
    assert spark.read.parquet(os.path.join(root, "s")).where("load_date = date'2024-04-01'").count() == 3
    q = sinks.sql_over_view(rows, "small_rows", "SELECT COUNT(*) AS n FROM small_rows WHERE id >= :k", {"k": 2})
    assert q.first().n == 2


def _files_below(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names
            if f.endswith((".parquet", ".json"))}


def test_replaced_partitions_leave_other_files_alone(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    table = lambda rows: spark.createDataFrame(rows, "id int, month date, v string")
    current = lambda: sorted(map(tuple, sinks.read_current(spark, root).collect()), key=str)
    a, b, c = D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)
    sinks.replace_partitions(table([(1, a, "x"), (2, b, "x"), (3, None, "x")]), root, "month")
    old, reader = _files_below(root), sinks.read_current(spark, root)
    assert sinks.replace_partitions(table([(4, c, "y"), (5, None, "y")]), root, "month", stale=["2024-02-01"]) == 2
    assert current() == [(1, a, "x"), (4, c, "y"), (5, None, "y")]
    assert {f: t for f, t in _files_below(root).items() if f in old} == old and reader.count() == 3
    assert sinks.partition_values(spark, root) == ["2024-01-01", "2024-03-01"]
    empty = tempfile.mkdtemp(prefix="parts-")
    sinks.replace_partitions(table([]), empty, "month")
    assert sinks.read_current(spark, empty).columns == ["id", "month", "v"]


def test_update_by_key_changes_open_rows_only(spark):
    root = tempfile.mkdtemp(prefix="keys-")
    rows = [(i, None if i % 2 else "done", i % 4) for i in range(12)]
    sinks.replace_partitions(spark.createDataFrame(rows, "id int, state string, bucket int"), root, "bucket")
    updates = spark.createDataFrame([(1, "new"), (1, "new"), (2, "late"), (99, "unknown"), (5, "new")], "id int, state string")
    update = lambda: sinks.update_by_key(root, updates, "id", ["state"], F.col("state").isNull())
    old = _files_below(root)
    assert update() == 2
    now = {r.id: r.state for r in sinks.read_current(spark, root).collect()}
    assert now == {i: "new" if i in (1, 5) else s for i, s, _ in rows}
    added = [f for f in _files_below(root) if f not in old and f.endswith(".parquet")]
    assert added and all("/bucket=1/" in f for f in added)
    old = _files_below(root)
    assert update() == 0 and _files_below(root) == old


def test_pandas_udf_from_sql(spark):
    register_udfs(spark)
    spark.createDataFrame([(100.0,), (None,)], "w double").createOrReplaceTempView("weights")
    got = [r[0] for r in spark.sql("SELECT scale_series(w, 0.45) FROM weights").collect()]
    assert abs(got[0] - 45.0) < 1e-4 and (got[1] is None or got[1] != got[1])
