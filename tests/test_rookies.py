"""Rookies' earlier months, the structure table and moved policies on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerflow.jobs import agency
from ledgerflow.plans.agency import bonuses, directors

D = dt.date
PREMIUMS = ("cutoff date, policy string, product_code string, transaction_name string, policy_status string, issuing_agent string, "
            "servicing_agent string, applied_date date, ack_date date, freelook_days int, fyp int, topup int")


def _premium(cutoff, policy, applied, status="IF", fyp=10, product="B"):
    return (cutoff, policy, product, "Contract Issue", status, "a", "a", applied, applied, 30, fyp, None)


def test_rookies_keep_premiums_of_earlier_snapshots(spark):
    """January's snapshot has p1 to p3; p2 is cancelled in February's, and p1 shows there once more."""
    jan, feb, mar = D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)
    rows = [_premium(jan, "p1", D(2024, 1, 9)), _premium(jan, "p2", D(2024, 1, 9)), _premium(jan, "p3", D(2024, 1, 20), fyp=5), _premium(jan, "p3", D(2024, 1, 20), fyp=5),
            _premium(jan, "old", D(2023, 12, 30), fyp=500), _premium(feb, "p1", D(2024, 1, 9), fyp=11), _premium(feb, "p2", D(2024, 1, 9), "FL"),
            _premium(feb, "p4", D(2024, 2, 5), fyp=100), _premium(mar, "p5", D(2024, 3, 5), fyp=1000), _premium(mar, "p5", D(2024, 3, 5), fyp=2000, product="R")]
    agents = spark.createDataFrame([(c, "a", D(2024, 1, 5)) for c in (jan, feb, mar)], "cutoff date, agent string, appointed_date date")
    got = {r.cutoff: r for r in bonuses.rookie_progress(agents, spark.createDataFrame(rows, PREMIUMS)).collect()}
    assert [(r.rookie_month, r.fyp_month, r.fyp_accum, r.cc_month, r.cc_accum) for _, r in sorted(got.items())] == [
        (1, 25, 25, 3, 3), (2, 100, 116, 1, 3), (3, 3000, 3116, 1, 4)]


def test_structure_has_45_columns_and_names(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    table = agency.agent_structure(spark, tables_dir)
    assert len(table.columns) == 45 and table.groupBy("cutoff", "agent").count().where("count > 1").isEmpty()
    same = agency.nearest_managers(spark, tables_dir).join(table.drop("grade"), ["cutoff", "agent"])
    for grade in ("fm", "dm", "rm", "gm"):
        assert same.where(~F.col(grade).eqNullSafe(F.col(f"{grade}_code"))).isEmpty()
    group = agency.indirect_whole_group(spark, tables_dir).join(table, ["cutoff", "agent"])
    whole = F.coalesce(*[F.when(F.col(f"{g}_code") == F.col("direct_leader_code"), F.col(f"{g}_whole_code")) for g in ("fm", "dm", "rm", "gm")])
    assert group.where(~F.col("whole_group").eqNullSafe(whole)).isEmpty() and group.where("whole_group <> direct_leader_code").count() > 0
    names = table.select("cutoff", F.col("agent").alias("code"), F.col("name").alias("own"))
    assert table.select("cutoff", F.col("dm_whole_code").alias("code"), "dm_whole_name").join(names, ["cutoff", "code"]).where(
        ~F.col("dm_whole_name").eqNullSafe(F.col("own"))).isEmpty()


def test_moves_to_risen_trainees_do_not_count(spark):
    end = D(2024, 3, 31)
    agents = spark.createDataFrame([(end, "same", D(2024, 1, 1), D(2024, 1, 1)), (end, "risen", D(2024, 2, 1), D(2024, 1, 1))],
                                   "cutoff date, agent string, appointed_date date, trainee_appointed_date date")
    moves = spark.createDataFrame([("p1", "same", D(2024, 1, 1), D(2024, 3, 1)), ("p2", "risen", D(2024, 1, 1), D(2024, 3, 1)),
                                   ("p3", "risen", D(2024, 2, 2), D(2024, 3, 1)), ("p4", "same", D(2024, 1, 1), D(2024, 4, 1))],
                                  "policy string, current_agent string, old_start_date date, current_start_date date")
    assert {r.policy for r in directors.counted_transfers(moves, agents).collect()} == {"p1", "p3"}
