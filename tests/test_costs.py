"""Cost model on small made-up rows: book rules, allocation base, pools, shares and costs."""

from __future__ import annotations

import datetime as dt
import random

from ledgerflow.plans.lending import costs

M1, M2 = dt.date(2023, 11, 1), dt.date(2023, 12, 1)


def test_book_rules(spark):
    rows = [("CALL", "InDue Team", None, "1a2", M1), ("CALL", "InDue Team", None, "1a2", M2),
            ("FIELD", "field region 3 ", "r2", "2a", M2), ("HARDCALL", "Hard Call", None, "3a", M2),
            ("HARDCALL", "HARD CALL", "EARLY", "3a", M2), ("LEGAL", "Legal Agency A", None, "3a", M2),
            ("CALL", "TCC Team", None, "1a3", M2), ("CALL", "CIC Team", None, "1a1", M2)]
    df = spark.createDataFrame(rows, "feed string, team string, region string, aging_bucket string, month date")
    got = [(r.book, r.sub_book) for r in costs.normalize_books(df).collect()]
    assert got == [("M1-M4", "M2"), ("M2", "M2"), ("FIELD", "REGION 3"), ("HARD CALL", "LATE"),
                   ("HARD CALL", "EARLY"), ("LEGAL", "AGENCY"), ("EARLY CALL", "HARD CALL"), ("CIC", "CIC")]


def test_books_match_reference_sql(spark, tables_dir):
    from ledgerflow.plans.lending.costs_sql import NORMALIZE_BOOKS_SQL
    from ledgerflow.sources.tables import read_table
    from tests.helpers import assert_same_rows, run_sql

    got = costs.normalize_books(read_table(spark, tables_dir, "allocations"))
    assert_same_rows(got, run_sql(tables_dir, NORMALIZE_BOOKS_SQL))


def test_allocation_base_equals_plain_python(spark):
    rng = random.Random(5)
    day = lambda m, d: m.replace(day=d)
    feeds = [("CALL", "CIC Team", "CIC", "CIC"), ("FIELD", "Field Region 2", "FIELD", "REGION 2"), ("LEGAL", "Legal internal", "LEGAL", "LEGAL CALL")]
    given = []
    for _ in range(120):
        m, (feed, team, *_) = rng.choice([M1, M2]), rng.choice(feeds)
        given.append((m, f"a{rng.randrange(12)}", feed, day(m, rng.randint(1, 9)), day(m, rng.randint(10, 28)), team, None,
                      rng.choice(["1a1", "2a", "WO"]), rng.randrange(90), rng.choice([None, 5, 7])))
    cycles = [(f"a{i % 40}", day(m, 3 + i % 9), day(m, 28), rng.choice(["M1", "M1", "M2"]), "1a1", rng.choice(["A0", "AUTO_PAID", "AR_ALLOCATION", "SKIP_MAD"]), i, 2 * i)
              for i, m in enumerate([M1, M2] * 20)]
    books = {f: (b, s) for f, _, b, s in feeds}
    rows = [(m, a, *books[f], s, e, bucket, tad, p) for m, a, f, s, e, _, _, bucket, tad, p in given]
    held = {(m, a) for m, a, *_ in given}
    rows += [(d.replace(day=1), a, "M1", "M1 AR" if seg == "AR_ALLOCATION" else "M1 AA", d, e, b, tad, mad)
             for a, d, e, g, b, seg, mad, tad in cycles if g == "M1" and seg != "A0" and (d.replace(day=1), a) not in held]
    want = {}
    for key, *rest in [(r[:4], *r[4:]) for r in rows]:
        want.setdefault(key, []).append(rest)
    top = lambda xs: max((x for x in xs if x is not None), default=None)
    want = {k: (min(s), max(e), max(b), "WO" if max(b) == "WO" else max(b)[0], top(t), top(p), not k[3].startswith("M1 A"))
            for k, v in want.items() for s, e, b, t, p in [list(zip(*v))]}
    allocations = spark.createDataFrame(given + given[:9], "month date, account string, feed string, start_date date, end_date date, team string, "
                                        "region string, aging_bucket string, total_amount_due int, principal int")
    classified = spark.createDataFrame(cycles, "account string, invoice_date date, cycle_end date, `group` string, bucket string, segment string, mad int, tad int")
    got = costs.allocation_base(allocations, classified).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want
    assert {k[3] for k in want} >= {"M1 AR", "M1 AA"}


BONUSES = "month date, collector string, role string, book string, sub_book string, bonus int, contest int"


def _pools(spark):
    people = [(M2, "x", "COLLECTOR", "FIELD", "REGION 1", 900, None), (M2, "l", "TEAMLEADER", "FIELD", "REGION 1", 100, 0),
              (M2, "k", "TEAM LEADER", "FIELD", "REGION 1", 50, 50), (M2, "y", "COLLECTOR", "M2", "M2", 200, 50)]
    return costs.team_bonus_pool(
        spark.createDataFrame(people, BONUSES),
        spark.createDataFrame([(M2, "FIELD", "REGION 1", 60), (M2, "FIELD", "REGION 1", 40)], "month date, book string, sub_book string, allowance int"),
        spark.createDataFrame([(M2, "FIELD", "REGION 1", "2", 80), (M2, "FIELD", "REGION 1", "WO", 20)],
                              "month date, book string, sub_book string, debt_group string, bonus int"))


def test_bonus_pools_join_spellings_of_a_role(spark):
    got = {(r.book, r.role): (r.headcount, r.bonus_total, r.pool_1, r.pool_2, r.pool_wo) for r in _pools(spark).collect()}
    assert got == {("FIELD", "COLLECTOR"): (1, 1000, None, 80, 20), ("FIELD", "TEAM LEADER"): (2, 200, None, None, None),
                   ("M2", "COLLECTOR"): (1, 250, 250, None, None)}


def test_shares_add_up_to_pools_and_costs_to_the_report(spark):
    rows = [("a", "FIELD", "REGION 1", "2", 100, True), ("b", "FIELD", "REGION 1", "2", 300, True), ("c", "FIELD", "REGION 1", "WO", 0, True),
            ("d", "M1", "M1 AR", "1", 50, False), ("e", "M2", "M2", "1", 10, True), ("f", "M2", "M2", "1", 30, True)]
    base = spark.createDataFrame([(M2, *r) for r in rows], "month date, account string, book string, sub_book string, debt_group string, "
                                 "collected int, is_worked boolean")
    shares = costs.bonus_pro_rata(base, _pools(spark))
    got = {r.account: (r.collector_bonus, r.collector_group_bonus, r.team_lead_bonus) for r in shares.collect()}
    assert got == {"a": (250, 20, 50), "b": (750, 60, 150), "c": (0, 0, 0), "d": (0, 0, 0), "e": (62.5, 62.5, 0), "f": (187.5, 187.5, 0)}

    counts = costs.worked_accounts(base)
    payroll = spark.createDataFrame([(M2, "FIELD", 300, 2), (M2, "M2", 40, 1), (M2, "BOM", 60, 1), (M2, "Operating", 60, 0)],
                                    "month date, book string, cost int, headcount int")
    people = spark.createDataFrame([(M2, "x", "COLLECTOR", "FIELD", "REGION 1", 1, 1), (M2, "y", "COLLECTOR", "M2", "M2", 1, 1)], BONUSES)
    staff = costs.staff_cost_per_account(payroll, people, counts)
    # 300 and 40 over 3 and 2 accounts; the back office's 120 over two collectors, then over their accounts.
    assert {r.unit: (r.direct_cost, r.overhead_cost) for r in staff.collect()} == {"REGION 1": (100, 20), "M2": (20, 30)}
    spent = spark.createDataFrame([(M2, "M2", "", "PHONE", 10), (M2, "M1", "", "SMS", 12), (M2, "M1", "", "TTS", 12), (M2, "Operation", "", "OFFICE", 12)],
                                  "month date, book string, sub_book string, cost_type string, cost int")
    operating = costs.operating_cost_per_account(spent, staff)
    # 10 / 2 own, 12 / 2 / 2 common and 30 overhead; the region has no cost of its own, so no total.
    assert {r.unit: r.operating_cost for r in operating.collect()} == {"M2": 38, "REGION 1": None}
    bureau = spark.createDataFrame([("a", M2, 5), ("d", M2, None)], "account string, month date, debt_group int")
    cycles = spark.createDataFrame([("a", M2, 1), ("a", M2, 0)], "account string, invoice_date date, rb_ac int")
    profit = costs.account_profit_table(shares, staff, operating, bureau, cycles)
    by_account = {r.account: (r.staff_cost, r.operating_cost, r.rolled_back, r.worst_debt_group) for r in profit.collect()}
    assert by_account["a"] == (120, None, 1, 5) and by_account["d"] == (0, 4, 0, 1) and by_account["c"][3] == 5
    report = {r.sub_book: tuple(r)[3:] for r in costs.book_cost_report(profit).collect()}
    assert report == {"REGION 1": (3, 1, 400, 1200, 360, 0, 3.9), "M1 AR": (1, 0, 50, 0, 0, 4, 0.08), "M2": (2, 0, 40, 250, 100, 76, 10.65)}
