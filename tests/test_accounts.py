"""Reconciled readings, fee movements and credit allocations on hand-made ledgers.

All names, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from meterledger.operators import allocation, ranking, revenue
from meterledger.operators.reconciliation import readings_reconciliation
from meterledger.plans import jobs, statements
from meterledger.sources.tables import SCHEMAS, LedgerTables
from tests.ledger_fixture import ROWS, ledger


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_each_reading_ends_at_its_first_missing_step(spark):
    def sub(key, inst, plan, partner):
        return (key, inst, None, None, plan, partner, None, None, None)
    subs = [sub(1, "A", 10, 1), sub(2, "A", 99, 1),  # one of two claims reaches the statement
            sub(3, "B", 99, 1), sub(4, "C", 10, 1), sub(5, "D", 10, 9), sub(6, "E", 10, 1), sub(7, None, 10, 1),
            # The first passes the plan but has no plant, the second has a plant but no plan.
            sub(8, "F", 10, 1), sub(9, "F", None, 1)]
    links = [(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (4, 77), (5, 1), (6, 3), (7, 1), (9, 1)]
    plants = [(1, None, 1, None, None, None), (2, None, 2, None, None, None), (3, None, None, None, None, None)]
    tariffs = [(1, 2023, 1, D("1")), (2, 2023, 1, None), (2, 2023, 1, D("1"))]
    march, sept = _d("2023-03-09"), _d("2023-09-01")
    readings = [(i, march, "10", text, None, "f") for i in "ABCDEFZ" for text in ("1", "N/D")]
    readings += [("A", sept, "5", "0", None, "f"), ("A", _d("2021-12-31"), "5", "0", None, "f")]
    base = ledger(spark)
    tables = LedgerTables.of(spark, **{n: base.table(n) for n in ROWS} | {n: _frame(spark, n, r) for n, r in (
        ("subscribers", subs), ("plant_links", links), ("plants", plants), ("tariffs", tariffs), ("readings", readings))})
    got = {(r.month_start.month, r.outcome): tuple(r)[2:] for r in readings_reconciliation(tables).collect()}
    lost = (2, 1, 11, 0, None)
    assert got == {
        (3, "on_statement"): (2, 1, 11, 8, 44),  # two links to plant 1, and two tariff rows at plant 2
        (3, "no_subscriber"): lost, (3, "no_plan"): lost, (3, "no_plant"): (4, 2, 22, 0, None), (3, "no_partner"): lost,
        (3, "no_tariff"): lost, (9, "no_tariff"): (1, 0, 5, 0, None)}
    assert sum(r[3] for r in got.values()) == statements.statement_facts(spark, tables).count()


def test_reconciliation_accounts_for_every_row(spark, odd_dir, tmp_path):
    found = jobs.reconcile_readings(spark, odd_dir, str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out"))
    assert rows.agg(F.sum("reading_rows")).first()[0] == found["readings"] > 0
    assert rows.agg(F.sum("statement_rows")).first()[0] == statements.statement_facts(spark, odd_dir).count()


def test_fees_move_by_new_raised_lowered_and_lost_subscriptions(spark):
    def sub(key, plan, signed, cancelled=None, partner=1):
        return (key, None, None, None, plan, partner, None, signed and _d(signed), cancelled and _d(cancelled))
    subs = [sub(1, 10, "2020-01-01"), sub(2, 20, "2022-02-28", "2022-04-01"), sub(3, 99, "2022-01-31"),
            sub(4, 10, "2022-02-01", "2022-02-28"),  # within one month: never active at its end
            sub(5, 10, None), sub(6, 20, "2026-01-01"), sub(7, 20, "2021-01-01", "2022-01-31", None), sub(8, 20, "2020-01-01", "2021-12-31")]
    plans = [(10, 100, D("50.00"), None), (20, 100, D("7.00"), None)]
    history = [(10, 100, D("60.00"), None, dt.datetime(2022, 2, 3)), (10, 100, None, None, dt.datetime(2022, 3, 3)),
               (99, 100, D("5.00"), None, dt.datetime(2022, 1, 3)), (20, 1, D("6.50"), None, dt.datetime(2021, 12, 5))]
    got = revenue.recurring_fee_movements(_frame(spark, "subscribers", subs), _frame(spark, "plans", plans),
                                          _frame(spark, "plan_history", history), last=_d("2022-05-01")).collect()
    assert {(r.partner_id, r.month_start.month): tuple(float(x) for x in r[2:]) for r in got} == {
        # active, opening, new, raised, lowered, lost, closing
        (1, 1): (2, 50, 0, 0, 0, 0, 50), (1, 2): (3, 50, 7, 10, 0, 0, 67), (1, 3): (3, 67, 0, 0, -10, 0, 57),
        (1, 4): (2, 57, 0, 0, 0, -7, 50), (1, 5): (2, 50, 0, 0, 0, 0, 50), (None, 1): (0, 6.5, 0, 0, 0, -6.5, 0)}


def test_shares_add_up_to_exactly_100(spark, small_dir, tmp_path):
    subs = [(k, f"x#{inst}", None, None, plan, None, None, _d(signed), None) for k, inst, plan, signed in (
        (1, "b", 10, "2025-01-01"), (2, "a", 10, "2025-01-01"), (3, "c", 10, "2025-12-31"), (4, "c", 30, "2025-01-01"),
        (5, "", 10, "2025-01-01"), (6, "d", 10, "2026-01-01"))]
    plans = [(10, 500, None, None), (30, 0, None, None)]
    got = allocation.credit_allocation_list(
        _frame(spark, "subscribers", subs), _frame(spark, "plans", plans), _frame(spark, "plant_links", [(k, 1) for k in range(1, 7)] * 2),
        _frame(spark, "plants", [(1, None, 5, None, None, None)]), _d("2025-12-31"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("a", 500, D("33.333334")), ("b", 500, D("33.333333")), ("c", 500, D("33.333333"))]
    lists = spark.read.option("header", True).csv(jobs.write_credit_allocation_lists(spark, small_dir, str(tmp_path / "lists"), _d("2025-12-31")))
    totals = lists.groupBy("plant_id").agg(F.sum(F.col("share_pct").cast("decimal(9,6)")).alias("total"))
    assert totals.count() > 1 and totals.where("total <> 100").isEmpty()


def test_a_large_group_is_numbered_in_several_ranges(spark):
    rows = spark.range(20000).selectExpr("id", "IF(id % 10 = 0, id % 7, -1) AS team", "id % 3 AS score")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = ranking.number_rows(rows, "team", order, "position").collect()
    teams: dict[int, list] = {}
    for r in got:
        teams.setdefault(r.team, []).append(r)
    assert len(got) == 20000
    for members in teams.values():
        ranked = sorted(members, key=lambda r: (-r.score, r.id))
        assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
