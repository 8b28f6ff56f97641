"""Strict runs, corrections, claims, savings and plan changes on hand-made ledgers.

All names, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterledger import __main__ as command_line
from meterledger.operators import billing, claims, reports
from meterledger.operators.readings import generation_current
from meterledger.operators.statement import statement_rows
from meterledger.plans import jobs, statements
from meterledger.sources import write_month_partitioned
from meterledger.sources.tables import SCHEMAS, LedgerTables
from tests.ledger_fixture import ROWS, ledger


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="ml-billing-")


def with_rows(spark, **rows) -> LedgerTables:
    """The small ledger with some tables replaced."""
    base = ledger(spark)
    frames = {name: base.table(name) for name in ROWS}
    return LedgerTables.of(spark, **frames | {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def save(tables: LedgerTables, folder: str) -> str:
    for name, rows in tables.frames.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_strict_run_delivers_all_or_nothing(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    source, out = save(ledger(spark), _fresh()), _fresh()
    assert jobs.run_strict_statement(spark, source, f"{out}/good", f"{out}/none") == {"status": "delivered", "faulty_rows": 0}
    got, want = spark.read.parquet(f"{out}/good"), statements.historical_terms_statement(spark, source)
    assert got.columns == want.columns and got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert spark.read.parquet(f"{out}/none").count() == 0
    with pytest.raises(ValueError, match="already holds rows"):
        jobs.run_strict_statement(spark, source, f"{out}/good", f"{out}/none")

    readings = ROWS["readings"] + [("1001", _d("2023-05-01"), "N/D", "1,2,3", _ts("2023-06-01"), "f2")] * 2
    readings += [("1001", _d("2022-11-01"), "abc", "0", _ts("2023-06-01"), "f2")]  # before the run's first year
    plans = [(10, 0, D("800.00"), None), *ROWS["plans"][1:]]
    bad = save(with_rows(spark, readings=readings, plans=plans), _fresh())
    command = ["strict-statement", "--source", bad, "--output", f"{out}/bad", "--faults", f"{out}/faults"]
    with pytest.raises(SystemExit) as stopped:
        command_line.main(command)
    assert stopped.value.code == 1
    assert not jobs.folder_exists(spark, f"{out}/bad")
    faults = spark.read.parquet(f"{out}/faults")
    both = faults.where("offpeak_text = 'N/D'").collect()
    assert [r.faults for r in both] == [["offpeak_text", "contracted_kwh"]] * 2  # '1,2,3' keeps its whole part 1
    # The month with a recorded version has an allowance, so its row is sound.
    assert faults.where("reading_date = DATE'2023-02-01'").count() == 0
    assert faults.where("reading_date < DATE'2023-01-01'").count() == 0
    # A filter that leaves out the faulty rows lets the run deliver.
    assert jobs.run_strict_statement(spark, bad, f"{out}/one", f"{out}/f1", installations=["1002"])["status"] == "delivered"


def test_missing_terms_are_no_faults(spark):
    tables = with_rows(spark, plans=[(10, 0, None, None), (20, None, D("1.00"), None), (30, 200, D("1.00"), None)],
                       plan_history=[])
    assert statements.strict_statement_run(spark, tables).count() == 0


def test_facts_of_a_month_range_read_only_its_folders(spark, tiny_dir):
    facts = statements.statement_facts(spark, tiny_dir)
    table = write_month_partitioned(facts, f"{_fresh()}/facts")
    parts = [(None, _d("2022-12-31")), (_d("2023-01-01"), _d("2023-06-01")), (_d("2023-06-02"), None)]
    ranges = [statements.statement_facts_by_month(spark, tiny_dir, *p, facts=table) for p in parts]
    together = ranges[0].unionByName(ranges[1]).unionByName(ranges[2])
    assert together.schema.simpleString() == facts.schema.simpleString()
    assert together.exceptAll(facts).count() == 0 and facts.exceptAll(together).count() == 0
    months = {r[0] for r in ranges[1].select("month_start").distinct().collect()}
    assert months == {_d(f"2023-0{m}-01") for m in range(1, 7)}
    plan = ranges[1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan and "month_start" not in plan.split("PushedFilters")[1].split("]")[0]
    assert statements.read_statement_facts(spark, table, _d("2040-01-01")).count() == 0
    empty = write_month_partitioned(facts.limit(0), f"{_fresh()}/facts")
    assert statements.read_statement_facts(spark, empty).count() == 0
    assert statements.statement_facts_by_month(spark, tiny_dir).count() == facts.count()


def test_corrections_compare_what_was_known_with_what_is_known(spark):
    subs = [(k, f"x#{inst}", None, None, None, None, None, None, None) for k, inst in
            ((1, "A"), (2, "A"), (3, "B"), (4, "C"), (5, "D"), (6, "E"))] + [(7,) + (None,) * 8]
    jan, early, late = _d("2023-01-15"), _ts("2023-04-02 23:00:00"), _ts("2023-04-03 00:00:00")  # 60 and 61 days
    readings = [
        ("A", jan, "10", "0", early, "f"), ("A", jan, "10", "0", early, "f"), ("A", jan, "12", "0", late, "g"),
        ("B", jan, "7", None, late, "f"),  # never known in time
        ("C", jan, "N/D", "0", early, "f"), ("C", jan, "5", "0", late, "g"),  # unknown, then a number
        ("D", jan, "3", "0", early, "f"), ("D", jan, "3,9", "0", late, "g"),  # another text, the same kWh
        ("E", jan, "N/D", "0", late, "f"), ("Z", jan, "1", "0", late, "f")]
    got = claims.statement_corrections(spark.createDataFrame(subs, SCHEMAS["subscribers"]),
                                       spark.createDataFrame(readings, SCHEMAS["readings"]))
    assert sorted((r.subscriber_id, r.was_sent, r.sent_kwh, r.current_kwh, r.change_kwh) for r in got.collect()) == [
        (1, True, 10, 12, 2), (2, True, 10, 12, 2), (3, False, None, 7, 7), (4, True, None, 5, None),
        (6, False, None, None, None)]


def test_claims_cover_whole_months_of_each_subscription(spark):
    def sub(key, inst, signed, cancelled=None):
        return (key, inst, None, None, None, None, None, signed and _d(signed), cancelled and _d(cancelled))
    subs = [sub(1, "A", "2022-11-01", "2023-03-31"), sub(2, "A", "2022-12-31", "2023-04-01"),  # months overlap
            sub(3, "B", "2023-01-31"), sub(4, "", "2022-01-01"), sub(5, "C", None), sub(6, "D", "2022-01-01")]
    readings = [("A", _d("2023-01-20"), "N/D", None, _ts("2025-01-01"), "f")]
    links = [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (5, 1), (6, 9)]  # plant 9 does not exist
    plants = [(1, None, 5, None, None, None), (2, None, 6, None, None, None)]
    got = claims.overdue_credit_claims(*[spark.createDataFrame(r, SCHEMAS[n]) for n, r in (
        ("subscribers", subs), ("readings", readings), ("plant_links", links), ("plants", plants))], as_of=_d("2023-05-31"))
    assert sorted((r.plant_id, r.installation, r.month_start.isoformat(), r.days_overdue, r.ever_reported) for r in got.collect()) == [
        (1, "A", "2022-12-01", 150, True), (1, "A", "2023-02-01", 91, True),
        # March ended 60 days before, which is not yet overdue.
        (1, "B", "2023-02-01", 91, False), (2, "B", "2023-02-01", 91, False)]


def test_yield_counts_the_units_that_end_the_month(spark):
    units = [(1, "G1", _d("2023-01-01"), _d("2023-02-28")), (1, "G1", _d("2023-01-01"), _d("2023-02-28")),  # a repeated row
             (1, "G2", _d("2023-02-28"), None), (1, "G2", _d("2023-03-05"), None),  # an overlapping row
             (2, "G2", _d("2023-03-31"), None), (3, "G3", _d("2023-01-01"), None)]
    output = [(g, _d(f"2023-0{m}-10"), text, None, _ts("2023-09-01")) for g, m, text in (
        ("G1", 1, "100"), ("G1", 2, "999"), ("G2", 2, "N/D"), ("G2", 3, "30"), ("G3", 1, "5"), ("G9", 1, "5"))]
    plants = [(1, None, 1, "G7", 50, None), (2, None, 1, None, 0, None)]
    got = reports.plant_specific_yield(
        generation_current(spark.createDataFrame(output, SCHEMAS["generation"])),
        spark.createDataFrame(units, SCHEMAS["plant_units"]), spark.createDataFrame(plants, SCHEMAS["plants"]))
    assert sorted((r.plant_id, r.month_start.month, r.units, r.generated_kwh, r.yield_kwh_per_kwp) for r in got.collect()) == [
        (1, 1, 1, 100, 2.0), (1, 2, 1, None, None), (1, 3, 1, 30, 0.6), (2, 3, 1, 30, None)]


def test_repeated_rows_charge_a_month_once(spark):
    """A subscriber on two plants with a reloaded and a corrected reading."""
    readings = [("1002", _d("2023-06-01"), "7.500,00", "0", _ts("2023-07-01"), "f1")] * 3
    readings += [("1002", _d("2023-06-20"), "8.000", "0", _ts("2023-08-01"), "f2"),  # corrects June
                 ("1002", _d("2023-03-01"), "N/D", "0", _ts("2023-08-01"), "f2")]
    tables = with_rows(spark, readings=readings, tariffs=[(1, 2023, 1, D("0.9500")), (1, 2023, 1, None)])
    rows = statement_rows(tables, from_year=2022)
    assert [tuple(r) for r in billing.subscriber_savings(rows).orderBy("plant_id").collect()] == [
        (526, plant, 2023, 1, D("7600.00"), D("5600.00"), D("2000.00")) for plant in (1, 2)]
    # 7000 kWh at 0.95 less 10 percent promise 5985.00; the fee of 5600.00 is below.
    facts = statements.statement_facts(spark, tables)
    assert billing.discount_promise_refunds(facts).count() == 0
    dear = facts.withColumn("monthly_fee", F.lit("6000.00").cast("decimal(15,2)"))
    assert [tuple(r) for r in billing.discount_promise_refunds(dear).collect()] == [(526, 2023, 2, 2, D("30.00"))]
    history = [(20, 7000, D("5000.00"), None, _ts("2022-05-05")), (20, 7100, D("5500.00"), None, _ts("2023-02-05")),
               (20, None, D("5500.00"), None, _ts("2023-02-05")),  # a tied version loses to the one with an allowance
               (20, 7200, None, None, _ts("2023-06-01"))]
    got = billing.plan_change_impact(facts, spark.createDataFrame(history, SCHEMAS["plan_history"]))
    assert [tuple(r)[1:] for r in got.orderBy("changed_at").collect()] == [
        # Of March and June, only March lies between the two changes.
        (_ts("2023-02-05"), 1, D("500.00"), 100, D("600.00"), 0),
        (_ts("2023-06-01"), 0, None, 0, None, None)]


def test_unclaimed_numbers_match_by_their_digits(spark):
    subs = [(k, key) + (None,) * 7 for k, key in enumerate(
        ("123#100000042#7", "123 # 100000042", "100000042", None, "5#", "9#0", "1#77"), start=1)]
    readings = [("0100000042", _d("2023-01-01"), "5", "0", _ts("2023-02-01"), "f"),
                ("0100000042", _d("2023-01-02"), "6", "0", _ts("2023-03-01"), "f"),
                ("000", _d("2023-01-01"), "5", "0", _ts("2023-02-01"), "f"),
                ("77", _d("2023-01-01"), "5", "0", _ts("2023-02-01"), "f")]
    got = claims.unclaimed_credit_matches(spark.createDataFrame(readings, SCHEMAS["readings"]),
                                          spark.createDataFrame(subs, SCHEMAS["subscribers"]))
    # The third key is claimed as it stands only if written the same; here it has no leading zero.
    assert sorted(tuple(r) for r in got.collect()) == [("0100000042", k, 3, 1, 6) for k in (1, 2, 3)]


def test_plans_without_a_row_add_no_discount(spark):
    subs = [(1, "A#1", None, None, 10, 1, None, None, None), (3, "A#2", None, None, 99, 1, None, None, None),
            (4, "A#3", None, None, None, 1, None, None, None)]
    got = statements.applied_discounts(spark, with_rows(spark, subscribers=subs))
    assert {r.plan_id for r in got.collect()} == {10}


def test_documents_of_a_month_name_the_plant(spark):
    source, out = save(ledger(spark), _fresh()), _fresh()
    docs = statements.plant_month_documents(spark, source)
    assert docs.columns == ["plant_id", "month_start", "plant_name", "document"]
    assert {(r.plant_id, r.plant_name) for r in docs.collect()} == {(1, "ALPHA"), (2, "BETA")}
    jobs.write_plant_month_documents(spark, source, out + "/docs")
    assert sorted(r.value for r in spark.read.text(out + "/docs").collect()) == sorted(r.document for r in docs.collect())


def test_compacted_readings_are_the_current_ones(spark, tiny_dir):
    out = _fresh()
    for _ in range(2):
        jobs.upsert_readings(spark, f"{out}/table", LedgerTables.load(spark, tiny_dir).readings)
    jobs.compact_readings(spark, f"{out}/table", f"{out}/small")
    got, want = jobs.streams.read_current_readings(spark, f"{out}/small"), jobs.streams.read_current_readings(spark, f"{out}/table")
    assert spark.read.parquet(f"{out}/small").count() == want.count() and got.exceptAll(want).count() == 0
