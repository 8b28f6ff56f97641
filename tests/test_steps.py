"""Filter, join and measure steps on hand-made rows, and the readings join under a hot key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterledger.operators import filters, joins, measures
from meterledger.operators.cleaning import add_calendar_buckets
from meterledger.operators.sketches import distinct_sketch
from meterledger.operators.statement import statement_rows, subscriber_dimension
from meterledger.operators.terms import monthly_delivery_totals
from meterledger.plans import reports
from meterledger.sources.tables import SCHEMAS, LedgerTables
from meterledger.streaming.jobs import batch_credits
from tests.ledger_fixture import ROWS, ledger


def test_filters(spark):
    df = spark.createDataFrame(
        [("0042", dt.date(2022, 12, 31), "ALPHA"), ("42", dt.date(2023, 1, 1), "ALPHA "),
         ("4a2", dt.date(2024, 5, 1), "alpha"), (None, None, None)],
        "installation STRING, reading_date DATE, plant_name STRING")
    assert filters.filter_from_year(df, 2023).count() == 2
    # Numeric match: leading zeros equal, non-digit text never matches.
    assert filters.filter_installation_number(df, 42).count() == 2
    assert filters.filter_installations(df, ["42"]).count() == 1
    # Exact name match: trailing space and case count.
    assert filters.filter_plant(df, "ALPHA").count() == 1
    names = spark.createDataFrame([("alpha",)], "plant_name STRING")
    assert filters.filter_plant(df, names).count() == 1
    assert filters.filter_plant(df, None).count() == 4


def test_joins_keep_multiplicity(spark):
    t = ledger(spark)
    subs = t.subscribers.select("subscriber_id", "plan_id", "partner_id")
    linked = joins.join_plants(subs, t.plant_links, t.plants)
    # Subscriber 526 links to two plants, so it appears twice.
    assert linked.where("subscriber_id = 526").count() == 2
    partnered = joins.join_partner(linked, t.partners)
    assert partnered.where("subscriber_id = 6").count() == 0
    assert joins.plan_terms(t.plans, t.plan_history).count() == t.plans.count()
    rows = add_calendar_buckets(spark.createDataFrame(
        [(1, dt.date(2023, 7, 1)), (1, dt.date(2024, 7, 1)), (1, dt.date(2022, 9, 1))],
        "utility_id BIGINT, reading_date DATE"))
    tariffs = spark.createDataFrame(ROWS["tariffs"] + [(1, 2022, 2, D("0.9000"))], SCHEMAS["tariffs"])
    got = joins.join_tariff(rows, tariffs)
    # No row for 2024 H2; the repeated 2022 H2 tariff repeats its reading.
    assert sorted(r.reading_date.isoformat() for r in got.collect()) == [
        "2022-09-01", "2022-09-01", "2023-07-01"]


def test_measures(spark):
    df = spark.createDataFrame(
        [(800, D("800.00"), 1000, D("0.9500"), None), (1200, D("201.00"), 200, D("0.9500"), 100)],
        "received_kwh BIGINT, monthly_fee DECIMAL(15,2), contracted_kwh INT, tariff DECIMAL(10,4), "
        "override_kwh INT")
    out = (df.transform(measures.add_unit_price).transform(measures.add_applied_discount)
           .transform(measures.add_delivery_gap, "coalesce(override_kwh, contracted_kwh)")).collect()
    assert [(r.unit_price, r.applied_discount_pct, r.gap_kwh) for r in out] == [
        (D("0.80"), D("15.79"), -200), (D("1.01"), D("0.00"), 1100)]


@pytest.fixture
def split_early(spark):
    """Settings under which adaptive execution splits even the small partitions of a test."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_ledger(spark):
    """A ledger, and readings of which one installation holds two thirds.

    Its texts all differ, so that they stay large when compressed, however few tasks write them.
    """
    base = ledger(spark)
    hot = (spark.range(6000)
           .select(F.lit("1001").alias("installation"),
                   F.expr("add_months(DATE'2023-01-01', CAST(id % 6 AS INT))").alias("reading_date"),
                   F.expr("CAST(pmod(xxhash64(id), 1000000000) AS STRING)").alias("offpeak_text"), F.lit("0").alias("peak_text"),
                   F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("loaded_at"),
                   F.concat(F.lit("file-"), F.col("id").cast("string")).alias("source_file")))
    cold = (spark.range(3000)
            .select(F.concat(F.lit("9"), F.col("id").cast("string")).alias("installation"),
                    F.lit(dt.date(2023, 1, 1)).alias("reading_date"), F.lit("1").alias("offpeak_text"),
                    F.lit("0").alias("peak_text"),
                    F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("loaded_at"),
                    F.lit("cold").alias("source_file")))
    tables = LedgerTables.of(spark, **{n: base.table(n) for n in ROWS if n != "readings"})
    return tables, hot.unionByName(cold).repartition(8)


def _is_split(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "isFinalPlan=true" in plan and "skew=true" in plan


def test_hot_installation_join_is_split(spark, split_early):
    tables, readings = hot_ledger(spark)
    rows = statement_rows(tables, from_year=2023, readings=readings)
    assert sum(1 for r in rows.collect() if r.installation == "1001") == 6000
    assert _is_split(rows)


def test_hot_installation_is_split_in_a_micro_batch(spark, split_early):
    tables, readings = hot_ledger(spark)
    credits = batch_credits(tables, subscriber_dimension(tables).checkpoint(), readings)
    assert sum(r.statement_rows for r in credits.collect()) == 6000
    assert _is_split(credits)


def test_hot_installation_is_added_up_before_it_meets_its_subscriber(spark):
    tables, readings = hot_ledger(spark)
    tables.frames["readings"] = readings
    totals = monthly_delivery_totals(tables)
    assert totals.count() == 6
    want = readings.where("installation = '1001'").agg(F.sum(F.col("offpeak_text").cast("bigint"))).first()[0]
    assert totals.agg(F.sum("received_kwh")).first()[0] == want


def test_savings_take_only_the_current_readings_of_a_hot_installation(spark):
    tables, readings = hot_ledger(spark)
    tables.frames["readings"] = readings
    assert reports._current_statement(tables).count() == 6


def test_sketches_of_small_groups_are_small(spark):
    """A sketch of full size takes 16 KB, so many plants and months would fill the memory of a task."""
    rows = spark.range(20_000).select(F.when(F.col("id") < 5, 0).otherwise(1).alias("plant"), F.col("id").cast("string").alias("installation"))
    sketches = rows.groupBy("plant").agg(distinct_sketch("installation").alias("s"))
    small, large = sketches.select(F.length("s"), F.hll_sketch_estimate("s")).orderBy("plant").collect()
    assert small[0] < 100 and small[1] == 5
    assert abs(large[1] - 19_995) < 0.05 * 19_995
