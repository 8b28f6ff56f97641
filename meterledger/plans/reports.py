"""Report, quality, history and sketch jobs taking ``(spark, source)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions import installation_key, tax_digits
from meterledger.operators import allocation, billing, claims, graph, quality, readings as rd, reassignment, reconciliation, reports, revenue, sketches, timeseries
from meterledger.operators.cleaning import parsed_readings as parse_readings
from meterledger.operators.filters import filter_from_year
from meterledger.operators.terms import monthly_delivery_totals
from meterledger.operators.statement import statement_rows
from meterledger.plans.statements import _tables, read_statement_facts, statement_facts
from meterledger.sources.tables import LedgerTables


# --- over statement facts -------------------------------------------------
#
# Each report takes an optional ``facts`` location: a statement-facts table
# written once by ``write_statement_facts`` (partitioned by month).  Reports
# then read that table, pruned to the months and columns they need, instead
# of rebuilding the statement from the raw tables.

def _facts(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    if facts is not None:
        return read_statement_facts(spark, facts)
    return statement_facts(spark, source)


def plant_monthly_delivery(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per plant and month: subscribers, energy credited and contracted, gap and fees."""
    return reports.plant_monthly_delivery(_facts(spark, source, facts))


def partner_monthly_summary(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per sales partner and month: subscribers, energy, fees and mean achieved discount."""
    tables = _tables(spark, source)
    return reports.partner_monthly_summary(_facts(spark, tables, facts), tables.partners)


def utility_semester_discount(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per utility and half-year: how often and by how much plans beat the tariff."""
    return reports.utility_semester_discount(_facts(spark, source, facts))


def top_shortfall_subscribers(spark: SparkSession, source: str, top: int = 10, facts: str | None = None) -> DataFrame:
    """Per plant and year, the subscribers who received least against contract."""
    return reports.top_shortfall_subscribers(_facts(spark, source, facts), top)


def statement_rollup(spark: SparkSession, source: str, from_year: int = 2023, facts: str | None = None) -> DataFrame:
    """Energy and fee totals by partner, plant and half-year with subtotals."""
    rows = _facts(spark, source, facts).withColumn("semester_label", F.concat(
        F.lit("Semestre_"), F.col("tariff_semester").cast("string"), F.lit("_"),
        F.col("reading_year").cast("string")))
    return reports.statement_rollup(rows, from_year)


def approx_installations_per_plant_month(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Approximate distinct installations credited per plant and month."""
    return sketches.approx_installations_per_plant_month(_facts(spark, source, facts))


def approx_received_quantiles(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Approximate percentiles of monthly credited energy per plant and year."""
    return sketches.approx_received_quantiles(_facts(spark, source, facts))


def approx_discount_quantiles(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Approximate quartiles of achieved discount per utility and half-year."""
    return sketches.approx_discount_quantiles(_facts(spark, source, facts))


def statement_sample(spark: SparkSession, source: str, seed: int = 42, facts: str | None = None) -> DataFrame:
    """Reproducible one-percent sample of statement rows."""
    return sketches.statement_sample(_facts(spark, source, facts), seed=seed)


def generation_vs_credits(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per plant and month: generator output against energy credited to subscribers."""
    tables = _tables(spark, source)
    return reports.generation_vs_credits(_facts(spark, tables, facts),
                                         rd.generation_current(tables.generation), tables.plants)


def plan_change_impact(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per change of a plan: the fee and allowance effect it was meant to bring, and what was billed."""
    tables = _tables(spark, source)
    return billing.plan_change_impact(_facts(spark, tables, facts), tables.plan_history)


def discount_promise_refunds(spark: SparkSession, source: str, facts: str | None = None) -> DataFrame:
    """Per subscriber and year: fees beyond what the advertised discount allows."""
    return billing.discount_promise_refunds(_facts(spark, source, facts))


def _current_statement(tables: LedgerTables) -> DataFrame:
    """Wide statement rows of the current readings only.

    They are picked first, so the many sub-meters that a commercial account
    reports under one number never meet the subscribers in one task.
    """
    return statement_rows(tables, readings=rd.readings_latest_version(filter_from_year(tables.readings, 2022)))


def subscriber_savings(spark: SparkSession, source: str) -> DataFrame:
    """Per subscriber, plant and year: credited energy at the utility's tariff against the fees paid."""
    return billing.subscriber_savings(_current_statement(_tables(spark, source)))


def recurring_fee_movements(spark: SparkSession, source: str) -> DataFrame:
    """Per sales partner and month: how new, lost, raised and lowered subscriptions moved the recurring fees."""
    t = _tables(spark, source)
    return revenue.recurring_fee_movements(t.subscribers, t.plans, t.plan_history)


# --- over monthly delivery gaps --------------------------------------------

def _gaps(spark: SparkSession, source: str) -> DataFrame:
    return monthly_delivery_totals(_tables(spark, source))


def subscriber_yearly_balance(spark: SparkSession, source: str) -> DataFrame:
    """Per subscriber and year: energy received against contracted."""
    return reports.subscriber_yearly_balance(_gaps(spark, source))


def chronic_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Runs of three or more consecutive months of shortfall per subscriber."""
    return reports.chronic_shortfall(_gaps(spark, source))


def cumulative_gap_balance(spark: SparkSession, source: str) -> DataFrame:
    """Running balance of energy above or below contract per subscriber."""
    return reports.cumulative_gap_balance(_gaps(spark, source))


def owed_energy_balance(spark: SparkSession, source: str) -> DataFrame:
    """Energy owed to each subscriber month by month, never below zero."""
    return reports.owed_energy_balance(_gaps(spark, source))


# --- subscribers, links and plants ------------------------------------------

def cancellations_by_plant(spark: SparkSession, source: str) -> DataFrame:
    """Per plant and month: cancellations and subscribers active at the start."""
    t = _tables(spark, source)
    return reports.cancellations_by_plant(t.subscribers, t.plant_links, t.plants)


def credit_allocation_list(spark: SparkSession, source: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per plant and installation: the percentage of the plant's energy that the utility shall credit."""
    t = _tables(spark, source)
    return allocation.credit_allocation_list(t.subscribers, t.plans, t.plant_links, t.plants, as_of)


def plant_reassignments(spark: SparkSession, source: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Subscribers of single plants, and the plant of the same utility that each should move to so that none is oversold."""
    t = _tables(spark, source)
    return reassignment.plant_reassignments(t.subscribers, t.plans, t.plant_links, t.plants, t.generation, as_of)


def installation_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Installations claimed by more than one subscriber record."""
    return quality.installation_conflicts(_tables(spark, source).subscribers)


def holders_with_many_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Tax holders with several subscriptions."""
    return quality.holders_with_many_subscriptions(_tables(spark, source).subscribers)


def multi_plant_subscribers(spark: SparkSession, source: str) -> DataFrame:
    """Subscribers linked to several plants."""
    t = _tables(spark, source)
    return quality.multi_plant_subscribers(t.plant_links, t.plants)


def subscribers_validation(spark: SparkSession, source: str) -> DataFrame:
    """Problems of every subscriber record that drop its readings from statements."""
    t = _tables(spark, source)
    return quality.subscribers_validation(t.subscribers, t.plans, t.partners)


def untariffed_readings(spark: SparkSession, source: str) -> DataFrame:
    """Statement rows lost for lack of a half-year tariff."""
    return quality.untariffed_readings(_tables(spark, source))


def holder_groups(spark: SparkSession, source: str) -> DataFrame:
    """Subscriber records of one holder, linked transitively by tax or installation number."""
    subs = _tables(spark, source).subscribers.select(
        F.col("subscriber_id").alias("node"), tax_digits("tax_id").alias("tax"),
        installation_key("composite_key").alias("inst"))
    keys = (subs.where(F.col("tax") != "").select("node", F.concat(F.lit("t:"), "tax").alias("key"))
            .unionByName(subs.where(F.col("inst") != "")
                         .select("node", F.concat(F.lit("i:"), "inst").alias("key"))))
    comps = graph.with_component_size(graph.connected_components(subs.select("node"), keys))
    return comps.select(F.col("node").alias("subscriber_id"), F.col("component").alias("group_id"),
                        F.col("component_size").alias("group_size"))


def plant_share_components(spark: SparkSession, source: str) -> DataFrame:
    """Plants tied together through shared subscribers."""
    t = _tables(spark, source)
    nodes = t.plants.select(F.col("plant_id").alias("node"))
    keys = (t.plant_links.join(t.plants.select("plant_id"), "plant_id", "left_semi")
            .select(F.col("plant_id").alias("node"), F.col("subscriber_id").cast("string").alias("key")))
    comps = graph.with_component_size(graph.connected_components(nodes, keys))
    return comps.select(F.col("node").alias("plant_id"), F.col("component").alias("component_id"),
                        "component_size")


# --- readings ---------------------------------------------------------------

def readings_reconciliation(spark: SparkSession, source: str, from_year: int = 2022) -> DataFrame:
    """Per month: readings that reached a statement, and those lost at each step before."""
    return reconciliation.readings_reconciliation(_tables(spark, source), from_year)


def readings_latest_version(spark: SparkSession, source: str) -> DataFrame:
    """One current reading per installation and month."""
    return rd.readings_latest_version(_tables(spark, source).readings)


def readings_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Valid parsed readings (the quarantine output is ``readings_quarantine``)."""
    return rd.validate_readings(_tables(spark, source).readings)[0]


def readings_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Readings whose kWh text is invalid, with the failing columns."""
    return rd.validate_readings(_tables(spark, source).readings)[1]


def readings_upsert(spark: SparkSession, source: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Current-reading table after merging the rows loaded from ``cutoff`` on
    into the table built from the rows loaded before it."""
    readings = _tables(spark, source).readings
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    stored = rd.readings_latest_version(readings.where(before)).drop("versions")
    return rd.merge_current_readings(stored, readings.where(~before))


def generation_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Current generation row per generator and month with parsed kWh."""
    return rd.generation_current(_tables(spark, source).generation)


def plant_specific_yield(spark: SparkSession, source: str) -> DataFrame:
    """Per plant and month: energy per installed kWp of the units in service then."""
    t = _tables(spark, source)
    return reports.plant_specific_yield(rd.generation_current(t.generation), t.plant_units, t.plants)


def generation_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Generation rows whose generated kWh text is invalid, unchanged."""
    return rd.generation_quarantine(_tables(spark, source).generation)


def late_readings(spark: SparkSession, source: str, days: int = 60) -> DataFrame:
    """Readings loaded more than ``days`` after their month."""
    return rd.late_readings(_tables(spark, source).readings, days)


def statement_corrections(spark: SparkSession, source: str, sent_after: int = 60) -> DataFrame:
    """Subscriber-months whose credited energy changed after the statement was sent."""
    t = _tables(spark, source)
    return claims.statement_corrections(t.subscribers, t.readings, sent_after)


def overdue_credit_claims(spark: SparkSession, source: str, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Installation-months that the utility has not reported more than 60 days after they ended."""
    t = _tables(spark, source)
    return claims.overdue_credit_claims(t.subscribers, t.readings, t.plant_links, t.plants, as_of)


def unclaimed_credit_matches(spark: SparkSession, source: str) -> DataFrame:
    """Subscribers that credited but unclaimed installations may belong to."""
    t = _tables(spark, source)
    return claims.unclaimed_credit_matches(t.readings, t.subscribers)


def load_latency_by_month(spark: SparkSession, source: str) -> DataFrame:
    """How late the utility's reports arrive, per reading month."""
    return rd.load_latency_by_month(_tables(spark, source).readings)


def duplicate_readings(spark: SparkSession, source: str) -> DataFrame:
    """Installation-months reported more than once."""
    return rd.duplicate_readings(_tables(spark, source).readings)


def orphan_readings(spark: SparkSession, source: str) -> DataFrame:
    """Credited installations that no subscriber claims."""
    t = _tables(spark, source)
    return quality.orphan_readings(t.readings, t.subscribers)


def subscribers_without_readings(spark: SparkSession, source: str) -> DataFrame:
    """Subscribers whose installation receives no reading."""
    t = _tables(spark, source)
    return quality.subscribers_without_readings(t.subscribers, t.readings)


def missing_reading_months(spark: SparkSession, source: str) -> DataFrame:
    """Months without a reading inside a subscriber's reading history."""
    t = _tables(spark, source)
    return quality.missing_reading_months(t.subscribers, t.readings)


def heavy_installations(spark: SparkSession, source: str) -> DataFrame:
    """Installations taking a large share of all credited energy."""
    return sketches.heavy_installations(parse_readings(_tables(spark, source).readings))


def rolling_received_3m(spark: SparkSession, source: str) -> DataFrame:
    """Three-month moving average of credited energy per installation."""
    return timeseries.rolling_received_3m(rd.monthly_received(_tables(spark, source).readings))


def reading_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Monthly credits far above an installation's usual level."""
    return timeseries.reading_outliers(rd.monthly_received(_tables(spark, source).readings))


def generation_yoy(spark: SparkSession, source: str) -> DataFrame:
    """Year-over-year change of each generator's monthly output."""
    return timeseries.generation_yoy(rd.generation_current(_tables(spark, source).generation))


def tariff_semester_changes(spark: SparkSession, source: str) -> DataFrame:
    """Half-year to half-year tariff movement per utility."""
    return timeseries.tariff_semester_changes(_tables(spark, source).tariffs)
