"""Aggregate reports over statement facts and monthly delivery gaps.

Every report is a ``groupBy`` with map-side partial aggregation, so a hot
plant, partner or subscriber is reduced inside each task before the
shuffle.  Time-series reports first collapse to one row per subscriber and
month; windows then run over calendar-bounded partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import month_index, sum_kwh


def _exact_mean(col: str):
    """Mean of the non-null decimals, summed exactly and divided once.

    Averaging doubles depends on the order rows meet, so repeated runs could
    differ in the last bits; the exact sum makes the mean reproducible.
    """
    return F.try_divide(F.sum(col), F.count(col)).cast("double")


def plant_monthly_delivery(facts: DataFrame) -> DataFrame:
    """Per plant and month: subscribers served, energy credited and contracted, gap and fees."""
    return (facts.groupBy("plant_id", "month_start")
            .agg(F.count_distinct("subscriber_id").alias("subscribers"),
                 F.count(F.lit(1)).alias("statement_rows"),
                 sum_kwh("received_kwh").alias("received_kwh"),
                 F.sum(F.col("contracted_kwh").cast("bigint")).alias("contracted_kwh"),
                 sum_kwh("gap_kwh").alias("gap_kwh"),
                 F.sum("monthly_fee").cast("decimal(25,2)").alias("fees")))


def partner_monthly_summary(facts: DataFrame, partners: DataFrame) -> DataFrame:
    """Per sales partner and month: subscribers, energy, fees and mean achieved discount.

    Partners are unique, so the name is attached after the aggregation from
    the partner list (a fixed list of tens of rows, broadcast); aggregating
    only numbers keeps the aggregation hash-based.
    """
    totals = (facts.groupBy("partner_id", "month_start")
              .agg(F.count_distinct("subscriber_id").alias("subscribers"),
                   sum_kwh("received_kwh").alias("received_kwh"),
                   F.sum("monthly_fee").cast("decimal(25,2)").alias("fees"),
                   _exact_mean("applied_discount_pct").alias("mean_applied_discount")))
    names = F.broadcast(partners.select("partner_id", "partner_name"))
    return (totals.join(names, "partner_id", "left")
            .select("partner_id", "partner_name", "month_start", "subscribers", "received_kwh",
                    "fees", "mean_applied_discount"))


def plant_specific_yield(generation: DataFrame, plant_units: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and month: energy of the units in service on the month's last day, per installed kWp.

    ``generation`` is the current monthly output of each generator.  The
    utility reports whole months, so a month counts for the units that end it.
    Repeated or overlapping service rows of one generator count once.
    """
    units = plant_units.select(F.col("generator").alias("unit"), "plant_id", "installed_on", "removed_on").distinct()
    in_service = F.expr("generator = unit AND installed_on <= last_day(month_start) "
                        "AND (removed_on IS NULL OR removed_on > last_day(month_start))")
    served = (generation.select("generator", "month_start", "generated_kwh").join(units, in_service)
              .select("plant_id", "month_start", "generator", "generated_kwh").distinct())
    output = served.groupBy("plant_id", "month_start").agg(F.count(F.lit(1)).alias("units"), sum_kwh("generated_kwh").alias("generated_kwh"))
    return (output.join(plants.select("plant_id", "capacity_kwp"), "plant_id")
            .select("plant_id", "month_start", "units", "generated_kwh",
                    F.try_divide(F.col("generated_kwh").cast("double"), F.col("capacity_kwp").cast("double")).alias("yield_kwh_per_kwp")))


def utility_semester_discount(facts: DataFrame) -> DataFrame:
    """Per utility and half-year: how often and by how much plans beat the tariff."""
    d = F.col("applied_discount_pct")
    return (facts.groupBy("utility_id", "reading_year", "tariff_semester")
            .agg(F.count(F.lit(1)).alias("statement_rows"),
                 F.count_if(d.isNull()).alias("null_discount"),
                 F.count_if((d == 0) & (F.col("tariff") != 0)).alias("floored"),
                 _exact_mean("applied_discount_pct").alias("mean_discount"),
                 F.max(d).alias("max_discount")))


def monthly_gaps(gaps: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """One row per subscriber and month with the month's summed values."""
    gap = sum_kwh("gap_kwh")
    if null_as_zero:
        gap = F.coalesce(gap, F.lit(0).cast("bigint"))
    return (gaps.groupBy("subscriber_id", "month_start")
            .agg(gap.alias("gap_kwh"),
                 sum_kwh("received_kwh").alias("received_kwh"),
                 F.sum(F.col("contracted_kwh").cast("bigint")).alias("contracted_kwh")))


def subscriber_yearly_balance(gaps: DataFrame) -> DataFrame:
    """Per subscriber and year: energy received against contracted, and shortfall months."""
    monthly = monthly_gaps(gaps)
    return (monthly.groupBy("subscriber_id", F.year("month_start").alias("reading_year"))
            .agg(F.count(F.lit(1)).alias("months"),
                 sum_kwh("received_kwh").alias("received_kwh"),
                 F.sum("contracted_kwh").alias("contracted_kwh"),
                 sum_kwh("gap_kwh").alias("gap_kwh"),
                 F.count_if(F.col("gap_kwh") < 0).alias("shortfall_months")))


def chronic_shortfall(gaps: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive months with a negative monthly gap.

    Gaps and islands: among negative months, month index minus position is
    constant within a run of calendar-consecutive months.
    """
    neg = monthly_gaps(gaps).where(F.col("gap_kwh") < 0)
    w = Window.partitionBy("subscriber_id").orderBy("month_start")
    runs = neg.withColumn("run", month_index("month_start") - F.row_number().over(w))
    return (runs.groupBy("subscriber_id", "run")
            .agg(F.min("month_start").alias("run_start"), F.max("month_start").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("months"), sum_kwh("gap_kwh").alias("total_gap"))
            .where(F.col("months") >= min_months)
            .select("subscriber_id", "run_start", "run_end", "months", "total_gap"))


def cumulative_gap_balance(gaps: DataFrame) -> DataFrame:
    """Running balance of energy above or below contract, per subscriber and month."""
    monthly = monthly_gaps(gaps, null_as_zero=True)
    w = Window.partitionBy("subscriber_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("subscriber_id", "month_start", "gap_kwh",
                          F.sum("gap_kwh").over(w).alias("balance_kwh"))


def owed_energy_balance(gaps: DataFrame) -> DataFrame:
    """Energy owed to each subscriber after each month, never below zero.

    owed = max(0, previous owed - gap) is a Lindley recursion; its closed form
    is S - min(0, min of S so far), with S the running sum of -gap.  Both are
    running window aggregates, so no sequential per-subscriber loop is needed.
    """
    monthly = monthly_gaps(gaps, null_as_zero=True)
    w = Window.partitionBy("subscriber_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = monthly.withColumn("s", F.sum(-F.col("gap_kwh")).over(w))
    return running.select(
        "subscriber_id", "month_start", "gap_kwh",
        (F.col("s") - F.least(F.lit(0).cast("bigint"), F.min("s").over(w))).alias("owed_kwh"))


def top_shortfall_subscribers(facts: DataFrame, top: int = 10) -> DataFrame:
    """Per plant and year, the ``top`` subscribers with the most negative total gap.

    ``row_number() <= top`` is planned as a group limit that keeps only
    ``top`` rows per group in each task before the shuffle.
    """
    totals = (facts.groupBy("plant_id", "reading_year", "subscriber_id")
              .agg(sum_kwh("gap_kwh").alias("total_gap"))
              .where(F.col("total_gap") < 0))
    w = Window.partitionBy("plant_id", "reading_year").orderBy("total_gap", "subscriber_id")
    return (totals.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= top)
            .select("plant_id", "reading_year", "position", "subscriber_id", "total_gap"))


def statement_rollup(facts: DataFrame, from_year: int = 2023) -> DataFrame:
    """Energy and fee totals by partner, plant and half-year, with subtotals and a grand total.

    The year is a bound on the month, so a facts table partitioned by month is pruned.
    """
    keys = ("partner_id", "plant_id", "semester_label")
    rows = facts.where(F.col("month_start") >= F.lit(dt.date(from_year, 1, 1)))
    if "semester_label" not in rows.columns:
        rows = rows.withColumn("semester_label", F.concat(
            F.lit("Semestre_"), F.col("tariff_semester").cast("string"), F.lit("_"),
            F.col("reading_year").cast("string")))
    level = F.lit(3) - sum(F.grouping(k).cast("int") for k in keys)
    # Totals of the lowest level first, so that the rollup repeats few rows.
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum(F.col("received_kwh").cast("decimal(38,0)")).alias("received_kwh"),
                                     F.sum("monthly_fee").alias("monthly_fee"))
    return (totals.rollup(*keys)
            .agg(level.alias("rollup_level"),
                 F.sum("rows").alias("statement_rows"),
                 sum_kwh("received_kwh").alias("received_kwh"),
                 F.sum("monthly_fee").cast("decimal(25,2)").alias("fees"))
            .select(F.col("rollup_level").cast("int"), *keys, "statement_rows", "received_kwh", "fees"))


def cancellations_by_plant(subscribers: DataFrame, plant_links: DataFrame, plants: DataFrame,
                           first_month: dt.date = dt.date(2022, 1, 1),
                           last_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Per plant and month: subscribers who cancelled, and those active at the month's start.

    A subscriber is active at the start of month M when it signed before M
    and had not cancelled before M.  Rather than one row per subscriber and
    month, each link contributes +1 at its first active month and -1 after
    its last; a running sum per plant over the calendar gives the count.
    """
    links = (plant_links.select("subscriber_id", "plant_id").distinct()
             .join(plants.select("plant_id"), "plant_id"))
    subs = subscribers.select("subscriber_id", "status", "signed_on", "cancelled_on")
    rows = links.join(subs, "subscriber_id")
    lo, hi = F.lit(first_month), F.lit(last_month)

    cancelled = (rows.where((F.col("status") == "CANCELADO") & F.col("cancelled_on").isNotNull())
                 .withColumn("month_start", F.trunc("cancelled_on", "month"))
                 .where(F.col("month_start").between(lo, hi))
                 .groupBy("plant_id", "month_start")
                 .agg(F.count_distinct("subscriber_id").alias("cancelled")))

    first_active = F.greatest(F.add_months(F.trunc("signed_on", "month"), 1), lo)
    last_active = F.least(F.coalesce(F.trunc("cancelled_on", "month"), hi), hi)
    spans = (rows.where(F.col("signed_on").isNotNull())
             .select("plant_id", first_active.alias("a"), last_active.alias("b"))
             .where(F.col("a") <= F.col("b")))
    deltas = (spans.select("plant_id", F.col("a").alias("month_start"), F.lit(1).alias("d"))
              .unionByName(spans.select("plant_id", F.add_months("b", 1).alias("month_start"),
                                        F.lit(-1).alias("d")))
              .groupBy("plant_id", "month_start").agg(F.sum("d").alias("d")))
    calendar = (links.select("plant_id").distinct()
                .select("plant_id", F.explode(F.sequence(lo, hi, F.expr("interval 1 month")))
                        .alias("month_start")))
    w = Window.partitionBy("plant_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    active = (calendar.join(deltas, ["plant_id", "month_start"], "left")
              .select("plant_id", "month_start",
                      F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("active_at_start")))
    return (active.join(cancelled, ["plant_id", "month_start"], "full")
            .select("plant_id", "month_start",
                    F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
                    F.coalesce("active_at_start", F.lit(0)).cast("bigint").alias("active_at_start"))
            .where((F.col("cancelled") != 0) | (F.col("active_at_start") != 0)))


def generation_vs_credits(facts: DataFrame, current_generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and month: energy its generator produced against energy credited."""
    credited = (facts.groupBy("plant_id", "month_start")
                .agg(sum_kwh("received_kwh").alias("credited_kwh")))
    produced = (current_generation.select("generator", "month_start", "generated_kwh")
                .join(plants.where(F.col("generator").isNotNull()).select("plant_id", "generator"),
                      "generator")
                .select("plant_id", "month_start", "generated_kwh"))
    both = credited.join(produced, ["plant_id", "month_start"], "full")
    ratio = F.when(F.col("generated_kwh") != 0,
                   F.col("credited_kwh").cast("double") / F.col("generated_kwh").cast("double"))
    return both.select("plant_id", "month_start", "generated_kwh", "credited_kwh",
                       ratio.alias("credit_ratio"))
