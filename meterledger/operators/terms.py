"""Plan terms applied to readings, unit prices and achieved discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import applied_discount_pct, delivery_gap, month_start, received_kwh, unit_price
from meterledger.operators.history import TERMS
from meterledger.operators.statement import subscriber_plans
from meterledger.sources.tables import LedgerTables


def reading_plan_rows(tables: LedgerTables, month_versions: bool = True,
                      readings: DataFrame | None = None) -> DataFrame:
    """Readings matched to subscribers (by exact installation) that have a plans row.

    Repeats multiply.  With ``month_versions`` each row carries its plan's
    map of month versions, joined on the subscriber side so the readings
    are shuffled once.
    """
    dim = subscriber_plans(tables, month_terms=month_versions)
    src = (readings if readings is not None else tables.readings).select(
        "installation", "reading_date", "offpeak_text", "peak_text")
    return src.join(dim, "installation").withColumn("month_start", month_start("reading_date"))


def month_terms(tables: LedgerTables) -> DataFrame:
    """Terms applied to each reading: the month's recorded version per term, else the current plan."""
    rows = reading_plan_rows(tables)
    version = "try_element_at(month_versions, month_start)"
    return rows.select(
        "subscriber_id", "installation", "reading_date", "plan_id",
        *[F.expr(f"coalesce({version}.{t}, {t})").alias(t) for t in TERMS],
        F.expr(f"{version} IS NOT NULL").alias("from_history"))


def asof_plan_terms(tables: LedgerTables) -> DataFrame:
    """Terms in force at each reading month, carrying the last version forward.

    The version in force is the latest one recorded before the next month
    starts, i.e. the latest version of the greatest month (at or before the
    reading's) that has one.  It is looked up in the plan's calendar-bounded
    map of month versions, so no range join is needed.
    ``matches_month_rule`` compares the result with the month-only rule.
    """
    rows = reading_plan_rows(tables)
    asof_key = "array_max(filter(map_keys(month_versions), k -> k <= month_start))"
    asof = f"try_element_at(month_versions, {asof_key})"
    same_month = "try_element_at(month_versions, month_start)"
    asof_terms = {t: f"coalesce({asof}.{t}, {t})" for t in TERMS}
    matches = " AND ".join(f"({asof_terms[t]} <=> coalesce({same_month}.{t}, {t}))" for t in TERMS)
    return rows.select(
        "subscriber_id", "installation", "reading_date", "plan_id",
        *[F.expr(asof_terms[t]).alias(t) for t in TERMS],
        F.expr(f"{asof}.changed_at").alias("version_changed_at"),
        F.expr(matches).alias("matches_month_rule"))


def monthly_delivery_gap(tables: LedgerTables, readings: DataFrame | None = None) -> DataFrame:
    """Energy received against the current allowance, per reading and subscriber."""
    rows = reading_plan_rows(tables, month_versions=False, readings=readings)
    return (rows.withColumn("received_kwh", received_kwh())
            .select("subscriber_id", "installation", "reading_date", "month_start", "plan_id",
                    "contracted_kwh", "received_kwh",
                    delivery_gap("received_kwh", "contracted_kwh").alias("gap_kwh")))


def monthly_delivery_totals(tables: LedgerTables) -> DataFrame:
    """Sums of ``monthly_delivery_gap`` per subscriber record and month.

    Readings are added up per installation and month before they meet the
    subscribers, so the many sub-meters that a commercial account reports
    under one number are reduced inside each task and never meet in one.  The
    totals stay decimal: single readings can be near the 64-bit limit.
    """
    credited = F.col("kwh") > 0
    kwh = F.col("kwh").cast("decimal(38,0)")
    months = (tables.readings.select("installation", month_start("reading_date").alias("month_start"), received_kwh().alias("kwh"))
              .groupBy("installation", "month_start")
              .agg(F.count(F.lit(1)).alias("readings"), F.count_if(credited).alias("credited"),
                   F.sum(kwh).alias("received_kwh"), F.sum(F.when(credited, kwh)).alias("credited_kwh")))
    # As in ``delivery_gap``, only readings above 0 are held against the allowance.
    gap = ("CASE WHEN credited = 0 THEN 0 WHEN contracted_kwh IS NOT NULL THEN credited_kwh - contracted_kwh * credited "
           "WHEN credited < readings THEN 0 END")
    return (months.join(subscriber_plans(tables), "installation")
            .select("subscriber_id", "month_start", "received_kwh",
                    (F.col("contracted_kwh") * F.col("readings")).alias("contracted_kwh"),
                    F.expr(f"CAST({gap} AS DECIMAL(38,0))").alias("gap_kwh")))


def unit_prices(plans: DataFrame) -> DataFrame:
    """Price per contracted kWh of every plan."""
    return plans.select("plan_id", "contracted_kwh", "monthly_fee",
                        unit_price("monthly_fee", "contracted_kwh").alias("unit_price"))


def applied_discounts(tables: LedgerTables) -> DataFrame:
    """Discount each plan achieves against each half-year tariff it is billed under.

    A plan is billed under a utility when some subscriber on it links to an
    existing plant of that utility.  A subscriber whose plan is unknown adds
    no row, as in the statements.  The (plan, utility) pairs are made
    distinct before meeting the tariffs, so the tariff join never sees the
    subscriber multiplicity.
    """
    pairs = (tables.subscribers.select("subscriber_id", "plan_id")
             .join(tables.plant_links.select("subscriber_id", "plant_id"), "subscriber_id")
             .join(tables.plants.select("plant_id", "utility_id"), "plant_id")
             .select("plan_id", "utility_id").distinct())
    # tariffs: one row per utility and half-year, fixed by the calendar.
    tariffs = F.broadcast(tables.tariffs.select("utility_id", "tariff_year", "tariff_semester",
                                                "tariff").distinct())
    plans = tables.plans.select("plan_id", "contracted_kwh", "monthly_fee")
    return (pairs.join(tariffs, "utility_id")
            .join(plans, "plan_id")
            .select("plan_id", "utility_id", "tariff_year", "tariff_semester", "tariff",
                    applied_discount_pct("monthly_fee", "contracted_kwh", "tariff")
                    .alias("applied_discount_pct")))
