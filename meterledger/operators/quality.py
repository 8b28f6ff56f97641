"""Data-quality reports on subscribers, links and readings.

These find the records that silently vanish from statements: keys that
match nothing, installations claimed twice, readings nobody claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import installation_key, month_start, normalized_name, received_kwh, sum_kwh, tax_digits
from meterledger.operators.cleaning import add_calendar_buckets
from meterledger.operators.statement import subscriber_dimension
from meterledger.sources.tables import LedgerTables


def _with_installation(subscribers: DataFrame) -> DataFrame:
    return subscribers.withColumn("installation", installation_key("composite_key"))


def installation_conflicts(subscribers: DataFrame) -> DataFrame:
    """Installations claimed by two or more subscriber records."""
    subs = _with_installation(subscribers).where(
        F.col("installation").isNotNull() & (F.col("installation") != ""))
    return (subs.groupBy("installation")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.sort_array(F.collect_list("subscriber_id")).alias("subscriber_ids"),
                 F.count_if(F.col("status") == "ATIVO").alias("active"))
            .where(F.col("subscribers") >= 2))


def holders_with_many_subscriptions(subscribers: DataFrame) -> DataFrame:
    """Tax holders with two or more subscriptions."""
    subs = (_with_installation(subscribers)
            .withColumn("tax_digits", tax_digits("tax_id"))
            .where(F.col("tax_digits").isNotNull() & (F.col("tax_digits") != "")))
    return (subs.groupBy("tax_digits")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_distinct("installation").alias("installations"),
                 F.count_if(F.col("status") == "ATIVO").alias("active"),
                 F.count_distinct(normalized_name("subscriber_name")).alias("names"))
            .where(F.col("subscriptions") >= 2))


def multi_plant_subscribers(plant_links: DataFrame, plants: DataFrame) -> DataFrame:
    """Subscribers linked to two or more existing plants."""
    links = plant_links.join(plants.select("plant_id"), "plant_id", "left_semi")
    return (links.groupBy("subscriber_id")
            .agg(F.count_distinct("plant_id").alias("plants"),
                 F.sort_array(F.collect_set("plant_id")).alias("plant_ids"),
                 F.count(F.lit(1)).alias("link_rows"))
            .where(F.col("plants") >= 2))


def subscribers_validation(subscribers: DataFrame, plans: DataFrame, partners: DataFrame) -> DataFrame:
    """Every subscriber record with the problems that drop its readings from statements."""
    subs = (_with_installation(subscribers)
            .withColumn("tax_digits", tax_digits("tax_id")))
    usable = F.col("installation").isNotNull() & (F.col("installation") != "")
    shared = (subs.where(usable).groupBy("installation")
              .agg(F.count(F.lit(1)).alias("holders"))
              .where(F.col("holders") > 1).select("installation", F.lit(True).alias("shared")))
    known_plans = plans.select("plan_id", F.lit(True).alias("plan_known")).distinct()
    # partners is a fixed list of sales partners (tens of rows).
    known_partners = F.broadcast(partners.select("partner_id", F.lit(True).alias("partner_known")).distinct())
    checked = (subs.join(shared, "installation", "left")
               .join(known_plans, "plan_id", "left")
               .join(known_partners, "partner_id", "left"))
    inst = F.col("installation")
    digits_len = F.length("tax_digits")
    codes = [
        ("no_key", F.col("composite_key").isNull()),
        ("empty_installation", inst == ""),
        ("not_digits", (inst != "") & ~inst.rlike(r"^[0-9]+\z")),
        ("shared_installation", F.coalesce(F.col("shared"), F.lit(False))),
        ("bad_tax_id", F.col("tax_digits").isNull() | ~digits_len.isin(11, 14)),
        ("no_plan", F.col("plan_known").isNull()),
        ("no_partner", F.col("partner_known").isNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]),
                        lambda x: x.isNotNull())
    return checked.select("subscriber_id", "installation", "tax_digits", problems.alias("problems"))


def orphan_readings(readings: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Installations the utility credits that no subscriber record claims.

    Readings are aggregated per installation first (map-side), so the anti
    join sees one row per installation instead of every reading.
    """
    per_installation = (readings.groupBy("installation")
                        .agg(F.count(F.lit(1)).alias("row_count"),
                             F.min(month_start("reading_date")).alias("first_month"),
                             F.max(month_start("reading_date")).alias("last_month"),
                             sum_kwh(received_kwh()).alias("received_kwh")))
    claimed = _with_installation(subscribers).select("installation").where(F.col("installation").isNotNull())
    return per_installation.join(claimed, "installation", "left_anti")


def subscribers_without_readings(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    """Subscribers whose installation is null or receives no reading at all."""
    credited = readings.select("installation").distinct()
    return (_with_installation(subscribers)
            .join(credited, "installation", "left_anti")
            .select("subscriber_id", "installation", "status", "signed_on"))


def missing_reading_months(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    """Calendar months with no reading strictly inside a subscriber's reading history.

    Readings collapse to the set of months of each installation, at most one
    entry for each calendar month, which is taken out of the full sequence
    between the first and the last.
    """
    months = readings.groupBy("installation").agg(F.collect_set(month_start("reading_date")).alias("months"))
    subs = _with_installation(subscribers).select("subscriber_id", "installation").where(
        F.col("installation").isNotNull())
    gaps = F.array_except(F.sequence(F.array_min("months"), F.array_max("months"), F.expr("interval 1 month")), "months")
    return (subs.join(months.where("size(months) > 0"), "installation")
            .select("subscriber_id", "installation", F.explode(gaps).alias("month_start")))


def untariffed_readings(tables: LedgerTables) -> DataFrame:
    """Statement rows lost because the utility has no tariff for the half-year."""
    dim = subscriber_dimension(tables, month_terms=False)
    rows = (tables.readings.select("installation", "reading_date")
            .join(dim.select("installation", "subscriber_id", "utility_id"), "installation")
            .transform(add_calendar_buckets))
    # tariffs: one row per utility and half-year, fixed by the calendar.
    t = F.broadcast(tables.tariffs.select("utility_id", F.col("tariff_year").alias("reading_year"),
                                          "tariff_semester").distinct())
    lost = rows.join(t, ["utility_id", "reading_year", "tariff_semester"], "left_anti")
    return (lost.groupBy("utility_id", "reading_year", "tariff_semester")
            .agg(F.count(F.lit(1)).alias("lost_rows"),
                 F.count_distinct("subscriber_id").alias("subscribers")))

