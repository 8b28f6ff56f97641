"""Where each reported reading ends: on a statement, or lost at a step before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import month_start, received_kwh, semester, sum_kwh
from meterledger.operators.filters import filter_from_year
from meterledger.operators.statement import subscriber_installations
from meterledger.sources.tables import LedgerTables

# Outcome of a reading by the number of steps that some subscriber of its installation passes.
OUTCOMES = ("no_subscriber", "no_plan", "no_plant", "no_partner", "no_tariff", "on_statement")


def installation_reach(tables: LedgerTables) -> DataFrame:
    """Per claimed installation: the steps passed before the tariff, and the statement rows a reading gives per utility.

    The joins are those of the statement, but outer ones, so that a
    subscriber stays visible at the step that stops it.
    """
    subs = subscriber_installations(tables.subscribers).select("subscriber_id", "installation", "plan_id", "partner_id")
    plans = tables.plans.select("plan_id", F.col("plan_id").alias("known_plan"))
    links = (tables.plant_links.join(tables.plants.select("plant_id", "utility_id"), "plant_id")
             .select("subscriber_id", "utility_id", F.col("plant_id").alias("known_plant")))
    partners = F.broadcast(tables.partners.select("partner_id", F.col("partner_id").alias("known_partner")))
    passed = F.expr("CASE WHEN known_plan IS NULL THEN 1 WHEN known_plant IS NULL THEN 2 "
                    "WHEN known_partner IS NULL THEN 3 ELSE 4 END")
    return (subs.join(plans, "plan_id", "left").join(links, "subscriber_id", "left").join(partners, "partner_id", "left")
            .withColumn("passed", passed)
            .groupBy("installation", "utility_id").agg(F.max("passed").alias("passed"), F.count_if(F.col("passed") == 4).alias("rows"))
            .groupBy("installation").agg(F.max("passed").alias("passed"), F.collect_list(F.struct("utility_id", "rows")).alias("utilities")))


def readings_reconciliation(tables: LedgerTables, from_year: int = 2022) -> DataFrame:
    """Reported and billed readings and energy per month and outcome.

    All readings of an installation and month share their outcome and the
    number of statement rows each gives, so readings are added up per
    installation and month before they meet anything else.  A hot
    installation thus shrinks to one row a month inside each task.
    """
    month, kwh = month_start("reading_date").alias("month_start"), F.col("kwh").cast("decimal(38,0)")
    months = (filter_from_year(tables.readings, from_year).select("installation", month, received_kwh().alias("kwh"))
              .groupBy("installation", "month_start")
              .agg(F.count(F.lit(1)).alias("reading_rows"), F.count_if(F.col("kwh").isNull()).alias("invalid_rows"), F.sum(kwh).alias("kwh")))
    tariffs = F.broadcast(tables.tariffs.groupBy("utility_id", "tariff_year", "tariff_semester").agg(F.count(F.lit(1)).alias("tariff_rows")))
    billed = (months.join(installation_reach(tables), "installation", "left")
              .select("*", F.explode_outer("utilities").alias("u"))
              .select("*", "u.utility_id", "u.rows", F.year("month_start").alias("tariff_year"), semester("month_start").alias("tariff_semester"))
              .join(tariffs, ["utility_id", "tariff_year", "tariff_semester"], "left")
              .groupBy("installation", "month_start", "reading_rows", "invalid_rows", "kwh", "passed")
              .agg(F.coalesce(F.sum(F.col("rows") * F.col("tariff_rows")), F.lit(0)).alias("copies")))
    steps = F.when(F.col("copies") > 0, 5).otherwise(F.coalesce("passed", F.lit(0)))
    outcome = F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), steps + 1)
    return (billed.groupBy("month_start", outcome.alias("outcome"))
            .agg(F.sum("reading_rows").alias("reading_rows"), F.sum("invalid_rows").alias("invalid_rows"), sum_kwh("kwh").alias("received_kwh"),
                 F.sum(F.col("reading_rows") * F.col("copies")).alias("statement_rows"),
                 sum_kwh(F.when(F.col("copies") > 0, F.col("kwh") * F.col("copies"))).alias("statement_kwh")))
