"""How the energy of plants is shared among subscribers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators.cleaning import derive_installations
from meterledger.operators.ranking import number_rows

# Shares are percentages with 6 decimals, so a plant hands out this many steps.
STEPS = 100_000_000


def members(subscribers: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscribers with an allowance on a date, whatever their status."""
    day = F.lit(as_of)
    subscribed = (F.col("signed_on") <= day) & (F.col("cancelled_on").isNull() | (F.col("cancelled_on") > day))
    return (derive_installations(subscribers).where(subscribed).select("subscriber_id", "installation", "plan_id")
            .join(plans.where("contracted_kwh > 0").select("plan_id", "contracted_kwh"), "plan_id"))


def credit_allocation_list(subscribers: DataFrame, plans: DataFrame, plant_links: DataFrame, plants: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Per plant and installation: the share of the plant's energy to credit, in proportion to the allowances.

    The shares of a plant add up to exactly 100: each is cut to 6 decimals,
    and the steps left over go to the largest cut-off parts, ties to the lower
    installation.  All arithmetic is on whole numbers.
    """
    allowances = (members(subscribers, plans, as_of).where("installation <> ''")
                  .join(plant_links.select("subscriber_id", "plant_id").distinct(), "subscriber_id")
                  .groupBy("plant_id", "installation").agg(F.sum(F.col("contracted_kwh").cast("bigint")).alias("contracted_kwh")))
    totals = allowances.groupBy("plant_id").agg(F.sum("contracted_kwh").alias("plant_kwh"))
    product = f"CAST(contracted_kwh AS DECIMAL(28,0)) * {STEPS}"
    cut = (allowances.join(totals.join(plants.select("plant_id", "utility_id"), "plant_id"), "plant_id")
           .withColumns({"steps": F.expr(f"({product}) DIV plant_kwh"), "cut_off": F.expr(f"({product}) % plant_kwh")}))
    ranked = number_rows(cut, "plant_id", [F.col("cut_off").desc(), F.col("installation").asc()], "position")
    left = ranked.groupBy("plant_id").agg((F.lit(STEPS) - F.sum("steps")).alias("left_over"))
    share = "CAST((steps + CASE WHEN position <= left_over THEN 1 ELSE 0 END) * 0.000001BD AS DECIMAL(9,6))"
    return (ranked.join(left, "plant_id")
            .select("plant_id", "utility_id", "installation", "contracted_kwh", F.expr(share).alias("share_pct")))
