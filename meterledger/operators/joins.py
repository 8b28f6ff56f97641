"""Joins of the statements.

Dimension joins (plan, plant links, plants, partner, month versions,
overrides) grow with the number of subscribers; the readings join grows
with the readings and is the one shuffle of the largest table.  Only
tables whose size is fixed by the business (partners, half-year tariffs)
carry a broadcast hint; everything else is left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators.history import TERMS, month_version_maps


def join_readings(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings matched to subscribers on the exact installation text (inner)."""
    return readings.join(subscribers, "installation")


def plan_terms(plans: DataFrame, plan_history: DataFrame | None = None) -> DataFrame:
    """Current terms of each plan, with its map of month versions when a history is given.

    Both sides are keyed by plan, so the map joins the plans before the
    plans meet the subscribers: one shuffle on ``plan_id`` serves both.
    """
    terms = plans.select("plan_id", *TERMS)
    if plan_history is not None:
        terms = terms.join(month_version_maps(plan_history), "plan_id", "left")
    return terms


def join_plan(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Current plan terms of each row's plan (inner: a missing plan drops the row).

    ``plans`` is the plans table or ``plan_terms``; a ``month_versions``
    column, when present, comes along.
    """
    cols = ["plan_id", *TERMS] + (["month_versions"] if "month_versions" in plans.columns else [])
    return df.join(plans.select(*cols), "plan_id")


def join_plants(df: DataFrame, plant_links: DataFrame, plants: DataFrame) -> DataFrame:
    """Each plant link of the subscriber to an existing plant (inner, repeats multiply)."""
    return (df.join(plant_links.select("subscriber_id", "plant_id"), "subscriber_id")
              .join(plants.select("plant_id", "plant_name", "utility_id"), "plant_id"))


def join_partner(df: DataFrame, partners: DataFrame) -> DataFrame:
    """The subscriber's sales partner (inner).  Partners are a fixed list of tens of rows."""
    return df.join(F.broadcast(partners.select("partner_id", "partner_name")), "partner_id")


def override_allowance(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """The subscriber's allowance override, if any, as ``override_kwh`` (left)."""
    return df.join(overrides.select("subscriber_id", "override_kwh"), "subscriber_id", "left")


def join_tariff(rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Inner join to the tariff of the plant's utility and the reading's half-year.

    Needs ``utility_id``, ``reading_year`` and ``tariff_semester``.  Tariffs
    hold one row per utility and half-year, a table whose size is fixed by
    the calendar, so it is broadcast.  A half-year without a tariff row drops
    its readings; a repeated tariff row repeats them.
    """
    t = F.broadcast(tariffs.select(F.col("utility_id").alias("t_utility_id"),
                                   "tariff_year", F.col("tariff_semester").alias("t_semester"),
                                   "tariff"))
    cond = ((rows["utility_id"] == t["t_utility_id"])
            & (rows["reading_year"] == t["tariff_year"])
            & (rows["tariff_semester"] == t["t_semester"]))
    return rows.join(t, cond, "inner").drop("t_utility_id", "tariff_year", "t_semester")
