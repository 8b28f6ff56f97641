"""Per-row terms and measures of statement rows, as DataFrame steps.

Each step adds columns with ``withColumns`` and never changes the row
count, so the steps compose with ``DataFrame.transform`` in any order that
respects their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import applied_discount_pct, delivery_gap, unit_price
from meterledger.operators.history import TERMS

# The plan version recorded in the reading's own month, from the plan's map.
_MONTH_VERSION = "try_element_at(month_versions, trunc(reading_date, 'MM'))"


def resolve_plan_terms(df: DataFrame) -> DataFrame:
    """Per term, the value of the month's recorded version, else the current plan.

    Needs ``month_versions`` (see ``joins.plan_terms``).  A null term of the
    month's version falls back to the current plan, never to an earlier
    version; ``from_history`` tells whether the month has a version.
    """
    cols = {t: F.expr(f"coalesce({_MONTH_VERSION}.{t}, {t})") for t in TERMS}
    cols["from_history"] = F.expr(f"{_MONTH_VERSION} IS NOT NULL")
    return df.withColumns(cols)


def add_unit_price(df: DataFrame, strict: bool = False) -> DataFrame:
    """``unit_price``: fee per contracted kWh, exact, half away from zero to 2 places.

    A zero allowance gives null; with ``strict`` it fails the job.
    """
    return df.withColumn("unit_price", unit_price("monthly_fee", "contracted_kwh", strict))


def add_applied_discount(df: DataFrame, strict: bool = False) -> DataFrame:
    """``applied_discount_pct``: discount against the row's tariff on the unrounded price."""
    return df.withColumn("applied_discount_pct",
                         applied_discount_pct("monthly_fee", "contracted_kwh", "tariff", strict))


def add_delivery_gap(df: DataFrame, allowance: str = "contracted_kwh") -> DataFrame:
    """``gap_kwh``: received minus ``allowance`` when anything was received, else 0."""
    return df.withColumn("gap_kwh", delivery_gap("received_kwh", allowance))
