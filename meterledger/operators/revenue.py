"""How recurring fees move from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import month_start
from meterledger.operators.billing import MONEY
from meterledger.operators.joins import plan_terms


def _fee(month: str) -> str:
    """Fee of a plan in a month: the version recorded then, else the current one, else 0."""
    return f"coalesce(try_element_at(month_versions, {month}).monthly_fee, monthly_fee, 0)"


def recurring_fee_movements(subscribers: DataFrame, plans: DataFrame, plan_history: DataFrame,
                            first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Per sales partner and month: fees before and after, and the new, raised, lowered and lost fees between them.

    A subscriber counts in a month if it is subscribed at the month's end,
    whatever its status.  It gives one row for each month it is subscribed in,
    and one for the month it leaves; each task adds them up before the shuffle.
    """
    # A subscription that ends within a month is lost in that month.
    begin, end = month_start("signed_on"), month_start("cancelled_on")
    start, stop = F.greatest(begin, F.lit(first)), F.least(end, F.lit(last))
    spans = (subscribers.select("plan_id", "partner_id", begin.alias("begin"), end.alias("end"), start.alias("start"), stop.alias("stop"))
             .where("begin IS NOT NULL AND start <= stop AND (end IS NULL OR begin < end)")
             .join(plan_terms(plans, plan_history).select("plan_id", "monthly_fee", "month_versions"), "plan_id", "left"))
    rows = (spans.select("*", F.explode(F.sequence("start", "stop", F.expr("interval 1 month"))).alias("month_start"))
            .withColumns({"now": F.expr("end IS NULL OR month_start < end"), "before": F.expr("month_start > begin")})
            .withColumns({"closing": F.expr(f"CASE WHEN now THEN {_fee('month_start')} ELSE 0 END"),
                          "opening": F.expr(f"CASE WHEN before THEN {_fee('add_months(month_start, -1)')} ELSE 0 END")})
            .withColumn("change", F.col("closing") - F.col("opening")))

    def total(value: str, condition: str = "TRUE"):
        return F.sum(F.expr(f"CASE WHEN {condition} THEN {value} ELSE 0 END")).cast(MONEY)

    return (rows.groupBy("partner_id", "month_start")
            .agg(F.count_if("now").alias("active"), total("opening").alias("opening_fees"),
                 total("change", "NOT before").alias("new_fees"), total("change", "now AND before AND change > 0").alias("raised_fees"),
                 total("change", "now AND before AND change < 0").alias("lowered_fees"), total("change", "NOT now").alias("lost_fees"),
                 total("closing").alias("closing_fees")))
