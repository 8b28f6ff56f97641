"""Credits that the utility sent late, corrected, left out or put under a wrong number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import month_start, received_kwh, sum_kwh
from meterledger.operators.cleaning import derive_installations
from meterledger.operators.readings import READING_ORDER, days_late, monthly_received

FIRST_MONTH = dt.date(2022, 1, 1)


def statement_corrections(subscribers: DataFrame, readings: DataFrame, sent_after: int = 60) -> DataFrame:
    """Subscriber-months whose credited energy changed after their statement was sent.

    A month's statement is sent ``sent_after`` days after the month ends and
    knows the readings loaded by then.  One aggregation keeps the current
    reading as known then and as known now; only months that differ go on to
    the subscribers.  Every subscriber that claims the installation gets the row.
    """
    reading = F.struct(*READING_ORDER)
    known = F.when(days_late() <= sent_after, reading)
    months = (readings.groupBy("installation", month_start("reading_date").alias("month_start"))
              .agg(F.max(known).alias("sent"), F.max(reading).alias("current")))
    kwh = {f"{state}_kwh": received_kwh(f"{state}.offpeak_text", f"{state}.peak_text") for state in ("sent", "current")}
    changed = (months.withColumns({"was_sent": F.col("sent").isNotNull(), **kwh})
               # Without a reading there is no text, which would count as 0.
               .withColumn("sent_kwh", F.when(F.col("was_sent"), F.col("sent_kwh")))
               .where("NOT was_sent OR NOT (sent_kwh <=> current_kwh)"))
    change = "try_subtract(current_kwh, CASE WHEN was_sent THEN sent_kwh ELSE 0L END)"
    return (changed.join(derive_installations(subscribers).select("subscriber_id", "installation"), "installation")
            .select("subscriber_id", "installation", "month_start", "was_sent", "sent_kwh", "current_kwh",
                    F.expr(change).alias("change_kwh")))


def subscribed_months(signed_on: str, cancelled_on: str, last: Column, first: dt.date = FIRST_MONTH) -> Column:
    """Array of the whole months from ``first`` to ``last`` that lie between two dates; empty if there is none."""
    start = F.greatest(F.add_months(month_start(signed_on), 1), F.lit(first))
    # The last whole month before the cancellation is the one before that date's month.
    end = F.least(F.coalesce(F.add_months(month_start(cancelled_on), -1), last), last)
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(F.expr("array()"))


def overdue_credit_claims(subscribers: DataFrame, readings: DataFrame, plant_links: DataFrame, plants: DataFrame,
                          as_of: dt.date, overdue_after: int = 60) -> DataFrame:
    """Months that the utility still owes a report for, per plant and installation, as of a date.

    Reported months collapse to one set per installation, bounded by the
    calendar, so a subscriber's missing months are an array difference.  Only
    subscribers that miss a month meet the plant links.  Any reading of the
    month counts as a report, whatever it says.
    """
    reported = readings.groupBy("installation").agg(F.collect_set(month_start("reading_date")).alias("reported"))
    # The last month that ended more than overdue_after days before as_of.
    last = F.add_months(F.trunc(F.lit(as_of - dt.timedelta(days=overdue_after + 1)), "MM"), -1)
    claimed = (derive_installations(subscribers).where("installation <> '' AND signed_on IS NOT NULL")
               .select("subscriber_id", "installation", subscribed_months("signed_on", "cancelled_on", last).alias("months"))
               .where("size(months) > 0"))
    missing = (claimed.join(reported, "installation", "left")
               .select("subscriber_id", "installation", F.col("reported").isNotNull().alias("ever_reported"),
                       F.expr("array_except(months, coalesce(reported, array()))").alias("months"))
               .where("size(months) > 0"))
    links = plant_links.select("subscriber_id", "plant_id").distinct()
    return (missing.join(links, "subscriber_id").join(plants.select("plant_id", "utility_id"), "plant_id")
            .select("plant_id", "utility_id", "installation", "ever_reported", F.explode("months").alias("month_start"))
            .distinct()
            .select("plant_id", "utility_id", "installation", "month_start",
                    F.datediff(F.lit(as_of), F.add_months("month_start", 1)).alias("days_overdue"), "ever_reported"))


def plain_number(text: str) -> Column:
    """The digits of a text without leading zeros."""
    return F.expr(f"ltrim('0', regexp_replace({text}, '[^0-9]', ''))")


def unclaimed_credit_matches(readings: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Subscribers that an unclaimed installation may belong to, once both numbers are written plainly.

    Readings collapse to one row per installation before they meet the
    subscribers.  Energy is that of the current readings, so reloads and
    corrections count once.
    """
    claimed = derive_installations(subscribers).select("installation").where("installation IS NOT NULL")
    orphans = (monthly_received(readings).groupBy("installation")
               .agg(F.count(F.lit(1)).alias("months"), sum_kwh("received_kwh").alias("received_kwh"))
               .join(claimed, "installation", "left_anti").withColumn("number", plain_number("installation")))
    # The part after the first '#' and before the second, or the whole key without one.
    own = F.when(F.contains("composite_key", F.lit("#")), F.split_part("composite_key", F.lit("#"), F.lit(2))).otherwise(F.col("composite_key"))
    keys = (subscribers.select("subscriber_id", own.alias("written"))
            .select("subscriber_id", plain_number("written").alias("number")).where("number <> ''"))
    counts = keys.groupBy("number").agg(F.count(F.lit(1)).alias("candidates"))
    return (orphans.join(counts, "number").join(keys, "number")
            .select("installation", "subscriber_id", "candidates", "months", "received_kwh"))
