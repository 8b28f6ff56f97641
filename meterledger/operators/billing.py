"""Checks and follow-ups of the monthly bill, derived from statement rows.

Statements repeat a subscriber's month once for every reading, plant link and
tariff row.  The steps here first reduce them to one row per subscriber and
month with associative functions, so repeated rows never charge a fee twice
and a hot subscriber is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import month_start
from meterledger.operators.history import plan_change_log
from meterledger.operators.readings import READING_ORDER

MONEY = "decimal(25,2)"
FAULT_COLUMNS = ("subscriber_id", "plant_id", "plan_id", "installation", "reading_date", "offpeak_text",
                 "peak_text", "source_file", "contracted_kwh", "faults")


def statement_faults() -> Column:
    """Names of the columns that keep a statement row from being billed; an empty array where it is sound.

    A kWh text is at fault when it does not parse, an allowance when it is 0
    while a fee is due.  Missing texts and allowances are no faults.
    """
    checks = {
        "offpeak_text": F.col("offpeak_kwh").isNull(),
        "peak_text": F.col("peak_kwh").isNull(),
        "contracted_kwh": (F.col("contracted_kwh") == 0) & F.col("monthly_fee").isNotNull(),
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))


def subscriber_savings(statement: DataFrame) -> DataFrame:
    """Per subscriber, plant and year: credited energy at the utility's tariff, the fees paid, and the difference.

    Takes wide statement rows.  A month counts once, with the reading that is
    current for it: the greatest of its rows under the order of reloads and
    corrections.  Months whose fee, energy or tariff is unknown, or whose
    tariff is 0, are left out.
    """
    current = F.max(F.struct(*READING_ORDER, "received_kwh"))
    months = (statement.groupBy("subscriber_id", "plant_id", "reading_year", "month_start")
              .agg(F.max("monthly_fee").alias("fee"), F.max("tariff").alias("tariff"), current.alias("reading"))
              .withColumn("kwh", F.col("reading.received_kwh"))
              .where("fee IS NOT NULL AND kwh IS NOT NULL AND tariff <> 0"))
    cost = F.sum(F.col("kwh").cast("decimal(20,0)") * F.col("tariff"))
    return (months.groupBy("subscriber_id", "plant_id", "reading_year")
            .agg(F.count(F.lit(1)).alias("months"), F.round(cost, 2).cast(MONEY).alias("utility_cost"),
                 F.sum("fee").cast(MONEY).alias("fees"))
            .withColumn("savings", (F.col("utility_cost") - F.col("fees")).cast(MONEY)))


def discount_promise_refunds(facts: DataFrame) -> DataFrame:
    """Per subscriber and year: fees beyond what the advertised discount on the utility tariff allows.

    Each month is judged alone, so one charged below the promise offsets no
    other.  Months without an allowance, fee, percentage or tariff, or with a
    zero allowance or tariff, promise nothing and are left out.
    """
    terms = ("contracted_kwh", "monthly_fee", "nominal_discount_pct", "tariff")
    months = (facts.groupBy("subscriber_id", "reading_year", "month_start").agg(*[F.max(c).alias(c) for c in terms])
              .where("contracted_kwh <> 0 AND tariff <> 0 AND monthly_fee IS NOT NULL AND nominal_discount_pct IS NOT NULL"))
    # Multiplied, not divided, by hundredths: the product is exact.
    promised = "contracted_kwh * tariff * (100 - nominal_discount_pct) * 0.01BD"
    refund = F.greatest(F.expr(f"round(monthly_fee - {promised}, 2)"), F.lit(0)).cast(MONEY)
    return (months.withColumn("refund", refund).groupBy("subscriber_id", "reading_year")
            .agg(F.count(F.lit(1)).alias("months"), F.count_if(F.col("refund") > 0).alias("refund_months"),
                 F.sum("refund").cast(MONEY).alias("refund"))
            .where("refund > 0"))


def plan_change_impact(facts: DataFrame, plan_history: DataFrame) -> DataFrame:
    """What each change of a plan was meant to bring, and what was billed, in the months until the next version.

    Statements are reduced to one row per plan and month before they meet the
    versions: the number of its subscribers, and the terms billed, which all
    of them share.  A version covers the months after its own and before that
    of the next version, so each plan-month meets at most one version.
    """
    changes = (plan_change_log(plan_history)
               .withColumn("next_changed_at", F.lead("changed_at").over(Window.partitionBy("plan_id").orderBy("changed_at")))
               .select("plan_id", "changed_at", "fee_before", "fee_after", "kwh_before", "kwh_after",
                       month_start("CAST(changed_at AS DATE)").alias("after"),
                       month_start("CAST(next_changed_at AS DATE)").alias("before")))
    billed = (facts.groupBy(F.col("plan_id").alias("billed_plan_id"), "month_start")
              .agg(F.count_distinct("subscriber_id").alias("subscribers"), F.max("monthly_fee").alias("fee"),
                   F.max("contracted_kwh").alias("kwh")))
    covered = F.expr("plan_id = billed_plan_id AND month_start > after AND (before IS NULL OR month_start < before)")
    fee_terms, kwh_terms = ("fee_before", "fee_after"), ("kwh_before", "kwh_after")
    months = F.coalesce(F.sum("subscribers"), F.lit(0))
    return (changes.join(billed, covered, "left")
            .groupBy("plan_id", "changed_at", *fee_terms, *kwh_terms)
            .agg(months.alias("subscriber_months"),
                 F.sum(F.expr("subscribers * (fee - fee_before)")).cast(MONEY).alias("billed_fee_effect"),
                 F.sum(F.expr("subscribers * (CAST(kwh AS BIGINT) - kwh_before)")).alias("billed_kwh_effect"))
            .select("plan_id", "changed_at", "subscriber_months",
                    F.expr("subscriber_months * (fee_after - fee_before)").cast(MONEY).alias("fee_effect"),
                    F.expr("subscriber_months * (CAST(kwh_after AS BIGINT) - kwh_before)").alias("kwh_effect"),
                    "billed_fee_effect", "billed_kwh_effect"))
