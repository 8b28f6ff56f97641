"""Plan audit trail: month versions, validity intervals and change log.

A plan version applies only in the calendar month it was recorded; a month
without a version uses the plan's current terms.  The latest version of a
month is found with an aggregation (a ``max`` over an ordered struct), not a
window, so a plan with a very long audit trail is pre-aggregated on the map
side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import month_start

TERMS = ("contracted_kwh", "monthly_fee", "nominal_discount_pct")


def _version_order() -> list:
    """Newest first, then terms descending with nulls last."""
    return [F.col("changed_at").desc()] + [F.col(t).desc_nulls_last() for t in TERMS]


def _version_struct():
    """Struct whose maximum is the first version under ``_version_order``.

    Spark orders structs field by field with nulls lowest, so the greatest
    struct has the latest ``changed_at`` and, among ties, the largest
    non-null terms - exactly "descending, nulls last".
    """
    return F.struct(F.col("changed_at"), *[F.col(t) for t in TERMS])


def ranked_month_versions(plan_history: DataFrame) -> DataFrame:
    """Each plan's audit versions numbered within each calendar month, newest first."""
    w = Window.partitionBy("plan_id", "month_start").orderBy(*_version_order())
    return (plan_history
            .withColumn("month_start", month_start("CAST(changed_at AS DATE)"))
            .select("plan_id", "month_start", "changed_at", *TERMS,
                    F.row_number().over(w).alias("version_rank")))


def latest_month_versions(plan_history: DataFrame) -> DataFrame:
    """The last recorded version of each plan in each calendar month.

    Terms are copied as they are; a null term is not filled from an earlier
    version.
    """
    latest = (plan_history
              .groupBy("plan_id", month_start("CAST(changed_at AS DATE)").alias("month_start"))
              .agg(F.max(_version_struct()).alias("v")))
    return latest.select("plan_id", "month_start", "v.changed_at",
                         *[F.col(f"v.{t}").alias(t) for t in TERMS])


def month_version_maps(plan_history: DataFrame) -> DataFrame:
    """One row per plan: a map from month start to that month's latest terms.

    The map has at most one entry per calendar month of the audit trail, so
    its size is bounded by the calendar, not by the number of audit rows.
    Carrying it on the plan lets statements look up the month's terms
    without a second shuffle of the readings.
    """
    latest = latest_month_versions(plan_history)
    return (latest.groupBy("plan_id")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "month_start",
                F.struct("changed_at", *TERMS)))).alias("month_versions")))


def plan_validity_intervals(plan_history: DataFrame) -> DataFrame:
    """Validity interval of each plan version.

    One row per distinct (plan_id, changed_at).  Rows sharing both take the
    terms of the first under the version order; ``valid_to`` is the plan's
    next greater ``changed_at``.
    """
    versions = (plan_history
                .groupBy("plan_id", "changed_at")
                .agg(F.max(_version_struct()).alias("v"),
                     # Distinct whole rows: a struct with null fields is itself
                     # non-null, so every distinct term combination counts.
                     F.count_distinct(F.struct(*TERMS)).alias("tied_terms")))
    w = Window.partitionBy("plan_id").orderBy("changed_at")
    return (versions
            .withColumn("valid_to", F.lead("changed_at").over(w))
            .select("plan_id", F.col("changed_at").alias("valid_from"), "valid_to",
                    *[F.col(f"v.{t}").alias(t) for t in TERMS],
                    F.col("valid_to").isNull().alias("is_current"),
                    F.col("tied_terms").alias("tied_rows")))


def plan_change_log(plan_history: DataFrame) -> DataFrame:
    """Each change of a plan's terms, with the values before and after."""
    versions = plan_validity_intervals(plan_history)
    w = Window.partitionBy("plan_id").orderBy("valid_from")
    prev = versions.select(
        "plan_id", F.col("valid_from").alias("changed_at"),
        F.lag("valid_from").over(w).alias("previous_changed_at"),
        *[c for t in TERMS for c in (F.lag(t).over(w).alias(f"{t}_before"), F.col(t).alias(f"{t}_after"))])
    changed = sum((~F.col(f"{t}_before").eqNullSafe(F.col(f"{t}_after"))).cast("int") for t in TERMS)
    return (prev.where(F.col("previous_changed_at").isNotNull())
            .select("plan_id", "changed_at", "previous_changed_at",
                    F.col("contracted_kwh_before").alias("kwh_before"),
                    F.col("contracted_kwh_after").alias("kwh_after"),
                    F.col("monthly_fee_before").alias("fee_before"),
                    F.col("monthly_fee_after").alias("fee_after"),
                    F.col("nominal_discount_pct_before").alias("pct_before"),
                    F.col("nominal_discount_pct_after").alias("pct_after"),
                    changed.cast("int").alias("changed_terms")))
