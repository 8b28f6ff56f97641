"""Monthly time-series reports: moving averages, outliers, year-over-year change.

Windows are partitioned by installation or generator over one row per
month, so a partition is bounded by the calendar span of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import month_index


def rolling_received_3m(monthly: DataFrame) -> DataFrame:
    """Three-month moving average of credited energy per installation.

    ``monthly`` has one row per installation and month with ``received_kwh``.
    The frame is a calendar range (this month and the two before), so a
    missing month is not replaced by an older one.
    """
    w = Window.partitionBy("installation").orderBy(month_index("month_start")).rangeBetween(-2, 0)
    return monthly.select(
        "installation", "month_start", "received_kwh",
        F.avg(F.col("received_kwh").cast("double")).over(w).alias("avg_3m"),
        F.count("received_kwh").over(w).cast("int").alias("months_used"))


def reading_outliers(monthly: DataFrame, factor: float = 3.0, floor_kwh: int = 100,
                     min_months: int = 6) -> DataFrame:
    """Monthly credits far above an installation's median month.

    The median is exact (``median`` keeps a count per distinct value) and
    needs at least ``min_months`` non-null months.  Where it is 0, the ratio of
    a month above it is infinite.
    """
    ratio = (F.when(F.col("typical_kwh") == 0, F.lit(float("inf")))
             .otherwise(F.col("received_kwh") / F.col("typical_kwh")))
    typical = (monthly.groupBy("installation")
               .agg(F.median(F.col("received_kwh").cast("double")).alias("typical_kwh"),
                    F.count("received_kwh").alias("n"))
               .where(F.col("n") >= min_months).drop("n"))
    return (monthly.join(typical, "installation")
            .where((F.col("received_kwh") > F.col("typical_kwh") * factor)
                   & (F.col("received_kwh") > floor_kwh))
            .select("installation", "month_start", "received_kwh", "typical_kwh", ratio.alias("ratio")))


def generation_yoy(current_generation: DataFrame) -> DataFrame:
    """Year-over-year change of each generator's monthly output."""
    w = Window.partitionBy("generator").orderBy(month_index("month_start")).rangeBetween(-12, -12)
    prior = F.first("generated_kwh").over(w)
    rows = current_generation.select("generator", "month_start", "generated_kwh",
                                     prior.alias("prior_year_kwh"))
    change = F.when(F.col("prior_year_kwh") != 0,
                    F.lit(100.0) * (F.col("generated_kwh") - F.col("prior_year_kwh")).cast("double")
                    / F.col("prior_year_kwh").cast("double"))
    return rows.select("*", change.alias("change_pct"))


def tariff_semester_changes(tariffs: DataFrame) -> DataFrame:
    """How each utility's average tariff moved from one half-year to the next.

    The previous half-year's tariff counts only when that half-year holds
    exactly one distinct value (null counting as a value).
    """
    rows = tariffs.select("utility_id", "tariff_year", "tariff_semester", "tariff").distinct()
    half = F.col("tariff_year") * 2 + F.col("tariff_semester") - 1
    prev = (rows.groupBy("utility_id", (half + 1).alias("half"))
            .agg(F.count_distinct(F.struct("tariff")).alias("n"), F.max("tariff").alias("previous_tariff"))
            .where(F.col("n") == 1).drop("n"))
    joined = rows.withColumn("half", half).join(prev, ["utility_id", "half"], "left")
    change = F.when(F.col("previous_tariff") != 0,
                    (F.lit(100) * (F.col("tariff") - F.col("previous_tariff")) / F.col("previous_tariff"))
                    .cast("double"))
    return joined.select("utility_id", "tariff_year", "tariff_semester", "tariff", "previous_tariff",
                         change.alias("change_pct"))
