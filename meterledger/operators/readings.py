"""Raw utility reports: validation, current versions and merges.

The utility reloads files and sends corrections, so several rows can exist
for one installation and month.  The current row is the greatest under a
fixed order (load time first), computed as ``max`` of an ordered struct.
``max`` is associative, which makes it a map-side partial aggregate (a hot
installation is reduced inside each task) and makes merges idempotent:
merging a batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import month_start, next_month_start, parse_kwh, received_kwh

# Order of the current reading: later load wins, then the other columns.
READING_ORDER = ("loaded_at", "reading_date", "offpeak_text", "peak_text", "source_file")
GENERATION_ORDER = ("loaded_at", "reading_date", "offpeak_text", "peak_text")
READING_COLUMNS = ("installation", "month_start", "reading_date", "offpeak_text", "peak_text",
                   "loaded_at", "source_file")


def _ordered(cols) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def reading_versions(readings: DataFrame) -> DataFrame:
    """One row per installation and month: the current reading and how many versions it had.

    Takes raw readings, or rows that this function made of parts of them:
    batches can be reduced one by one and the results reduced again.
    """
    return _versions(readings, "installation", READING_ORDER)


def generation_versions(generation: DataFrame) -> DataFrame:
    """As ``reading_versions``, per generator and month of the generation report."""
    return _versions(generation, "generator", GENERATION_ORDER)


def _versions(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    count = F.sum("versions") if "versions" in rows.columns else F.count(F.lit(1))
    latest = (rows.groupBy(key, month_start("reading_date").alias("month_start"))
              .agg(F.max(_ordered(order)).alias("v"), count.alias("versions")))
    columns = [c for c in (*order[1:], "loaded_at") if c != "source_file"] + (["source_file"] if "source_file" in order else [])
    return latest.select(key, "month_start", *[F.col(f"v.{c}").alias(c) for c in columns], "versions")


def readings_latest_version(readings: DataFrame) -> DataFrame:
    """One current reading per installation and month, with the number of versions."""
    return reading_versions(readings)


def merge_current_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw readings into a stored current-reading table.

    For each installation and month in the batch the stored row becomes the
    greatest of itself and the batch rows; new keys are inserted and keys
    absent from the batch are untouched.  Applying the same batch again
    changes nothing.
    """
    incoming = batch.select(*[c for c in READING_COLUMNS if c != "month_start"]).withColumn(
        "month_start", month_start("reading_date"))
    both = stored.select(*READING_COLUMNS).unionByName(incoming.select(*READING_COLUMNS))
    merged = (both.groupBy("installation", "month_start")
              .agg(F.max(_ordered(READING_ORDER)).alias("v")))
    return merged.select("installation", "month_start",
                         *[F.col(f"v.{c}").alias(c) for c in
                           ("reading_date", "offpeak_text", "peak_text", "loaded_at", "source_file")])


def validate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into parsed valid rows and quarantined rows with a reason.

    A row is valid when both kWh texts parse.  Valid and quarantined rows
    together are exactly the input rows.
    """
    off, peak = parse_kwh("offpeak_text"), parse_kwh("peak_text")
    checked = readings.withColumns({"offpeak_kwh": off, "peak_kwh": peak})
    ok = F.col("offpeak_kwh").isNotNull() & F.col("peak_kwh").isNotNull()
    valid = checked.where(ok).select(
        "installation", "reading_date", month_start("reading_date").alias("month_start"),
        "offpeak_kwh", "peak_kwh", "loaded_at", "source_file")
    reason = F.concat_ws(",", F.when(F.col("offpeak_kwh").isNull(), F.lit("offpeak_text")),
                         F.when(F.col("peak_kwh").isNull(), F.lit("peak_text")))
    quarantine = checked.where(~ok).select(*readings.columns, reason.alias("reason"))
    return valid, quarantine


def generation_current(generation: DataFrame) -> DataFrame:
    """Current row per generator and month, with parsed generated and peak kWh."""
    return generation_versions(generation).select(
        "generator", "month_start", "reading_date", parse_kwh("offpeak_text").alias("generated_kwh"),
        parse_kwh("peak_text").alias("peak_kwh"), "loaded_at", "versions")


def generation_quarantine(generation: DataFrame) -> DataFrame:
    """Generation rows whose generated kWh text is invalid, unchanged."""
    return generation.where(parse_kwh("offpeak_text").isNull())


def days_late(reading_date: str = "reading_date", loaded_at: str = "loaded_at") -> Column:
    """Days from the first day of the month after the reading's month to the load date."""
    return F.datediff(F.to_date(F.col(loaded_at)), next_month_start(reading_date)).cast("int")


def late_readings(readings: DataFrame, days: int = 60) -> DataFrame:
    """Readings loaded more than ``days`` after their month ended."""
    return (readings.select("installation", "reading_date", "loaded_at", "source_file",
                            days_late().alias("days_late"))
            .where(F.col("days_late") > days))


def load_latency_by_month(readings: DataFrame, days: int = 60) -> DataFrame:
    """Per reading month: rows, lower-median and maximum lateness, and late rows.

    ``percentile_disc`` keeps a count per distinct value, and lateness in
    days has few distinct values, so the median is exact and cheap.
    """
    late = readings.select(month_start("reading_date").alias("month_start"), days_late().alias("d"))
    return (late.groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("int").alias("median_days"),
                 F.max("d").alias("max_days"),
                 F.count_if(F.col("d") > days).alias("late_rows")))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Installation-months reported more than once: exact reloads versus corrections."""
    key = ["installation", "month_start"]
    rows = (readings.withColumn("month_start", month_start("reading_date"))
            .groupBy(*key, *[c for c in readings.columns if c != "installation"]).agg(F.count(F.lit(1)).alias("copies")))
    values = rows.groupBy(*key, "offpeak_text", "peak_text").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return (values.groupBy(*key)
            .agg(F.sum("row_count").alias("row_count"), F.sum("distinct_rows").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("distinct_values"), F.min("first_loaded").alias("first_loaded"),
                 F.max("last_loaded").alias("last_loaded"))
            .where(F.col("row_count") > 1))


def monthly_received(readings: DataFrame) -> DataFrame:
    """Received kWh of the current reading of each installation and month (may be null)."""
    cur = readings_latest_version(readings)
    return cur.select("installation", "month_start",
                      received_kwh().alias("received_kwh"))
