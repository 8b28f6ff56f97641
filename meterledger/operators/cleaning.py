"""Cleaning steps over whole tables: installation keys, parsed kWh, calendar buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import (
    installation_key,
    month_label,
    month_start,
    parse_kwh,
    semester,
    semester_label,
)


def derive_installations(subscribers: DataFrame) -> DataFrame:
    """Add ``installation``, derived from ``composite_key`` (null key, null installation)."""
    return subscribers.withColumn("installation", installation_key("composite_key"))


def installation_keys(subscribers: DataFrame) -> DataFrame:
    """Each subscriber's installation number, derived from its composite key."""
    return derive_installations(subscribers).select("subscriber_id", "composite_key", "installation")


def clean_readings(readings: DataFrame, offpeak: str = "offpeak_text", peak: str = "peak_text",
                   strict: bool = False) -> DataFrame:
    """Add ``offpeak_kwh`` and ``peak_kwh``: whole kWh of the two pt-BR texts.

    Invalid text gives null; with ``strict`` it fails the job, naming the text.
    """
    return readings.withColumns({"offpeak_kwh": parse_kwh(offpeak, strict),
                                 "peak_kwh": parse_kwh(peak, strict)})


def add_received_kwh(readings: DataFrame) -> DataFrame:
    """Add ``received_kwh``: off-peak plus peak whole kWh, null if either is invalid.

    Needs ``clean_readings``; each column is truncated before the sum.
    """
    return readings.withColumn("received_kwh", F.expr("try_add(offpeak_kwh, peak_kwh)"))


def add_calendar_buckets(df: DataFrame, date: str = "reading_date") -> DataFrame:
    """Add ``reading_year``, ``reading_month``, ``tariff_semester`` and ``month_start``."""
    return df.withColumns({
        "reading_year": F.year(date),
        "reading_month": F.month(date),
        "tariff_semester": semester(date),
        "month_start": month_start(date),
    })


def add_semester_label(df: DataFrame, date: str = "reading_date") -> DataFrame:
    """Add ``semester_label`` such as ``Semestre_1_2023``."""
    return df.withColumn("semester_label", semester_label(date))


def add_month_label(df: DataFrame, date: str = "reading_date") -> DataFrame:
    """Add ``month_label`` such as ``2023-03``."""
    return df.withColumn("month_label", month_label(date))


def with_kwh(readings: DataFrame) -> DataFrame:
    """Add ``offpeak_kwh``, ``peak_kwh`` and ``received_kwh``."""
    return add_received_kwh(clean_readings(readings))


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Every raw reading as whole kWh with calendar buckets and labels (repeats kept)."""
    rows = (readings.transform(with_kwh).transform(add_calendar_buckets)
            .transform(add_semester_label).transform(add_month_label))
    return rows.select("installation", "reading_date", "reading_year", "reading_month",
                       F.col("tariff_semester").alias("semester"), "semester_label", "month_label",
                       "offpeak_kwh", "peak_kwh", "received_kwh")
