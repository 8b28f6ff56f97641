"""Row filters of the statements.

All filters are column predicates, so Catalyst pushes them toward the scans:
the year bound is a date range that reaches the Parquet reader, and a filter
on the installation of subscribers is inferred for the readings across the
equi-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_installations(df: DataFrame, installations: Iterable[str] | None,
                         column: str = "installation") -> DataFrame:
    """Rows whose installation is in the list (exact text match); no list keeps all."""
    if installations is None:
        return df
    return df.where(F.col(column).isin(list(installations)))


def filter_from_year(df: DataFrame, year: int | None, column: str = "reading_date") -> DataFrame:
    """Rows dated in ``year`` or later, as a date bound that reaches the scan."""
    if year is None:
        return df
    return df.where(F.col(column) >= F.lit(dt.date(year, 1, 1)))


def filter_plant(df: DataFrame, plant: str | DataFrame | None, column: str = "plant_name") -> DataFrame:
    """Rows of the plant with exactly this name, or of any name in a DataFrame of names."""
    if plant is None:
        return df
    if isinstance(plant, DataFrame):
        return df.join(plant.select(F.col("plant_name").alias(column)), column, "left_semi")
    return df.where(F.col(column) == F.lit(plant))


def filter_installation_number(df: DataFrame, number: int | None,
                               column: str = "installation") -> DataFrame:
    """Rows whose all-digit installation equals the number numerically (``007`` is 7).

    Text that is not all digits never matches.
    """
    if number is None:
        return df
    return df.where(F.expr(rf"{column} RLIKE '^[0-9]+\\z' AND "
                           f"try_cast({column} AS DECIMAL(38,0)) = CAST({int(number)} AS DECIMAL(38,0))"))
