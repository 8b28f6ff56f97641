"""Declared schemas and readers for the ledger tables.

Every table is read with an explicit schema, so a file whose columns drift
fails at load time instead of producing silently wrong joins later.  The
readers are lazy: nothing is scanned until an action runs, and Catalyst
prunes unused columns and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column layout of each table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "subscribers": (
        "subscriber_id BIGINT, composite_key STRING, tax_id STRING, subscriber_name STRING, "
        "plan_id BIGINT, partner_id BIGINT, status STRING, signed_on DATE, cancelled_on DATE"
    ),
    "readings": (
        "installation STRING, reading_date DATE, offpeak_text STRING, peak_text STRING, "
        "loaded_at TIMESTAMP_NTZ, source_file STRING"
    ),
    "plans": (
        "plan_id BIGINT, contracted_kwh INT, monthly_fee DECIMAL(15,2), "
        "nominal_discount_pct DECIMAL(5,2)"
    ),
    "plan_history": (
        "plan_id BIGINT, contracted_kwh INT, monthly_fee DECIMAL(15,2), "
        "nominal_discount_pct DECIMAL(5,2), changed_at TIMESTAMP_NTZ"
    ),
    "plant_links": "subscriber_id BIGINT, plant_id BIGINT",
    "plants": (
        "plant_id BIGINT, plant_name STRING, utility_id BIGINT, generator STRING, "
        "capacity_kwp INT, commissioned_on DATE"
    ),
    "generation": (
        "generator STRING, reading_date DATE, offpeak_text STRING, peak_text STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "partners": "partner_id BIGINT, partner_name STRING",
    "tariffs": (
        "utility_id BIGINT, tariff_year INT, tariff_semester INT, tariff DECIMAL(10,4)"
    ),
    "allowance_overrides": "subscriber_id BIGINT, override_kwh INT",
    "plant_units": "plant_id BIGINT, generator STRING, installed_on DATE, removed_on DATE",
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(source: str, name: str) -> str:
    """Location of one table under a source folder (``<source>/<name>.parquet``)."""
    return os.path.join(source, f"{name}.parquet")


def check_columns(found: StructType, name: str) -> None:
    """Raise an error that names every declared column of table ``name`` that is missing or has another type."""
    have = {f.name: f.dataType.simpleString() for f in found}
    want = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])}
    wrong = [f"{c} is {have[c]}, not {t}" if c in have else f"{c} ({t}) is missing"
             for c, t in want.items() if have.get(c) != t]
    if wrong:
        raise ValueError(f"table {name}: {'; '.join(wrong)}; found columns {', '.join(have)}")


def read_files(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Files of table ``name``, with its declared columns and no others.

    A missing, renamed or retyped column is an error.  CSV files need a header
    with the declared columns in the declared order.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLE_NAMES)}")
    if fmt == "csv":
        return (spark.read.schema(SCHEMAS[name]).option("header", "true").option("enforceSchema", "false").csv(path))
    found = spark.read.format(fmt).load(path)
    check_columns(found.schema, name)
    return found.select(*StructType.fromDDL(SCHEMAS[name]).names)


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one ledger table of a source folder."""
    return read_files(spark, table_path(source, name) if fmt == "parquet" else os.path.join(source, name), name, fmt)


@dataclass
class LedgerTables:
    """Lazy handle on the ledger tables of one source folder.

    ``LedgerTables.load(spark, path)`` reads each table on first access.
    Tests and streaming jobs build one from in-memory DataFrames with
    ``LedgerTables.of(...)`` to swap a table (for example a streamed
    ``readings``) without touching the rest.
    """

    spark: SparkSession
    source: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, source: str, fmt: str = "parquet") -> "LedgerTables":
        return cls(spark=spark, source=source, fmt=fmt)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "LedgerTables":
        return cls(spark=spark, source=None, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.source is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = read_table(self.spark, self.source, name, self.fmt)
        return self.frames[name]

    subscribers = property(lambda self: self.table("subscribers"))
    readings = property(lambda self: self.table("readings"))
    plans = property(lambda self: self.table("plans"))
    plan_history = property(lambda self: self.table("plan_history"))
    plant_links = property(lambda self: self.table("plant_links"))
    plants = property(lambda self: self.table("plants"))
    generation = property(lambda self: self.table("generation"))
    partners = property(lambda self: self.table("partners"))
    tariffs = property(lambda self: self.table("tariffs"))
    allowance_overrides = property(lambda self: self.table("allowance_overrides"))
    plant_units = property(lambda self: self.table("plant_units"))
