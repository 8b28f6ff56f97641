"""End-to-end statement jobs.

Each function takes ``(spark, source)``, where ``source`` is a folder of
ledger tables, plus optional run parameters, and returns a DataFrame.  The
command line (``python -m meterledger``) runs them and writes the results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions import month_label, month_start
from meterledger.operators import cleaning, history, terms
from meterledger.operators.billing import FAULT_COLUMNS, statement_faults
from meterledger.operators.documents import nest_sections, rows_to_json_array
from meterledger.operators.statement import (
    CURRENT_TERMS_COLUMNS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    HISTORICAL_TERMS_COLUMNS,
    ORIGINAL_COLUMN_NAMES,
    ORIGINAL_GENERATION_NAMES,
    ORIGINAL_SECTION_NAMES,
    project_statement,
    statement_rows,
)
from meterledger.sources.sinks import scratch_path, write_month_partitioned
from meterledger.sources.tables import LedgerTables

GENERATION_COLUMNS = ("generator", "month_label", "reading_year", "generated_kwh_text")

# Plant whose name and generator the single-plant document uses by default.
DEFAULT_PLANT_ID = 1


def _tables(spark: SparkSession, source: str | LedgerTables) -> LedgerTables:
    return source if isinstance(source, LedgerTables) else LedgerTables.load(spark, source)


def installation_keys(spark: SparkSession, source: str) -> DataFrame:
    """Installation number of every subscriber, derived from its composite key."""
    return cleaning.installation_keys(_tables(spark, source).subscribers)


def parsed_readings(spark: SparkSession, source: str) -> DataFrame:
    """Every raw reading as whole kWh with calendar buckets and labels."""
    return cleaning.parsed_readings(_tables(spark, source).readings)


def ranked_month_versions(spark: SparkSession, source: str) -> DataFrame:
    """Plan audit versions numbered within each calendar month, newest first."""
    return history.ranked_month_versions(_tables(spark, source).plan_history)


def latest_month_versions(spark: SparkSession, source: str) -> DataFrame:
    """The last recorded version of each plan in each calendar month."""
    return history.latest_month_versions(_tables(spark, source).plan_history)


def plan_validity_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Validity interval of each plan version from the audit trail."""
    return history.plan_validity_intervals(_tables(spark, source).plan_history)


def plan_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Each change to a plan's terms with values before and after."""
    return history.plan_change_log(_tables(spark, source).plan_history)


def month_terms(spark: SparkSession, source: str) -> DataFrame:
    """Plan terms applied to each subscriber reading under the month-only rule."""
    return terms.month_terms(_tables(spark, source))


def asof_plan_terms(spark: SparkSession, source: str) -> DataFrame:
    """Plan terms in force at each reading month, carrying versions forward."""
    return terms.asof_plan_terms(_tables(spark, source))


def unit_prices(spark: SparkSession, source: str) -> DataFrame:
    """Price per contracted kWh of every plan."""
    return terms.unit_prices(_tables(spark, source).plans)


def applied_discounts(spark: SparkSession, source: str) -> DataFrame:
    """Discount each plan achieves against each tariff it is billed under."""
    return terms.applied_discounts(_tables(spark, source))


def monthly_delivery_gap(spark: SparkSession, source: str) -> DataFrame:
    """Energy received against contracted, per reading and subscriber, at current terms."""
    return terms.monthly_delivery_gap(_tables(spark, source))


def current_terms_statement(spark: SparkSession, source: str, plant: str | None = None,
                            installations: Iterable[str] | None = None, from_year: int = 2023,
                            number: int | None = None, original_names: bool = False,
                            strict: bool = False) -> DataFrame:
    """Monthly statement at the plan's current terms, with allowance overrides in the gap.

    ``original_names`` gives the columns the names of the original report;
    ``strict`` stops the job at an invalid kWh text or a zero allowance.
    """
    rows = statement_rows(_tables(spark, source), terms="current", from_year=from_year, plant=plant,
                          installations=installations, number=number, overrides=True, strict=strict)
    return project_statement(rows, CURRENT_TERMS_COLUMNS, ORIGINAL_COLUMN_NAMES if original_names else None)


def historical_terms_statement(spark: SparkSession, source: str, plant: str | DataFrame | None = None,
                               installations: Iterable[str] | None = None,
                               from_year: int = 2023, original_names: bool = False,
                               strict: bool = False) -> DataFrame:
    """Monthly statement at the terms recorded in the reading's own month.

    ``original_names`` gives the columns the names of the original report;
    ``strict`` stops the job at an invalid kWh text or a zero allowance.
    """
    rows = statement_rows(_tables(spark, source), terms="month", from_year=from_year, plant=plant,
                          installations=installations, strict=strict)
    return project_statement(rows, HISTORICAL_TERMS_COLUMNS,
                             ORIGINAL_COLUMN_NAMES if original_names else None)


def statement_facts(spark: SparkSession, source: str | LedgerTables, from_year: int = 2022,
                    readings: DataFrame | None = None) -> DataFrame:
    """Historical-terms statement over all plants, keeping the ids analysts group by."""
    rows = statement_rows(_tables(spark, source), terms="month", from_year=from_year,
                          readings=readings)
    return rows.select(*FACT_COLUMNS)


def read_statement_facts(spark: SparkSession, facts: str, first_month: dt.date | None = None,
                         last_month: dt.date | None = None) -> DataFrame:
    """Statement facts of a range of months, both included, from the table written by month.

    The bounds select folders, so no other month is read; an absent bound
    sets no limit.  The declared schema keeps every type and lets an empty
    table be read.
    """
    rows = spark.read.schema(FACT_SCHEMA).parquet(facts).select(*FACT_COLUMNS)
    if first_month is not None:
        rows = rows.where(F.col("month_start") >= F.lit(first_month))
    if last_month is not None:
        rows = rows.where(F.col("month_start") <= F.lit(last_month))
    return rows


def statement_facts_by_month(spark: SparkSession, source: str, first_month: dt.date | None = None,
                             last_month: dt.date | None = None, facts: str | None = None) -> DataFrame:
    """Statement facts of a range of months, read back from the table split by month.

    ``facts`` is that table; without it, it is first written to a fresh folder
    below the checkpoint folder.
    """
    if facts is None:
        facts = write_month_partitioned(statement_facts(spark, source), scratch_path(spark, "statement-facts"))
    return read_statement_facts(spark, facts, first_month, last_month)


def checked_statement(spark: SparkSession, source: str | LedgerTables, plant: str | None = None,
                      installations: Iterable[str] | None = None, from_year: int = 2023) -> DataFrame:
    """Wide rows of the historical-terms statement with ``faults``, the columns that keep each from being billed."""
    rows = statement_rows(_tables(spark, source), terms="month", from_year=from_year, plant=plant,
                          installations=installations)
    return rows.withColumn("faults", statement_faults())


def strict_statement_run(spark: SparkSession, source: str | LedgerTables, plant: str | None = None,
                         installations: Iterable[str] | None = None, from_year: int = 2023) -> DataFrame:
    """Rows that keep a strict statement run from delivering, each with the columns to correct.

    The run itself is ``jobs.run_strict_statement``.
    """
    return checked_statement(spark, source, plant, installations, from_year).where("size(faults) > 0").select(*FAULT_COLUMNS)


def _plant_generators(tables: LedgerTables, plant_id: int) -> DataFrame:
    return tables.plants.where(F.col("plant_id") == plant_id).select("generator")


def _generation_rows(generation: DataFrame, *more: Column) -> DataFrame:
    return generation.select(*more, "generator", month_label("reading_date").alias("month_label"),
                             F.year("reading_date").alias("reading_year"),
                             F.col("offpeak_text").alias("generated_kwh_text"))


def generation_series(spark: SparkSession, source: str, generator: str | None = None,
                      plant_id: int = DEFAULT_PLANT_ID) -> DataFrame:
    """Monthly output series of one generating installation, as reported.

    ``generator`` is compared exactly; when absent, the generator of
    ``plant_id`` is used (found by a join, not a driver-side lookup).
    """
    tables = _tables(spark, source)
    gen = tables.generation
    if generator is not None:
        gen = gen.where(F.col("generator") == F.lit(generator))
    else:
        gen = gen.join(_plant_generators(tables, plant_id), "generator", "left_semi")
    return _generation_rows(gen)


def plant_document(spark: SparkSession, source: str, plant: str | None = None,
                   generator: str | None = None, from_year: int = 2023,
                   installations: Iterable[str] | None = None,
                   plant_id: int = DEFAULT_PLANT_ID, original_names: bool = False) -> DataFrame:
    """One JSON document with a plant's statement rows and a generator's series.

    Without ``plant`` and ``generator``, the name and generator of
    ``plant_id`` are used.  ``original_names`` writes the keys and section
    names of the original document.
    """
    tables = _tables(spark, source)
    plant_filter = plant if plant is not None else (
        tables.plants.where(F.col("plant_id") == plant_id).select("plant_name"))
    statements = historical_terms_statement(spark, tables, plant=plant_filter,
                                            installations=installations, from_year=from_year)
    series = generation_series(spark, tables, generator=generator, plant_id=plant_id)
    if original_names:
        statements = project_statement(statements, HISTORICAL_TERMS_COLUMNS, ORIGINAL_COLUMN_NAMES)
        series = project_statement(series, GENERATION_COLUMNS, ORIGINAL_GENERATION_NAMES)
        return nest_sections({
            ORIGINAL_SECTION_NAMES["statements"]: (statements, statements.columns),
            ORIGINAL_SECTION_NAMES["generation"]: (series, series.columns)})
    return nest_sections({"statements": (statements, HISTORICAL_TERMS_COLUMNS),
                          "generation": (series, GENERATION_COLUMNS)})


def plant_documents(spark: SparkSession, source: str, from_year: int = 2023) -> DataFrame:
    """One JSON document per plant with its statement rows and its own generator's series."""
    tables = _tables(spark, source)
    rows = statement_rows(tables, terms="month", from_year=from_year)
    plants = tables.plants.select("plant_id", "plant_name", "generator")
    series = _generation_rows(tables.generation).join(
        plants.where(F.col("generator").isNotNull()), "generator")
    # The name comes with the rows: joining it to finished documents would copy them.
    return nest_sections({"statements": (rows, HISTORICAL_TERMS_COLUMNS),
                          "generation": (series, GENERATION_COLUMNS)}, by=["plant_id", "plant_name"])


def plant_month_documents(spark: SparkSession, source: str, from_year: int = 2023) -> DataFrame:
    """One JSON document per plant and month with the month's statement rows and generator output.

    The documents of a plant together hold what its one large document holds,
    and none grows with the length of the history.
    """
    tables = _tables(spark, source)
    rows = statement_rows(tables, terms="month", from_year=from_year)
    owners = tables.plants.where(F.col("generator").isNotNull()).select("plant_id", "generator")
    series = (_generation_rows(tables.generation, month_start("reading_date").alias("month_start"))
              .join(owners, "generator"))
    docs = nest_sections({"statements": (rows, HISTORICAL_TERMS_COLUMNS),
                          "generation": (series, GENERATION_COLUMNS)}, by=["plant_id", "month_start"])
    return docs.join(tables.plants.select("plant_id", "plant_name"), "plant_id").select(
        "plant_id", "month_start", "plant_name", "document")


def subscriber_documents(spark: SparkSession, source: str, from_year: int = 2023) -> DataFrame:
    """One JSON array of statement rows per subscriber, for billing portals."""
    rows = statement_rows(_tables(spark, source), terms="month", from_year=from_year)
    return rows_to_json_array(rows, HISTORICAL_TERMS_COLUMNS, by=["subscriber_id"])
