"""Batch jobs that read the ledger tables and write their results.

Each job takes explicit input and output locations.  Writes go through
Spark's commit protocol.  Tables that grow load by load keep every load in a
folder of its own, and no load touches the folder of another.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import readings as rd
from meterledger.operators.billing import FAULT_COLUMNS
from meterledger.operators.quality import subscribers_validation
from meterledger.operators.statement import HISTORICAL_TERMS_COLUMNS
from meterledger.operators.filters import filter_from_year
from meterledger.plans import models, reports, statements
from meterledger.sources import LedgerTables, read_files, scratch_path, write_documents, write_month_partitioned, write_rows
from meterledger.sources.sinks import folder_exists
from meterledger.streaming import jobs as streams


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Raw files of one table (Parquet, CSV with a header, or any Spark format) with its declared columns."""
    return read_files(spark, path, table, fmt)


def write_current_terms_statement(spark: SparkSession, source: str, output: str, **params) -> str:
    """Current-terms statement rows to a Parquet folder."""
    return write_rows(statements.current_terms_statement(spark, source, **params), output)


def write_historical_terms_statement(spark: SparkSession, source: str, output: str, **params) -> str:
    """Historical-terms statement rows to a Parquet folder."""
    return write_rows(statements.historical_terms_statement(spark, source, **params), output)


def write_statement_facts(spark: SparkSession, source: str, output: str, from_year: int = 2022) -> str:
    """Statement facts as a table partitioned by month."""
    return write_month_partitioned(statements.statement_facts(spark, source, from_year), output)


def write_plant_document(spark: SparkSession, source: str, output: str, **params) -> str:
    """The plant document as one line of text."""
    return write_documents(statements.plant_document(spark, source, **params).coalesce(1), output)


def write_plant_documents(spark: SparkSession, source: str, output: str, from_year: int = 2023) -> str:
    """One plant document per line."""
    return write_documents(statements.plant_documents(spark, source, from_year), output)


def write_plant_month_documents(spark: SparkSession, source: str, output: str, from_year: int = 2023) -> str:
    """One document of a plant and month per line."""
    return write_documents(statements.plant_month_documents(spark, source, from_year), output)


def run_strict_statement(spark: SparkSession, source: str, output: str, faults: str, **params) -> dict[str, object]:
    """Deliver the historical-terms statement only if every row of it can be billed.

    The rows are stored once and both the check and the delivery read them, so
    what is delivered is what was checked, even while new readings arrive.
    ``faults`` receives the rows to correct.  With any of them the run has
    failed, and ``output`` is left untouched.  ``output`` must be new: an
    existing folder may hold the statement of another run.
    """
    if folder_exists(spark, output):
        raise ValueError(f"{output} already holds rows; give each strict run a folder of its own")
    staged = scratch_path(spark, "strict-statement")
    checked = statements.checked_statement(spark, source, **params)
    columns = dict.fromkeys((*HISTORICAL_TERMS_COLUMNS, *FAULT_COLUMNS))
    write_rows(checked.select(*columns), staged)
    rows = spark.read.parquet(staged)
    faulty = write_rows(rows.where("size(faults) > 0").select(*FAULT_COLUMNS), faults)
    count = spark.read.parquet(faulty).count()
    if count == 0:
        write_rows(rows.select(*HISTORICAL_TERMS_COLUMNS), output)
    return {"status": "failed" if count else "delivered", "faulty_rows": count}


def reconcile_readings(spark: SparkSession, source: str, output: str, from_year: int = 2022) -> dict[str, int]:
    """Write where the readings of each month ended, and check that every reading is accounted for."""
    write_rows(reports.readings_reconciliation(spark, source, from_year), output)
    written = spark.read.parquet(output).selectExpr("coalesce(sum(reading_rows), 0) AS n").first().n
    reported = filter_from_year(LedgerTables.load(spark, source).readings, from_year).count()
    if written != reported:
        raise ValueError(f"{output} accounts for {written} of {reported} readings; were some loaded during the run?")
    return {"readings": reported}


def write_credit_allocation_lists(spark: SparkSession, source: str, output: str, as_of: dt.date) -> str:
    """One list per plant to file with its utility: CSV files with a header, in a folder for each plant."""
    rows = reports.credit_allocation_list(spark, source, as_of)
    rows.hint("rebalance", "plant_id").write.mode("overwrite").partitionBy("plant_id").option("header", True).csv(output)
    return output


def compact_readings(spark: SparkSession, table: str, output: str) -> str:
    """Write the current readings of a table kept by upserts or a stream as one batch of a new table.

    Point the next upsert or stream at ``output``; ``table`` stays as it is.
    """
    streams.compact(streams.read_current_readings(spark, table), output)
    return output


def write_subscriber_documents(spark: SparkSession, source: str, output: str, from_year: int = 2023) -> str:
    """One subscriber document per line."""
    return write_documents(statements.subscriber_documents(spark, source, from_year), output)


def _load_folder(table: str, raw: str, load: str | None) -> str:
    """Folder of one load; by default each raw path is a load of its own."""
    return f"{table.rstrip('/')}/load={load or hashlib.sha256(raw.encode()).hexdigest()[:16]}"


def ingest_readings(spark: SparkSession, raw: str, output: str, quarantine: str,
                    fmt: str = "parquet", load: str | None = None) -> dict[str, int]:
    """Add raw utility files to the readings table and quarantine their invalid rows.

    Every load keeps its rows in a folder of its own in both tables, with the
    valid ones partitioned by month.  Loading the same path (or ``load`` id)
    again replaces that load alone, so a rerun changes nothing and a late file
    for an old month adds its rows.  Returns the counts of rows read from the
    files and of rows written as valid and as quarantined.
    """
    rows = read_raw(spark, raw, "readings", fmt)
    valid, bad = rd.validate_readings(rows)
    kept, held = (_load_folder(table, raw, load) for table in (output, quarantine))
    write_month_partitioned(valid, kept)
    write_rows(bad, held)
    return {"read": rows.count(), "valid": spark.read.parquet(kept).count(), "quarantined": spark.read.parquet(held).count()}


def ingest_generation(spark: SparkSession, raw: str, output: str, quarantine: str,
                      fmt: str = "parquet", load: str | None = None) -> dict[str, int]:
    """Add a generation report to the table that ``read_current_generation`` reads, and quarantine its invalid rows.

    Loads are kept apart as in ``ingest_readings``.
    """
    rows = read_raw(spark, raw, "generation", fmt)
    kept, held = (_load_folder(table, raw, load) for table in (output, quarantine))
    write_rows(rd.generation_versions(rows), kept)
    write_rows(rd.generation_quarantine(rows), held)
    return {"read": rows.count(), "current": spark.read.parquet(kept).count(), "quarantined": spark.read.parquet(held).count()}


def upsert_readings(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge a batch of raw readings into the current-reading table.

    The batch becomes a new folder; nothing stored is changed, so a job that
    stops halfway loses no row.  ``read_current_readings`` picks the greatest
    row per installation and month, which a repeated batch does not alter.
    """
    write_rows(rd.reading_versions(batch), f"{table.rstrip('/')}/batch={uuid.uuid4().hex}")


def write_subscribers_validation(spark: SparkSession, source: str, output: str) -> str:
    """Every subscriber record with its problem codes, as a table."""
    t = LedgerTables.load(spark, source)
    return write_rows(subscribers_validation(t.subscribers, t.plans, t.partners), output)


def train_and_score_churn(spark: SparkSession, source: str, model_path: str, output: str) -> str:
    """Train the churn model, store it, and write held-out risk scores."""
    return write_rows(models.churn_risk_model(spark, source, model_path), output)
