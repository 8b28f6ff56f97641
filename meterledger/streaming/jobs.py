"""Structured Streaming jobs over the utility's landed report files.

The utility drops report files into a landing folder; the file source picks
them up oldest first.  Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left
off:

* Row outputs (statement rows, alerts, late readings, de-duplicated rows)
  go to the Parquet file sink, whose commit log makes each row land once
  even when a micro-batch is replayed after a failure.
* Current-value tables (current reading, current generation, plant-month
  credits) reduce each micro-batch to one row per key and write it to a folder
  named for the batch id.  Readers reduce the batches again.  A replay writes
  its own folder anew and touches no other, so no crash can lose or double a row.
* Validation writes each micro-batch's valid and quarantined rows under a
  folder named for the batch id; a replay overwrites that folder.

Without a watermark, de-duplication state keeps every row:
late rows and reloads may arrive months later and must still count.  On a
cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so that state lives off-heap and spills to local disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterledger.functions import sum_kwh
from meterledger.operators import readings as rd
from meterledger.operators.statement import statement_rows, subscriber_dimension
from meterledger.sources.sinks import checkpoint_root, folder_exists
from meterledger.sources.tables import SCHEMAS, LedgerTables, read_files

STREAM_FACT_COLUMNS = (
    "subscriber_id", "plant_id", "month_start", "reading_date", "installation", "contracted_kwh",
    "monthly_fee", "unit_price", "applied_discount_pct", "received_kwh", "gap_kwh", "plan_id", "tariff",
)
ALERT_COLUMNS = ("subscriber_id", "plant_id", "reading_date", "received_kwh", "contracted_kwh",
                 "gap_kwh", "loaded_at")


def landed(spark: SparkSession, landing: str, table: str = "readings", max_files: int | None = None) -> DataFrame:
    """Stream of the report files landed in a folder, with the table's declared columns.

    Files that are there when the stream starts are checked against them.
    ``max_files`` limits a micro-batch; by default it takes all files that have landed.
    """
    if folder_exists(spark, landing):
        read_files(spark, landing, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- row outputs -------------------------------------------------------------

def stream_facts(tables: LedgerTables, stream: DataFrame, from_year: int = 2022) -> DataFrame:
    """Statement rows of each arriving reading (static subscriber, plan and tariff tables).

    The subscriber dimension (subscribers, plans, links, plants, partners and
    month versions) is built once when the stream starts and checkpointed to
    the shared checkpoint folder, so micro-batches join it instead of
    rebuilding it from the static tables every time.
    """
    checkpoint_root(stream.sparkSession)
    dim = subscriber_dimension(tables).checkpoint(eager=True)
    return statement_rows(tables, terms="month", from_year=from_year, readings=stream, dimension=dim)


def statement_stream(spark: SparkSession, source: str, landing: str, output: str, checkpoint: str,
                     available_now: bool = True, partition_by_month: bool = True,
                     max_files: int | None = None) -> StreamingQuery:
    """Append the statement rows of arriving readings to a Parquet table.

    Partitioned by month, the rows of a micro-batch are clustered by month
    before they are written.  Otherwise every task would write a file for
    every month, and the files would multiply as the readings grow.
    """
    facts = stream_facts(LedgerTables.load(spark, source), landed(spark, landing, max_files=max_files))
    rows = facts.select(*STREAM_FACT_COLUMNS)
    if partition_by_month:
        rows = rows.hint("rebalance", "month_start")
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by_month:
        writer = writer.partitionBy("month_start")
    return _start(writer.option("path", output), checkpoint, available_now)


def shortfall_alerts_stream(spark: SparkSession, source: str, landing: str, output: str,
                            checkpoint: str, available_now: bool = True,
                            threshold: float = 0.2,
                            max_files: int | None = None) -> StreamingQuery:
    """Alert on statement rows whose gap is below ``-threshold`` times the allowance."""
    facts = stream_facts(LedgerTables.load(spark, source), landed(spark, landing, max_files=max_files))
    c = F.col("contracted_kwh")
    alerts = facts.where(c.isNotNull() & (c > 0)
                         & (F.col("gap_kwh") < -F.lit(Decimal(str(threshold))) * c))
    writer = alerts.select(*ALERT_COLUMNS).writeStream.format("parquet").outputMode("append")
    return _start(writer.option("path", output), checkpoint, available_now)


def late_arrival_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        days: int = 60, available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Flag readings loaded more than ``days`` after their month, as they arrive."""
    late = rd.late_readings(landed(spark, landing, max_files=max_files), days)
    writer = late.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now)


def readings_stream_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          available_now: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Drop readings equal in every column to one already passed, however late."""
    stream = landed(spark, landing, max_files=max_files)
    unique = stream.dropDuplicates(stream.columns)
    writer = unique.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now)


def readings_stream_validation(spark: SparkSession, landing: str, output: str, checkpoint: str,
                               available_now: bool = True,
                               max_files: int | None = None) -> StreamingQuery:
    """Split arriving readings into valid rows and quarantined rows with a reason.

    Each micro-batch writes ``valid/batch=<id>`` and ``quarantine/batch=<id>``;
    a replayed batch overwrites its own folders, so rows land once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = rd.validate_readings(batch)
        valid.write.mode("overwrite").parquet(os.path.join(output, "valid", f"batch={batch_id}"))
        quarantine.write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"batch={batch_id}"))

    writer = landed(spark, landing, max_files=max_files).writeStream.foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)


# --- current-value tables ------------------------------------------------------

def _write_batches(table: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch, reduced, to a folder named for its id; a replay writes the same folder again."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))
    return write_batch


def readings_current_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the current reading per installation and month as reloads stream in; see ``read_current_readings``."""
    writer = landed(spark, landing, max_files=max_files).writeStream.foreachBatch(_write_batches(table, rd.reading_versions))
    return _start(writer, checkpoint, available_now)


def read_current_readings(spark: SparkSession, table: str) -> DataFrame:
    """The current reading per installation and month of a table kept by a stream or by upserts."""
    return rd.reading_versions(spark.read.parquet(table).drop("batch"))


def generation_current_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep each generator's current monthly output as reports stream in; see ``read_current_generation``."""
    stream = landed(spark, landing, "generation", max_files)
    return _start(stream.writeStream.foreachBatch(_write_batches(table, rd.generation_versions)), checkpoint, available_now)


def read_current_generation(spark: SparkSession, table: str) -> DataFrame:
    """The current output per generator and month of a table kept by a stream or by loads."""
    return rd.generation_current(spark.read.parquet(table))


def _month_credits(facts: DataFrame) -> DataFrame:
    count = F.sum("statement_rows") if "statement_rows" in facts.columns else F.count(F.lit(1))
    return facts.groupBy("plant_id", "month_start").agg(count.alias("statement_rows"), sum_kwh("received_kwh").alias("received_kwh"))


def batch_credits(tables: LedgerTables, dimension: DataFrame, batch: DataFrame) -> DataFrame:
    """Credited energy per plant and month of a micro-batch of readings."""
    return _month_credits(statement_rows(tables, terms="month", from_year=2022, readings=batch, dimension=dimension))


def plant_month_credits_stream(spark: SparkSession, source: str, landing: str, table: str,
                               checkpoint: str, available_now: bool = True,
                               max_files: int | None = None) -> StreamingQuery:
    """Running per-plant monthly credited energy; see ``read_plant_month_credits``.

    Each micro-batch is joined and added up as a batch query, where adaptive
    execution splits the readings of an installation with many meters.
    """
    tables = LedgerTables.load(spark, source)
    checkpoint_root(spark)
    dimension = subscriber_dimension(tables).checkpoint(eager=True)
    writer = landed(spark, landing, max_files=max_files).writeStream.foreachBatch(
        _write_batches(table, partial(batch_credits, tables, dimension)))
    return _start(writer, checkpoint, available_now)


def read_plant_month_credits(spark: SparkSession, table: str) -> DataFrame:
    """Credited energy per plant and month, added up over the batches of the stream."""
    return _month_credits(spark.read.parquet(table))


def compact(current: DataFrame, table: str) -> None:
    """Write what one of the readers above returns, still unparsed, as the first batch of a new table.

    Stop the stream, compact into a new folder, and start the stream again with
    that folder as its table.  The old folder stays as it is.
    """
    current.write.parquet(os.path.join(table, "batch=-1"))


def read_validation(spark: SparkSession, output: str, part: str = "valid") -> DataFrame:
    """All rows written by ``readings_stream_validation`` for one output part."""
    return spark.read.parquet(os.path.join(output, part)).drop("batch")
