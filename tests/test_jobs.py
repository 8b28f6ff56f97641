"""Jobs that write: ingest with quarantine, idempotent upsert, partitioned facts, documents."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterledger import __main__ as command_line
from meterledger.operators import readings as rd
from meterledger.plans import jobs
from meterledger.plans import reports as R
from meterledger.plans import statements as S
from meterledger.sources.tables import read_table
from meterledger.streaming import jobs as streams


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="ml-job-")


def test_ingest_readings_counts_and_partitions(spark, odd_dir):
    out = _fresh()
    raw = os.path.join(odd_dir, "readings.parquet")
    counts = jobs.ingest_readings(spark, raw, f"{out}/valid", f"{out}/bad")
    total = read_table(spark, odd_dir, "readings").count()
    assert counts["read"] == total == counts["valid"] + counts["quarantined"]
    assert counts["quarantined"] > 0
    assert "month_start" in spark.read.parquet(f"{out}/valid").columns
    assert jobs.ingest_readings(spark, raw, f"{out}/valid", f"{out}/bad") == counts
    assert spark.read.parquet(f"{out}/valid").count() == counts["valid"]
    bad = spark.read.parquet(f"{out}/bad")
    assert bad.where(F.col("reason") == "").count() == 0


def test_each_load_keeps_its_rows(spark, small_dir):
    out = _fresh()
    readings = read_table(spark, small_dir, "readings")
    for year in (2023, 2024):
        readings.where(F.year("reading_date") == year).write.parquet(f"{out}/raw{year}")
        jobs.ingest_readings(spark, f"{out}/raw{year}", f"{out}/valid", f"{out}/bad")
    late = readings.where(F.year("reading_date") == 2023).limit(5)  # a late file for months already loaded
    late.write.parquet(f"{out}/late")
    counts = jobs.ingest_readings(spark, f"{out}/late", f"{out}/valid", f"{out}/bad")
    assert counts["read"] == 5
    stored = spark.read.parquet(f"{out}/valid").count() + spark.read.parquet(f"{out}/bad").count()
    assert stored == readings.where(F.year("reading_date").isin(2023, 2024)).count() + 5


def test_files_with_other_columns_are_refused(spark, small_dir):
    out = _fresh()
    readings = read_table(spark, small_dir, "readings").limit(10)
    readings.withColumnRenamed("offpeak_text", "offpeak").write.parquet(f"{out}/renamed")
    with pytest.raises(ValueError, match="offpeak_text"):
        jobs.read_raw(spark, f"{out}/renamed", "readings")
    readings.withColumn("reading_date", F.col("reading_date").cast("string")).write.parquet(f"{out}/retyped")
    with pytest.raises(ValueError, match="reading_date is string"):
        jobs.read_raw(spark, f"{out}/retyped", "readings")
    swapped = ["installation", "reading_date", "peak_text", "offpeak_text", "loaded_at", "source_file"]
    readings.select(*swapped).write.option("header", "true").csv(f"{out}/swapped")
    with pytest.raises(Exception, match="(?i)header"):
        jobs.read_raw(spark, f"{out}/swapped", "readings", "csv").collect()


def test_upserts_keep_the_current_reading(spark, small_dir):
    table = f"{_fresh()}/current"
    readings = read_table(spark, small_dir, "readings")
    cutoff = F.col("loaded_at") < F.lit("2024-01-01").cast("timestamp_ntz")
    want = R.readings_latest_version(spark, small_dir).drop("versions")
    jobs.upsert_readings(spark, table, readings.where(cutoff))
    for _ in range(2):  # the second time changes nothing
        jobs.upsert_readings(spark, table, readings.where(~cutoff))
        got = streams.read_current_readings(spark, table).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_that_stopped_halfway_loses_nothing(spark, small_dir):
    table = f"{_fresh()}/current"
    readings = read_table(spark, small_dir, "readings")
    parts = readings.withColumn("part", F.pmod(F.hash("installation", "source_file"), F.lit(3)))
    write = streams._write_batches(table, rd.reading_versions)
    for k in (0, 1, 2):
        write(parts.where(F.col("part") == k).drop("part"), k)

    def stopped(batch):
        raise RuntimeError("executor lost")

    with pytest.raises(RuntimeError):
        streams._write_batches(table, stopped)(readings, 1)
    write(parts.where(F.col("part") == 1).drop("part"), 1)  # the replay
    got, want = streams.read_current_readings(spark, table), R.readings_latest_version(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    streams.compact(got, f"{table}-new")
    assert streams.read_current_readings(spark, f"{table}-new").exceptAll(want).count() == 0


def test_statement_facts_written_by_month(spark, tiny_dir):
    out = f"{_fresh()}/facts"
    jobs.write_statement_facts(spark, tiny_dir, out)
    back = spark.read.parquet(out)
    facts = S.statement_facts(spark, tiny_dir)
    assert back.count() == facts.count()
    assert back.select(facts.columns).exceptAll(facts).count() == 0


def test_documents_one_per_line(spark, tiny_dir):
    out = f"{_fresh()}/docs"
    jobs.write_subscriber_documents(spark, tiny_dir, out)
    lines = spark.read.text(out).collect()
    assert len(lines) == S.subscriber_documents(spark, tiny_dir).count()
    assert all(isinstance(json.loads(line.value), list) for line in lines)
    single = f"{_fresh()}/doc"
    jobs.write_plant_document(spark, tiny_dir, single)
    assert len(spark.read.text(single).collect()) == 1


def test_reports_over_a_written_facts_table(spark, tiny_dir):
    out = f"{_fresh()}/facts"
    jobs.write_statement_facts(spark, tiny_dir, out)
    for report in (R.plant_monthly_delivery, R.partner_monthly_summary, R.statement_rollup,
                   R.utility_semester_discount):
        from_table = report(spark, tiny_dir, facts=out)
        rebuilt = report(spark, tiny_dir)
        assert from_table.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(from_table).count() == 0
    sampled = R.statement_sample(spark, tiny_dir, facts=out)
    assert sampled.exceptAll(R.statement_sample(spark, tiny_dir)).count() == 0


def test_generation_loads_keep_the_current_row(spark, small_dir):
    out = _fresh()
    raw = os.path.join(small_dir, "generation.parquet")
    for _ in range(2):  # the second load replaces the first
        counts = jobs.ingest_generation(spark, raw, f"{out}/current", f"{out}/bad")
        assert counts["read"] == read_table(spark, small_dir, "generation").count()
        assert counts["quarantined"] == R.generation_quarantine(spark, small_dir).count()
        got, want = streams.read_current_generation(spark, f"{out}/current"), R.generation_ingest(spark, small_dir)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_written_tables_hold_the_rows_of_their_queries(spark, tiny_dir):
    out = _fresh()
    for write, query in ((jobs.write_current_terms_statement, S.current_terms_statement),
                         (jobs.write_historical_terms_statement, S.historical_terms_statement),
                         (jobs.write_subscribers_validation, R.subscribers_validation)):
        path = f"{out}/{query.__name__}"
        write(spark, tiny_dir, path)
        got, want = spark.read.parquet(path), query(spark, tiny_dir)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    jobs.write_plant_documents(spark, tiny_dir, f"{out}/documents")
    assert spark.read.text(f"{out}/documents").count() == S.plant_documents(spark, tiny_dir).count()


def test_command_line(spark, tiny_dir, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    out = _fresh()
    command_line.main(["run", "--source", tiny_dir, "--query", "plant_monthly_delivery", "--output", f"{out}/report"])
    assert spark.read.parquet(f"{out}/report").count() == R.plant_monthly_delivery(spark, tiny_dir).count()
    read_table(spark, tiny_dir, "readings").write.parquet(f"{out}/landing")
    command_line.main(["late-arrival-stream", "--landing", f"{out}/landing", "--output", f"{out}/late",
                       "--checkpoint", f"{out}/progress"])
    assert spark.read.parquet(f"{out}/late").count() == R.late_readings(spark, tiny_dir).count()
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["job"] == "late-arrival-stream"
    with pytest.raises(SystemExit):
        command_line.main(["no-such-job"])


def test_statement_stream_writes_one_file_a_month(spark, tiny_dir):
    out = _fresh()
    # Joined by shuffle in small partitions, as large tables are, several tasks hold rows of each month.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    read_table(spark, tiny_dir, "readings").repartition(4).write.parquet(f"{out}/landing")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        streams.statement_stream(spark, tiny_dir, f"{out}/landing", f"{out}/facts", f"{out}/checkpoint").awaitTermination()
    finally:
        for name in settings:
            spark.conf.unset(name)
    rows = spark.read.parquet(f"{out}/facts").select(*streams.STREAM_FACT_COLUMNS)
    want = S.statement_facts(spark, tiny_dir).select(*streams.STREAM_FACT_COLUMNS)
    assert rows.count() == want.count() and rows.exceptAll(want).count() == 0
    months = [os.path.basename(os.path.dirname(f)) for f in rows.inputFiles()]
    assert len(months) == len(set(months)) > 12
