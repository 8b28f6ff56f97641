"""Command line: ``python -m meterledger <job> --source DIR [options]``.

Examples::

    python -m meterledger historical-statement --source data/ --output out/stmt \\
        --plant "UFV JOBRADI 1" --installations 100000001,100000002 --from-year 2023
    python -m meterledger statement-facts --source data/ --output out/facts
    python -m meterledger ingest-readings --raw landing/ --output out/readings --quarantine out/bad
    python -m meterledger statement-stream --source data/ --landing landing/ \\
        --output out/stream --checkpoint ckpt/stream
    python -m meterledger run --source data/ --query plant_monthly_delivery --output out/pmd
    python -m meterledger run --source data/ --facts out/facts --query partner_monthly_summary \
        --output out/partners
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from meterledger.plans import jobs, models, reports, statements
from meterledger.session import build_session
from meterledger.sources import write_rows
from meterledger.streaming import jobs as streams


# Streams that join the landed reports to the ledger tables, and those that read the reports alone.
LEDGER_STREAMS = {
    "statement-stream": streams.statement_stream,
    "shortfall-alerts-stream": streams.shortfall_alerts_stream,
    "plant-month-credits-stream": streams.plant_month_credits_stream,
}
REPORT_STREAMS = {
    "readings-current-stream": streams.readings_current_stream,
    "readings-validation-stream": streams.readings_stream_validation,
    "readings-dedup-stream": streams.readings_stream_dedup,
    "late-arrival-stream": streams.late_arrival_stream,
    "generation-current-stream": streams.generation_current_stream,
}


def _installations(text: str | None):
    return [s for s in text.split(",")] if text else None


def _statement_params(a, number: bool = True) -> dict:
    params = {"plant": a.plant, "installations": _installations(a.installations)}
    if a.from_year is not None:
        params["from_year"] = a.from_year
    if number:
        params["number"] = a.number
    if a.original_names:
        params["original_names"] = True
    if a.strict:
        params["strict"] = True
    return params


def _find(query: str):
    for module in (statements, reports, models):
        if hasattr(module, query):
            return getattr(module, query)
    raise SystemExit(f"unknown query {query!r}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="meterledger")
    p.add_argument("job")
    p.add_argument("--source")
    p.add_argument("--output")
    p.add_argument("--quarantine")
    p.add_argument("--faults", help="folder for the rows that stop a strict statement")
    p.add_argument("--raw")
    p.add_argument("--format", default="parquet")
    p.add_argument("--plant")
    p.add_argument("--generator")
    p.add_argument("--installations")
    p.add_argument("--from-year", type=int)
    p.add_argument("--number", type=int)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="day that allocation lists hold for")
    p.add_argument("--table")
    p.add_argument("--landing")
    p.add_argument("--checkpoint")
    p.add_argument("--model")
    p.add_argument("--query")
    p.add_argument("--facts", help="statement-facts table written by the statement-facts job")
    p.add_argument("--original-names", action="store_true",
                   help="name statement columns and document keys as the original report does")
    p.add_argument("--strict", action="store_true",
                   help="stop a statement at an invalid kWh text or a zero allowance")
    a = p.parse_args(argv)
    spark = build_session(f"meterledger-{a.job}")
    result: object = a.output
    if a.job == "current-statement":
        jobs.write_current_terms_statement(spark, a.source, a.output, **_statement_params(a))
    elif a.job == "historical-statement":
        jobs.write_historical_terms_statement(spark, a.source, a.output, **_statement_params(a, False))
    elif a.job == "statement-facts":
        jobs.write_statement_facts(spark, a.source, a.output, a.from_year or 2022)
    elif a.job == "plant-document":
        jobs.write_plant_document(spark, a.source, a.output, plant=a.plant, generator=a.generator,
                                  from_year=a.from_year or 2023,
                                  installations=_installations(a.installations),
                                  original_names=a.original_names)
    elif a.job == "plant-documents":
        jobs.write_plant_documents(spark, a.source, a.output, a.from_year or 2023)
    elif a.job == "plant-month-documents":
        jobs.write_plant_month_documents(spark, a.source, a.output, a.from_year or 2023)
    elif a.job == "strict-statement":
        result = jobs.run_strict_statement(spark, a.source, a.output, a.faults, plant=a.plant,
                                           installations=_installations(a.installations), from_year=a.from_year or 2023)
    elif a.job == "reconcile-readings":
        result = jobs.reconcile_readings(spark, a.source, a.output, a.from_year or 2022)
    elif a.job == "credit-allocation-lists":
        jobs.write_credit_allocation_lists(spark, a.source, a.output, a.as_of)
    elif a.job == "compact-readings":
        jobs.compact_readings(spark, a.table, a.output)
    elif a.job == "subscriber-documents":
        jobs.write_subscriber_documents(spark, a.source, a.output, a.from_year or 2023)
    elif a.job == "ingest-readings":
        result = jobs.ingest_readings(spark, a.raw, a.output, a.quarantine, a.format)
    elif a.job == "ingest-generation":
        result = jobs.ingest_generation(spark, a.raw, a.output, a.quarantine, a.format)
    elif a.job == "upsert-readings":
        batch = jobs.read_raw(spark, a.raw, "readings", a.format)
        jobs.upsert_readings(spark, a.table, batch)
        result = a.table
    elif a.job == "validate-subscribers":
        jobs.write_subscribers_validation(spark, a.source, a.output)
    elif a.job == "churn-model":
        jobs.train_and_score_churn(spark, a.source, a.model, a.output)
    elif a.job in LEDGER_STREAMS:
        LEDGER_STREAMS[a.job](spark, a.source, a.landing, a.output, a.checkpoint).awaitTermination()
    elif a.job in REPORT_STREAMS:
        REPORT_STREAMS[a.job](spark, a.landing, a.output, a.checkpoint).awaitTermination()
    elif a.job == "run":
        extra = {"facts": a.facts} if a.facts else {}
        write_rows(_find(a.query)(spark, a.source, **extra), a.output)
    else:
        raise SystemExit(f"unknown job {a.job!r}")
    print(json.dumps({"job": a.job, "result": result}))
    if isinstance(result, dict) and result.get("status") == "failed":
        raise SystemExit(1)


if __name__ == "__main__":
    main()
