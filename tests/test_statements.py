"""Statements and documents on the hand-made ledger, against hand-worked rows."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterledger.plans import statements as S
from meterledger.sources.tables import LedgerTables
from tests.ledger_fixture import INSTALLATIONS, ledger


@pytest.fixture(scope="module")
def tables(spark):
    return ledger(spark)


def _key(r):
    return (r["installation"], r["reading_date"].isoformat())


# installation, date -> (allowance, fee, nominal %, unit price, applied %, received, gap)
HISTORICAL = {
    ("1001", "2023-01-01"): (1000, D("800.00"), D("15.00"), D("0.80"), D("15.79"), 1244, 244),
    ("1001", "2023-02-01"): (1200, D("900.00"), D("15.00"), D("0.75"), D("21.05"), 1000, -200),
    ("1001", "2023-03-01"): (1000, D("800.00"), D("15.00"), D("0.80"), D("15.79"), 0, 0),
    ("1001", "2023-07-01"): (1000, D("800.00"), D("15.00"), D("0.80"), D("0.00"), 900, -100),
    ("1001", "2024-01-01"): (1000, D("800.00"), D("15.00"), D("0.80"), None, 1100, 100),
    ("1002", "2023-06-01"): (7000, D("5600.00"), D("10.00"), D("0.80"), D("15.79"), 7500, 500),
    ("1003", "2023-01-01"): (200, D("201.00"), D("5.00"), D("1.01"), D("0.00"), -50, 0),
}


def test_historical_terms_statement(spark, tables):
    rows = S.historical_terms_statement(spark, tables, plant="ALPHA", installations=INSTALLATIONS,
                                        from_year=2023).collect()
    got = {_key(r): (r.contracted_kwh, r.monthly_fee, r.nominal_discount_pct, r.unit_price,
                     r.applied_discount_pct, r.received_kwh, r.gap_kwh) for r in rows}
    assert len(rows) == 7
    assert got == HISTORICAL
    first = [r for r in rows if _key(r) == ("1001", "2023-01-01")][0]
    assert first.semester_label == "Semestre_1_2023" and first.partner_name == "Partner 1"
    assert first.tariff == D("0.9500") and first.plan_id == 10 and first.reading_year == 2023


def test_historical_without_plant_keeps_link_multiplicity(spark, tables):
    rows = S.historical_terms_statement(spark, tables, installations=INSTALLATIONS,
                                        from_year=2023).collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r.installation == "1002") == 2
    assert sum(1 for r in rows if r.installation == "1004") == 1


def test_current_terms_statement(spark, tables):
    rows = S.current_terms_statement(spark, tables, plant="ALPHA", installations=INSTALLATIONS,
                                     from_year=2023).collect()
    got = {_key(r): (r.contracted_kwh, r.monthly_fee, r.unit_price, r.gap_kwh) for r in rows}
    assert len(rows) == 7
    assert got[("1001", "2023-02-01")] == (1000, D("800.00"), D("0.80"), 0)
    # The override changes the gap only, not the displayed allowance.
    assert got[("1002", "2023-06-01")] == (7000, D("5600.00"), D("0.80"), 200)
    numbered = S.current_terms_statement(spark, tables, plant="ALPHA", installations=INSTALLATIONS,
                                         from_year=2023, number=1001)
    assert numbered.count() == 5


def test_generation_series(spark, tables):
    rows = S.generation_series(spark, tables, generator="9001").collect()
    assert sorted(tuple(r) for r in rows) == sorted([("9001", "2022-12", 2022, "45.000,50"),
                                                     ("9001", "2023-01", 2023, None)])
    by_plant = S.generation_series(spark, tables, plant_id=1).collect()
    assert sorted(tuple(r) for r in by_plant) == sorted(tuple(r) for r in rows)


def test_plant_document(spark, tables):
    doc = S.plant_document(spark, tables, plant="ALPHA", generator="9001", installations=["1002"]).first()
    parsed = json.loads(doc.document)
    assert parsed["statements"] == [{
        "partner_name": "Partner 1", "reading_year": 2023, "semester_label": "Semestre_1_2023",
        "reading_date": "2023-06-01", "installation": "1002", "tax_id": "X2", "subscriber_name": "Sub 526",
        "contracted_kwh": 7000, "monthly_fee": 5600.00, "nominal_discount_pct": 10.00, "unit_price": 0.80,
        "applied_discount_pct": 15.79, "received_kwh": 7500, "gap_kwh": 500, "plan_id": 20, "tariff": 0.95}]
    assert sorted(parsed["generation"], key=lambda g: g["month_label"]) == [
        {"generator": "9001", "month_label": "2022-12", "reading_year": 2022, "generated_kwh_text": "45.000,50"},
        {"generator": "9001", "month_label": "2023-01", "reading_year": 2023}]
    # Decimals keep their declared scale in the text.
    assert '"monthly_fee":5600.00' in doc.document and '"tariff":0.9500' in doc.document


def test_original_names(spark, tables):
    cols = S.historical_terms_statement(spark, tables, original_names=True).columns
    assert cols[:4] == ["parceiro", "ano", "semestre", "mes_ano"] and cols[-1] == "valor_kwh_edp"
    doc = json.loads(S.plant_document(spark, tables, plant="ALPHA", generator="9001",
                                      installations=["1002"], original_names=True).first().document)
    assert set(doc) == {"detalhamento_beneficiarios", "geral_usina"}
    assert doc["detalhamento_beneficiarios"][0]["edp_dif_recebidos_x_contratado"] == 500
    assert {g["mes_ano"] for g in doc["geral_usina"]} == {"2022-12", "2023-01"}


def test_empty_sections_are_left_out(spark, tables):
    no_plant = S.plant_document(spark, tables, plant="GAMMA", generator="9001").first().document
    assert "statements" not in json.loads(no_plant)
    nothing = S.plant_document(spark, tables, plant="GAMMA", generator="0000").first().document
    assert nothing == "{}"


def test_plant_and_subscriber_documents(spark, tables):
    plants = {r.plant_id: json.loads(r.document) for r in S.plant_documents(spark, tables).collect()}
    assert set(plants) == {1, 2}
    assert all(g["generator"] == "9002" for g in plants[2]["generation"])
    assert sum(1 for s in plants[2]["statements"] if s["installation"] == "1002") == 1
    subs = {r.subscriber_id: json.loads(r.document) for r in S.subscriber_documents(spark, tables).collect()}
    assert len(subs[526]) == 2 and len(subs[1]) == 5 and 6 not in subs


def test_month_terms_and_asof(spark, tables):
    mt = {(r.installation, r.reading_date.isoformat()): r for r in S.month_terms(spark, tables).collect()}
    feb = mt[("1001", "2023-02-01")]
    assert (feb.contracted_kwh, feb.monthly_fee, feb.nominal_discount_pct, feb.from_history) == (
        1200, D("900.00"), D("15.00"), True)
    asof = {(r.installation, r.reading_date.isoformat()): r for r in S.asof_plan_terms(spark, tables).collect()}
    mar = asof[("1001", "2023-03-01")]
    # The February version carries forward into March under the as-of rule.
    assert (mar.contracted_kwh, mar.monthly_fee, mar.matches_month_rule) == (1200, D("900.00"), False)
    jan = asof[("1001", "2023-01-01")]
    assert jan.version_changed_at is None and jan.matches_month_rule is True


@pytest.mark.parametrize("name", ["plant_document", "plant_documents", "subscriber_documents"])
def test_documents_are_strung_together_last(spark, tables, name):
    """No step collects the rows of a document as objects, and none copies a finished one."""
    plan = getattr(S, name)(spark, tables)._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "MapInArrow"
    assert "sort_array(collect_list" not in plan.toString()


def test_month_documents_hold_the_rows_of_the_plant_documents(spark, tiny_dir):
    def rows(documents):
        found = Counter()
        for r in documents.collect():
            for section, items in json.loads(r.document).items():
                found.update((r.plant_id, section, json.dumps(x, sort_keys=True)) for x in items)
        return found
    assert rows(S.plant_month_documents(spark, tiny_dir)) == rows(S.plant_documents(spark, tiny_dir))


def test_strict_statement_stops_at_invalid_text(spark, tables):
    bad = tables.readings.withColumn("peak_text", F.lit("N/D"))
    ledger_with_bad_text = LedgerTables.of(spark, **{**tables.frames, "readings": bad})
    assert S.historical_terms_statement(spark, ledger_with_bad_text).count() > 0
    with pytest.raises(Exception, match="invalid kWh text: N/D"):
        S.historical_terms_statement(spark, ledger_with_bad_text, strict=True).collect()
