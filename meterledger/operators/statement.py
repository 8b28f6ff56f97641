"""Statement rows: readings matched to subscribers, plans, plants, partners and tariffs.

Plan of the job (one shuffle of the readings):

1. The subscriber dimension joins the dimension-sized tables first:
   subscribers (with the derived installation), plans, plant links, plants,
   partners and, for month terms, each plan's map of month versions.  These
   tables grow with the number of subscribers, not with the readings.
2. The readings, filtered by year at the Parquet scan, join the dimension
   once on ``installation``.  This is the only shuffle of the largest
   table; adaptive execution splits the partition of a hot installation
   (one commercial account reports every sub-meter under one number).
3. Tariffs, a fixed-size table of utility half-years, join by broadcast.
4. Parsing, term resolution and measures are projections after the joins,
   so an invalid row outside the report never affects it.

Multiplicity follows the inner joins: a subscriber linked to two plants
yields each reading twice, repeated readings repeat, and a half-year with no
tariff row drops its readings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators.cleaning import (
    add_calendar_buckets,
    add_received_kwh,
    add_semester_label,
    clean_readings,
    derive_installations,
)
from meterledger.operators.filters import (
    filter_from_year,
    filter_installation_number,
    filter_installations,
    filter_plant,
)
from meterledger.operators.joins import (
    join_partner,
    join_plan,
    join_plants,
    join_readings,
    join_tariff,
    override_allowance,
    plan_terms,
)
from meterledger.operators.measures import (
    add_applied_discount,
    add_delivery_gap,
    add_unit_price,
    resolve_plan_terms,
)
from meterledger.sources.tables import LedgerTables


def subscriber_installations(subscribers: DataFrame, installations: Iterable[str] | None = None) -> DataFrame:
    """Subscribers with their derived installation; null installations match nothing."""
    subs = (derive_installations(subscribers)
            .select("subscriber_id", "installation", "tax_id", "subscriber_name", "plan_id", "partner_id")
            .where(F.col("installation").isNotNull()))
    return filter_installations(subs, installations)


def subscriber_plans(tables: LedgerTables, installations: Iterable[str] | None = None,
                     month_terms: bool = False) -> DataFrame:
    """Subscribers joined to their current plan (inner), with the plan's month
    versions when ``month_terms``."""
    plans = plan_terms(tables.plans, tables.plan_history if month_terms else None)
    return join_plan(subscriber_installations(tables.subscribers, installations), plans)


def subscriber_dimension(tables: LedgerTables, *, plant: str | DataFrame | None = None,
                         installations: Iterable[str] | None = None,
                         month_terms: bool = True, overrides: bool = False,
                         partner: bool = True) -> DataFrame:
    """One row per subscriber x plant link, with everything a statement needs
    except the reading and the tariff."""
    plants = filter_plant(tables.plants, plant)
    dim = subscriber_plans(tables, installations, month_terms=month_terms)
    if overrides:
        # Keyed by subscriber, like the plant links that follow.
        dim = override_allowance(dim, tables.allowance_overrides)
    dim = join_plants(dim, tables.plant_links, plants)
    if partner:
        dim = join_partner(dim, tables.partners)
    return dim


def statement_rows(tables: LedgerTables, *, terms: str = "month", from_year: int | None = None,
                   plant: str | DataFrame | None = None,
                   installations: Iterable[str] | None = None, number: int | None = None,
                   overrides: bool = False, readings: DataFrame | None = None,
                   dimension: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Wide statement rows with every id, term, measure and label.

    ``terms="month"`` applies the plan version recorded in the reading's own
    month, per term, falling back to the current plan; ``terms="current"``
    uses current terms only.  ``overrides=True`` measures the delivery gap
    against ``allowance_overrides`` where one exists (gap only).  ``plant``
    is an exact plant name, or a DataFrame of names to keep.  ``readings``
    replaces the readings table (for example with a stream); ``dimension``
    is a prebuilt ``subscriber_dimension`` with the same options, for jobs
    that build it once and reuse it.  ``strict`` stops the job at an invalid
    kWh text or a zero allowance, which otherwise give null.
    """
    if terms not in ("month", "current"):
        raise ValueError("terms must be 'month' or 'current'")
    dim = dimension if dimension is not None else subscriber_dimension(
        tables, plant=plant, installations=installations,
        month_terms=(terms == "month"), overrides=overrides)
    src = (readings if readings is not None else tables.readings)
    src = (filter_installation_number(filter_from_year(src, from_year), number)
           .select("installation", "reading_date", "offpeak_text", "peak_text", "loaded_at", "source_file"))
    rows = join_tariff(add_calendar_buckets(join_readings(dim, src)), tables.tariffs)
    if terms == "month":
        rows = resolve_plan_terms(rows)
    else:
        rows = rows.withColumn("from_history", F.lit(False))
    if not overrides:
        rows = rows.withColumn("override_kwh", F.expr("CAST(NULL AS INT)"))
    rows = (rows.transform(clean_readings, strict=strict).transform(add_received_kwh).transform(add_semester_label)
            .transform(add_unit_price, strict).transform(add_applied_discount, strict))
    return add_delivery_gap(rows, allowance="coalesce(override_kwh, contracted_kwh)")


# Output columns of the two statements, in order.
CURRENT_TERMS_COLUMNS = (
    "partner_name", "reading_year", "semester_label", "reading_date", "installation", "tax_id",
    "subscriber_name", "contracted_kwh", "monthly_fee", "nominal_discount_pct", "unit_price",
    "received_kwh", "gap_kwh", "plan_id", "tariff",
)
HISTORICAL_TERMS_COLUMNS = (
    "partner_name", "reading_year", "semester_label", "reading_date", "installation", "tax_id",
    "subscriber_name", "contracted_kwh", "monthly_fee", "nominal_discount_pct", "unit_price",
    "applied_discount_pct", "received_kwh", "gap_kwh", "plan_id", "tariff",
)
FACT_SCHEMA = (
    "subscriber_id BIGINT, plant_id BIGINT, plant_name STRING, utility_id BIGINT, partner_id BIGINT, "
    "partner_name STRING, month_start DATE, reading_year INT, tariff_semester INT, reading_date DATE, "
    "installation STRING, contracted_kwh INT, monthly_fee DECIMAL(15,2), nominal_discount_pct DECIMAL(5,2), "
    "unit_price DECIMAL(15,2), applied_discount_pct DECIMAL(15,2), received_kwh BIGINT, gap_kwh BIGINT, "
    "plan_id BIGINT, tariff DECIMAL(10,4)"
)
FACT_COLUMNS = tuple(column.split()[0] for column in FACT_SCHEMA.split(", "))

# Column names of the original statement and document, for consumers that
# still read them: our column -> original column, in output order.
ORIGINAL_COLUMN_NAMES = {
    "partner_name": "parceiro",
    "reading_year": "ano",
    "semester_label": "semestre",
    "reading_date": "mes_ano",
    "installation": "instalacao",
    "tax_id": "cpf_cnpj_beneficiario",
    "subscriber_name": "nome_beneficiario",
    "contracted_kwh": "kWhDisponibilizadosMes",
    "monthly_fee": "valorMensalidade",
    "nominal_discount_pct": "percent_desc_energia",
    "unit_price": "valor_kwh",
    "applied_discount_pct": "percentual_desconto_aplicado",
    "received_kwh": "edp_total_kwh",
    "gap_kwh": "edp_dif_recebidos_x_contratado",
    "plan_id": "id_tbl_plano_assinatura_benef",
    "tariff": "valor_kwh_edp",
}
# Generation series columns and document sections of the original document.
ORIGINAL_GENERATION_NAMES = {
    "generator": "numero_instalacao_geradora",
    "month_label": "mes_ano",
    "reading_year": "ano",
    "generated_kwh_text": "total_kwh_gerado",
}
ORIGINAL_SECTION_NAMES = {"statements": "detalhamento_beneficiarios", "generation": "geral_usina"}


def project_statement(df: DataFrame, columns: Iterable[str],
                      rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming those listed in ``rename``."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in columns])
