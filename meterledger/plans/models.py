"""Learned and forecasting jobs taking ``(spark, source)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.functions import installation_key
from meterledger.operators import models
from meterledger.operators import readings as rd
from meterledger.operators.terms import monthly_delivery_gap
from meterledger.plans.statements import _tables
from meterledger.sources.tables import LedgerTables


def churn_risk_model(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Cancellation risk of held-out (even-id) subscribers, learned from odd ids."""
    t = _tables(spark, source)
    gaps = monthly_delivery_gap(t, rd.readings_latest_version(t.readings))
    return models.churn_risk_model(t.subscribers, gaps, t.plans, model_path)


def generation_forecast(spark: SparkSession, source: str, horizon: int = 6) -> DataFrame:
    """Each generator's output forecast for the coming months."""
    t = _tables(spark, source)
    return models.generation_forecast(rd.generation_current(t.generation), t.plants, horizon)


def _current_deliveries(t: LedgerTables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delivery gaps from current readings, links to existing plants, current generation and plants."""
    links = t.plant_links.join(t.plants.select("plant_id"), "plant_id", "left_semi")
    return (monthly_delivery_gap(t, rd.readings_latest_version(t.readings)), links,
            rd.generation_current(t.generation), t.plants)


def delivery_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each subscriber's credited energy forecast for next month, with a shortfall warning."""
    return models.delivery_forecast(*_current_deliveries(_tables(spark, source)))


def _installation_plants(t) -> DataFrame:
    subs = t.subscribers.select("subscriber_id", installation_key("composite_key").alias("installation"))
    return (subs.join(t.plant_links.select("subscriber_id", "plant_id"), "subscriber_id")
            .join(t.plants.where(F.col("generator").isNotNull()).select("plant_id", "generator"), "plant_id"))


def reading_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """How unusual each monthly reading is given history, plant output and season."""
    t = _tables(spark, source)
    return models.reading_anomaly_scores(rd.monthly_received(t.readings), _installation_plants(t),
                                         rd.generation_current(t.generation))


def consumption_profile_clusters(spark: SparkSession, source: str, k: int = 4) -> DataFrame:
    """Subscribers clustered by the seasonal shape of their credited energy."""
    t = _tables(spark, source)
    subs = t.subscribers.select("subscriber_id", installation_key("composite_key").alias("installation"))
    return models.consumption_profile_clusters(rd.monthly_received(t.readings), subs, k)


def allowance_recommendation(spark: SparkSession, source: str) -> DataFrame:
    """Monthly allowance that each subscriber's plants reliably meet."""
    return models.allowance_recommendation(*_current_deliveries(_tables(spark, source)))
