"""Learned and forecasting jobs: held-out accuracy and checks on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meterledger.operators import models as md
from meterledger.operators import timeseries
from meterledger.operators.readings import generation_current
from meterledger.operators.terms import monthly_delivery_gap
from meterledger.plans import jobs
from meterledger.plans import models as M
from meterledger.sources.tables import LedgerTables, read_table


def test_churn_model_held_out_auc(spark, small_dir):
    risk = M.churn_risk_model(spark, small_dir)
    subs = read_table(spark, small_dir, "subscribers")
    held_out = subs.where(F.col("status").isin("ATIVO", "CANCELADO") & (F.col("subscriber_id") % 2 == 0))
    assert risk.count() == held_out.count()
    labelled = risk.join(held_out.select("subscriber_id",
                                         (F.col("status") == "CANCELADO").cast("double").alias("label")),
                         "subscriber_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_generation_forecast_beats_last_years_value_on_held_out_months(spark, small_dir):
    t = LedgerTables.load(spark, small_dir)
    output = generation_current(t.generation).select("generator", "month_start", "generated_kwh").where("generated_kwh > 0").cache()
    cut = dt.date(2025, 6, 1)
    forecast = md.generation_forecast(output.where(F.col("month_start") <= F.lit(cut)), t.plants, horizon=6)
    counts = {r["count"] for r in forecast.groupBy("generator").count().collect()}
    assert counts == {6} and forecast.where("forecast_kwh < 0").isEmpty()
    year_before = output.select("generator", F.add_months("month_start", 12).alias("month_start"), F.col("generated_kwh").alias("naive"))
    judged = (output.where(F.col("month_start") > F.lit(cut)).join(forecast, ["generator", "month_start"])
              .join(year_before, ["generator", "month_start"])
              .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast_kwh") - F.col("generated_kwh"))).alias("error"),
                   F.avg(F.abs(F.col("naive") - F.col("generated_kwh"))).alias("naive_error")).first())
    assert judged.n > 5 and judged.error < judged.naive_error


def test_generation_forecast_repeats_a_steady_season(spark):
    months = [dt.date(y, m, 1) for y in (2023, 2024) for m in range(1, 13)]
    output = spark.createDataFrame([("G", m, 3000 if m.month == 2 else 1000) for m in months], GENERATION)
    found = md.generation_forecast(output, spark.createDataFrame([(7, "G")], PLANTS), horizon=3).orderBy("month_start").collect()
    assert [tuple(r) for r in found] == [("G", 7, dt.date(2025, m, 1), m, kwh) for m, kwh in ((1, 1000.0), (2, 3000.0), (3, 1000.0))]


def test_generation_forecast_of_a_generator_that_never_produced_is_zero(spark):
    output = spark.createDataFrame([("G", dt.date(2024, m, 1), 0) for m in range(1, 13)], GENERATION)
    found = md.generation_forecast(output, spark.createDataFrame([(7, "G")], PLANTS), horizon=2).collect()
    assert [r.forecast_kwh for r in found] == [0.0, 0.0]


def test_clusters_follow_the_season_not_the_size(spark):
    """Made-up subscribers of four seasonal shapes, each from small to large."""
    rows = [(f"i{4 * size + shape}", dt.date(2024, m, 1), size * (900 if (m - 1) // 3 == shape else 100) + m)
            for shape in range(4) for size in range(1, 13) for m in range(1, 13)]
    monthly = spark.createDataFrame(rows, "installation STRING, month_start DATE, received_kwh BIGINT")
    owners = monthly.selectExpr("CAST(substr(installation, 2) AS BIGINT) AS subscriber_id", "installation").distinct()
    found = md.consumption_profile_clusters(monthly, owners, k=4).collect()
    assert len(found) == 48
    assert len({(r.subscriber_id % 4, r.cluster) for r in found}) == 4 == len({r.cluster for r in found})


def test_outlier_of_an_installation_that_usually_receives_nothing(spark):
    months = [("A", dt.date(2024, m, 1), 500 if m == 12 else 0) for m in range(1, 13)]
    monthly = spark.createDataFrame(months, "installation STRING, month_start DATE, received_kwh BIGINT")
    found = timeseries.reading_outliers(monthly).collect()
    assert [tuple(r) for r in found] == [("A", dt.date(2024, 12, 1), 500, 0.0, float("inf"))]


def test_anomaly_score_flags_a_spike(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    rows = [("A", m, 100 + (m.month % 3)) for m in months] + [("A", dt.date(2024, 1, 1), 5000)]
    monthly = spark.createDataFrame(rows, "installation STRING, month_start DATE, received_kwh BIGINT")
    links = spark.createDataFrame([], "installation STRING, generator STRING")
    gen = spark.createDataFrame([], "generator STRING, month_start DATE, generated_kwh BIGINT")
    scores = {r.month_start: r.anomaly_score for r in md.reading_anomaly_scores(monthly, links, gen).collect()}
    assert scores[dt.date(2024, 1, 1)] > 10
    assert max(abs(v) for k, v in scores.items() if k != dt.date(2024, 1, 1)) < 3


GAPS = "subscriber_id BIGINT, month_start DATE, received_kwh BIGINT, contracted_kwh INT"
LINKS = "subscriber_id BIGINT, plant_id BIGINT"
PLANTS = "plant_id BIGINT, generator STRING"
GENERATION = "generator STRING, month_start DATE, generated_kwh BIGINT"


def test_delivery_forecast_follows_the_season_and_leaves_out_ended_subscribers(spark):
    months = [dt.date(y, m, 1) for y in (2023, 2024) for m in range(1, 13)]
    rows = [(1, m, 300, 400) for m in months] * 2  # a repeated subscriber record
    rows += [(2, m, 300, 400) for m in months[:12]] + [(3, m, 300, 400) for m in months]
    gaps = spark.createDataFrame(rows, GAPS)
    generation = spark.createDataFrame([("G", m, 2000 if m.month == 1 else 1000) for m in months], GENERATION)
    found = {r.subscriber_id: r for r in md.delivery_forecast(
        gaps, spark.createDataFrame([(1, 7), (2, 7)], LINKS), generation,
        spark.createDataFrame([(7, "G")], PLANTS)).collect()}
    assert set(found) == {1, 3}  # subscriber 2 has had no reading for a year
    assert {r.forecast_month for r in found.values()} == {dt.date(2025, 1, 1)}
    assert found[1].forecast_kwh == 600 and not found[1].shortfall_warning
    assert found[3].forecast_kwh == 300 and found[3].shortfall_warning


def test_allowance_recommendation_is_met_most_months(spark):
    rows = [(s, dt.date(2024, m, 1), 1000 + 10 * m, 1000) for m in range(1, 13) for s in (1, 2)]
    links = spark.createDataFrame([(1, 7), (2, 8)], LINKS)
    plants = spark.createDataFrame([(7, "G"), (8, "H")], PLANTS)
    generation = spark.createDataFrame([(g, dt.date(2024, m, 1), kwh) for m in range(1, 13)
                                        for g, kwh in (("G", 2000), ("H", 500))], GENERATION)
    found = {r.subscriber_id: r for r in md.allowance_recommendation(
        spark.createDataFrame(rows * 2, GAPS), links, generation, plants).collect()}
    rec = found[1]
    met = sum(1 for s, _, received, _ in rows if s == 1 and received >= rec.recommended_kwh)
    assert rec.months_used == 12 and met >= 9 and rec.recommended_kwh == 1000
    assert found[2].recommended_kwh == 450  # its plant produces less than half of what it credits


def test_learned_jobs_run_over_the_tables(spark, tiny_dir, tmp_path):
    assert M.delivery_forecast(spark, tiny_dir).select("forecast_month").distinct().count() == 1
    assert M.allowance_recommendation(spark, tiny_dir).where("recommended_kwh < 0").isEmpty()
    shapes = M.consumption_profile_clusters(spark, tiny_dir)
    assert shapes.where(F.abs(F.aggregate("profile", F.lit(0.0), lambda a, x: a + x) - 1) > 0.01).isEmpty()
    jobs.train_and_score_churn(spark, tiny_dir, str(tmp_path / "model"), str(tmp_path / "scores"))
    t = LedgerTables.load(spark, tiny_dir)
    features = md.subscriber_delivery_features(t.subscribers, monthly_delivery_gap(t), t.plans)
    scored = PipelineModel.load(str(tmp_path / "model")).transform(features)
    assert scored.count() == features.count()
    assert spark.read.parquet(str(tmp_path / "scores")).count() > 0
