"""Learned and forecasting jobs over delivery history.

Features are built with DataFrame aggregations (one row per subscriber or
generator), and models are Spark MLlib estimators, so training and scoring
are distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.sources.sinks import checkpoint_root

CHURN_FEATURES = (
    "months", "mean_ratio", "shortfall_share", "zero_share", "mean_gap", "contracted_kwh",
    "monthly_fee", "unit_price", "months_since_last", "first_reading_age", "has_readings", "has_plan",
)


def _subscriber_months(gaps: DataFrame) -> DataFrame:
    """Energy received and contracted per subscriber and month.

    ``gaps`` comes from current readings, one per installation and month, so a
    subscriber record that is repeated counts once.
    """
    return (gaps.groupBy("subscriber_id", "month_start")
            .agg(F.max("received_kwh").alias("received"), F.max("contracted_kwh").alias("contracted")))


def _last_months(monthly: DataFrame, months: int) -> DataFrame:
    """Rows of the last ``months`` calendar months that the data covers."""
    last = monthly.agg(F.max("month_start").alias("m")).scalar()
    return monthly.where(F.col("month_start") > F.add_months(last, -months))


def subscriber_delivery_features(subscribers: DataFrame, gaps: DataFrame, plans: DataFrame) -> DataFrame:
    """One feature row per subscriber from its delivery history and plan.

    Status and cancellation date are never used.  A subscriber without
    readings gets neutral values and ``has_readings = 0``.
    """
    monthly = _subscriber_months(gaps)
    horizon = monthly.agg(F.max("month_start").alias("m")).scalar()
    per_sub = (monthly.groupBy("subscriber_id")
               .agg(F.count(F.lit(1)).alias("months"),
                    F.avg(F.when(F.col("contracted") > 0,
                                 F.col("received") / F.col("contracted"))).alias("mean_ratio"),
                    F.avg((F.col("received") < F.col("contracted")).cast("double")).alias("shortfall_share"),
                    F.avg((F.coalesce(F.col("received"), F.lit(0)) <= 0).cast("double")).alias("zero_share"),
                    F.avg((F.col("received") - F.col("contracted")).cast("double")).alias("mean_gap"),
                    F.max("month_start").alias("last_month"),
                    F.min("month_start").alias("first_month")))
    per_sub = per_sub.withColumns({
        "months_since_last": F.months_between(horizon, F.col("last_month")),
        "first_reading_age": F.months_between(horizon, F.col("first_month")),
    })
    plan_terms = plans.select("plan_id", F.col("contracted_kwh").cast("double").alias("contracted_kwh"),
                              F.col("monthly_fee").cast("double").alias("monthly_fee"),
                              F.try_divide(F.col("monthly_fee"), F.col("contracted_kwh")).cast("double")
                              .alias("unit_price"), F.lit(1.0).alias("has_plan"))
    subs = subscribers.select("subscriber_id", "plan_id")
    feats = (subs.join(per_sub, "subscriber_id", "left").join(plan_terms, "plan_id", "left")
             .withColumn("has_readings", F.col("months").isNotNull().cast("double")))
    fill = {c: 0.0 for c in CHURN_FEATURES}
    fill["months_since_last"] = 60.0
    fill["first_reading_age"] = 0.0
    return feats.select("subscriber_id", *[F.coalesce(F.col(c).cast("double"), F.lit(fill[c])).alias(c)
                                           for c in CHURN_FEATURES])


def train_churn_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on standardized delivery features; label 1 = cancelled."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(train)


def churn_risk_model(subscribers: DataFrame, gaps: DataFrame, plans: DataFrame,
                     model_path: str | None = None) -> DataFrame:
    """Cancellation risk of held-out subscribers, learned from the others.

    Subscribers with status ATIVO or CANCELADO are labelled by status; odd
    ids train the model and even ids are scored.  The fitted pipeline is
    stored at ``model_path`` when given.

    The strongest sign is that readings have stopped, so a high risk mostly
    means a subscriber who is leaving or has left without being marked so; the
    achieved share of the allowance adds less.
    """
    checkpoint_root(subscribers.sparkSession)
    feats = subscriber_delivery_features(subscribers, gaps, plans)
    labelled = (subscribers.where(F.col("status").isin("ATIVO", "CANCELADO"))
                .select("subscriber_id", (F.col("status") == "CANCELADO").cast("double").alias("label"))
                .join(feats, "subscriber_id").checkpoint())
    model = train_churn_model(labelled.where(F.col("subscriber_id") % 2 == 1))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(labelled.where(F.col("subscriber_id") % 2 == 0))
    return scored.select("subscriber_id", vector_to_array("probability")[1].alias("risk"))


def generation_forecast(current_generation: DataFrame, plants: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each generator's output for the next ``horizon`` months.

    Level times seasonality: the level is the mean of the last twelve
    reported months; the seasonal index of a calendar month is its mean
    output over the generator's history divided by the overall mean.  A
    generator whose overall mean is 0 has no season.
    """
    gen = current_generation.where(F.col("generated_kwh").isNotNull()).select(
        "generator", "month_start", F.col("generated_kwh").cast("double").alias("kwh"))
    last = gen.groupBy("generator").agg(F.max("month_start").alias("last_month"),
                                        F.avg("kwh").alias("overall"))
    recent = (gen.join(last, "generator")
              .where(F.col("month_start") > F.add_months("last_month", -12))
              .groupBy("generator").agg(F.avg("kwh").alias("level")))
    season = (gen.join(last, "generator")
              .groupBy("generator", F.month("month_start").alias("calendar_month"))
              .agg(F.try_divide(F.avg("kwh"), F.first("overall")).alias("seasonal_index")))
    ahead = last.join(recent, "generator").select(
        "generator", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
        "last_month").withColumn("month_start", F.expr("add_months(last_month, h)"))
    forecast = (ahead.withColumn("calendar_month", F.month("month_start"))
                .join(season, ["generator", "calendar_month"], "left")
                .select("generator", "month_start", "h",
                        (F.col("level") * F.coalesce("seasonal_index", F.lit(1.0))).alias("forecast_kwh")))
    owners = plants.where(F.col("generator").isNotNull()).select("plant_id", "generator")
    return (forecast.join(owners, "generator", "left")
            .select("generator", "plant_id", "month_start", F.col("h").alias("months_ahead"),
                    F.round("forecast_kwh", 1).alias("forecast_kwh")))


def _plant_seasons(current_generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Mean output of each plant's generator per calendar month."""
    return (current_generation.where(F.col("generated_kwh").isNotNull())
            .join(plants.where(F.col("generator").isNotNull()).select("plant_id", "generator"), "generator")
            .groupBy("plant_id", F.month("month_start").alias("calendar_month"))
            .agg(F.avg(F.col("generated_kwh").cast("double")).alias("output")))


def delivery_forecast(gaps: DataFrame, links: DataFrame, current_generation: DataFrame, plants: DataFrame,
                      recent: int = 3) -> DataFrame:
    """Credited energy per subscriber in the month after the data's last, and whether it falls short.

    A subscriber's level is its mean over the last ``recent`` months of the
    data; one without a reading in them has ended and gets no forecast.  The
    level is scaled by the usual output of the subscriber's plants in the coming
    calendar month relative to their usual output in the months of the level.
    ``gaps`` comes from current readings.
    """
    monthly = _subscriber_months(gaps).where(F.col("received").isNotNull())
    months = _last_months(monthly, recent)
    coming = F.add_months(monthly.agg(F.max("month_start").alias("m")).scalar(), 1)
    seasons = _plant_seasons(current_generation, plants)
    ahead = seasons.where(F.col("calendar_month") == F.month(coming)).select("plant_id", F.col("output").alias("next_output"))
    usual = (links.select("subscriber_id", "plant_id").distinct().join(seasons, "plant_id").join(ahead, "plant_id")
             .groupBy("subscriber_id", "calendar_month")
             .agg(F.sum("output").alias("output"), F.sum("next_output").alias("next_output")))
    levels = (months.withColumn("calendar_month", F.month("month_start"))
              .join(usual, ["subscriber_id", "calendar_month"], "left")
              .groupBy("subscriber_id")
              .agg(F.avg(F.col("received").cast("double")).alias("level"),
                   F.try_divide(F.avg("next_output"), F.avg("output")).alias("scale"),
                   F.max_by("contracted", "month_start").alias("contracted_kwh")))
    out = levels.select("subscriber_id", coming.alias("forecast_month"),
                        F.round(F.col("level") * F.coalesce("scale", F.lit(1.0)), 1).alias("forecast_kwh"), "contracted_kwh")
    return out.withColumn("expected_gap", F.col("forecast_kwh") - F.col("contracted_kwh")).withColumn(
        "shortfall_warning", F.col("forecast_kwh") < F.col("contracted_kwh") * 0.8)


def reading_anomaly_scores(monthly: DataFrame, installation_plants: DataFrame,
                           current_generation: DataFrame) -> DataFrame:
    """How unusual each monthly reading is for its installation, plant output and season.

    The reading is first divided by its plant's generation index for the
    month (plant output relative to the plant's median month), which removes
    seasonality and plant-wide dips; the score is the robust z-score of the
    adjusted value against the installation's median and median absolute
    deviation.
    """
    gen = current_generation.select("generator", "month_start", F.col("generated_kwh").cast("double").alias("g"))
    gen_med = gen.groupBy("generator").agg(F.median("g").alias("g_med"))
    plant_index = (installation_plants.select("installation", "generator").distinct()
                   .join(gen, "generator").join(gen_med, "generator")
                   .where(F.col("g_med") > 0)
                   .groupBy("installation", "month_start")
                   .agg(F.avg(F.col("g") / F.col("g_med")).alias("plant_index")))
    adj = (monthly.join(plant_index, ["installation", "month_start"], "left")
           .withColumn("plant_index", F.coalesce("plant_index", F.lit(1.0)))
           .withColumn("adjusted", F.col("received_kwh").cast("double")
                       / F.greatest(F.col("plant_index"), F.lit(0.05))))
    center = adj.groupBy("installation").agg(F.median("adjusted").alias("center"))
    spread = (adj.join(center, "installation")
              .groupBy("installation")
              .agg(F.median(F.abs(F.col("adjusted") - F.col("center"))).alias("mad")))
    scored = adj.join(center, "installation").join(spread, "installation")
    z = (F.col("adjusted") - F.col("center")) / (F.greatest(F.col("mad"), F.lit(1.0)) * 1.4826)
    return scored.select("installation", "month_start", "received_kwh",
                         F.round("plant_index", 4).alias("plant_index"),
                         F.round(z, 3).alias("anomaly_score"))


def consumption_profile_clusters(monthly: DataFrame, subscriber_installations: DataFrame,
                                 k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster subscribers by the seasonal shape of their credited energy.

    The shape is the share of a subscriber's energy in each calendar month
    (12 features summing to 1), so clusters group by season, not by size.
    """
    per_month = (monthly.where(F.col("received_kwh") > 0)
                 .join(subscriber_installations, "installation")
                 .groupBy("subscriber_id", F.month("month_start").alias("m"))
                 .agg(F.avg(F.col("received_kwh").cast("double")).alias("kwh")))
    shaped = (per_month.groupBy("subscriber_id")
              .pivot("m", list(range(1, 13))).agg(F.first("kwh")).na.fill(0.0))
    months = [str(m) for m in range(1, 13)]
    total = sum(F.col(m) for m in months)
    shaped = shaped.where(total > 0).select("subscriber_id", *[(F.col(m) / total).alias(f"m{m}") for m in months])
    vec = VectorAssembler(inputCols=[f"m{m}" for m in months], outputCol="features").transform(shaped)
    checkpoint_root(vec.sparkSession)
    vec = vec.checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("subscriber_id", "cluster",
                                       F.array(*[F.round(f"m{m}", 4) for m in months]).alias("profile"))


def plant_coverage(monthly: DataFrame, links: DataFrame, current_generation: DataFrame, plants: DataFrame) -> DataFrame:
    """Share of the energy credited to a plant's subscribers that its generator produced, at most 1.

    Both are totals over the months of ``monthly``.  The energy of a subscriber
    with several plants is divided evenly among them.
    """
    pairs = links.select("subscriber_id", "plant_id").distinct()
    shares = pairs.join(pairs.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("plants")), "subscriber_id")
    credited = (monthly.groupBy("subscriber_id").agg(F.sum(F.col("received").cast("double")).alias("received"))
                .join(shares, "subscriber_id")
                .groupBy("plant_id").agg(F.sum(F.col("received") / F.col("plants")).alias("credited")))
    first, last = (monthly.agg(f("month_start").alias("m")).scalar() for f in (F.min, F.max))
    produced = (current_generation.where(F.col("month_start").between(first, last))
                .join(plants.where(F.col("generator").isNotNull()).select("plant_id", "generator"), "generator")
                .groupBy("plant_id").agg(F.sum(F.col("generated_kwh").cast("double")).alias("produced")))
    share = F.when(F.col("credited") > F.col("produced"), F.col("produced") / F.col("credited")).otherwise(1.0)
    return credited.join(produced, "plant_id").select("plant_id", share.alias("coverage"))


def allowance_recommendation(gaps: DataFrame, links: DataFrame, current_generation: DataFrame, plants: DataFrame,
                             quantile: float = 0.2, lookback: int = 12) -> DataFrame:
    """Monthly allowance that the subscriber's plants can meet in most months.

    The ``quantile`` of the subscriber's credited energy over the last
    ``lookback`` months of the data was reached in about 80% of them.  Where its
    plants credited more than they produced, it is lowered to the share that
    production covers.  ``gaps`` comes from current readings.
    """
    monthly = _last_months(_subscriber_months(gaps), lookback)
    covered = (links.select("subscriber_id", "plant_id").distinct()
               .join(plant_coverage(monthly, links, current_generation, plants), "plant_id")
               .groupBy("subscriber_id").agg(F.avg("coverage").alias("coverage")))
    met = (monthly.groupBy("subscriber_id")
           .agg(F.max_by("contracted", "month_start").alias("contracted_kwh"),
                F.count("received").alias("months_used"),
                F.percentile("received", quantile).alias("q")))
    level = F.greatest(F.col("q"), F.lit(0.0)) * F.coalesce("coverage", F.lit(1.0))
    return met.join(covered, "subscriber_id", "left").select(
        "subscriber_id", "contracted_kwh", "months_used", F.round("coverage", 4).alias("plant_coverage"),
        (F.floor(level / 50) * 50).cast("bigint").alias("recommended_kwh"))
