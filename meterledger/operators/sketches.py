"""Approximate and sampled views of statement facts and readings.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates of bounded size, so a hot group costs little more memory
than a cold one.  A HyperLogLog sketch starts as a short list of what it has
seen, so many small groups stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's buckets: a relative standard deviation below 1%.
DISTINCT_LOG_BUCKETS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Sketch from which the number of distinct non-null texts of a group is estimated."""
    return F.hll_sketch_agg(column, F.lit(DISTINCT_LOG_BUCKETS))


def approx_installations_per_plant_month(facts: DataFrame) -> DataFrame:
    """Approximate distinct installations and exact rows per plant and month."""
    return (facts.groupBy("plant_id", "month_start")
            .agg(F.count(F.lit(1)).alias("statement_rows"),
                 F.hll_sketch_estimate(distinct_sketch("installation")).cast("double")
                 .alias("approx_installations")))


def approx_received_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of credited energy per plant and year."""
    q = F.percentile_approx("received_kwh", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (facts.where(F.col("received_kwh").isNotNull())
            .groupBy("plant_id", "reading_year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("plant_id", "reading_year", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_discount_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate quartiles of the achieved discount per utility and half-year."""
    q = F.percentile_approx("applied_discount_pct", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (facts.where(F.col("applied_discount_pct").isNotNull())
            .groupBy("utility_id", "reading_year", "tariff_semester")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("utility_id", "reading_year", "tariff_semester", "n",
                    *[F.col("q")[i].cast("decimal(15,2)").alias(n)
                      for i, n in enumerate(("q25", "q50", "q75"))]))


def heavy_installations(parsed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Installations taking at least ``min_share`` of all positive credited energy.

    Sums per installation are exact (partial aggregation reduces a hot
    installation inside each task); the total is a scalar subquery over
    the same aggregate, so no row ever meets a join partner.
    """
    per = (parsed.where(F.col("received_kwh") > 0)
           .groupBy("installation").agg(F.sum("received_kwh").alias("kwh")))
    total = per.agg(F.sum("kwh").alias("t"))
    return (per.select("installation",
                       (F.col("kwh").cast("double") / total.scalar().cast("double")).alias("share"))
            .where(F.col("share") >= min_share))


def _uniform(seed: int, cols: list[str], index) -> F.Column:
    """Deterministic uniform value in [0, 1) from a row, a copy index and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], index)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


# Copies of one row are decided in chunks of this size, which bounds the memory of a decision.
SAMPLE_CHUNK = 1024


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision of a row is a hash of its values, the seed and its copy
    index among identical rows, so the same seed and input give the same
    sample whatever the partitioning.  Identical rows are first counted
    with a map-side partial aggregate, so they cross the shuffle once per task.
    """
    cols = rows.columns
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = copies.select(
        *cols, "_copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("_copies") - 1) / SAMPLE_CHUNK))).alias("_chunk"))
    size = F.least(F.lit(SAMPLE_CHUNK).cast("bigint"), F.col("_copies") - F.col("_chunk") * SAMPLE_CHUNK)
    kept = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), size - 1), F.lit(0),
        lambda acc, i: acc + F.when(
            _uniform(seed, cols, F.col("_chunk") * SAMPLE_CHUNK + i) < fraction, 1).otherwise(0))
    decided = chunked.select(*cols, kept.alias("_kept")).where(F.col("_kept") > 0)
    return decided.select(F.explode(F.array_repeat(F.struct(*cols), F.col("_kept"))).alias("r")).select("r.*")


SAMPLE_COLUMNS = ("subscriber_id", "plant_id", "month_start", "reading_date", "installation",
                  "contracted_kwh", "monthly_fee", "received_kwh", "gap_kwh", "applied_discount_pct")


def statement_sample(facts: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Reproducible random sample of statement rows for manual billing audits."""
    return bernoulli_sample(facts.select(*SAMPLE_COLUMNS), fraction, seed)
