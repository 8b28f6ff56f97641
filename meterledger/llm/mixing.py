"""Mix sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus.  A document of a source
appears with a mean repetition rate of target share / present share; how often
it appears is drawn from the Poisson distribution with that mean, by inverting
the distribution at a number that the document's own hash gives.  The draw
needs no state and is the same in every run and on every executor.  The copies
are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.rows import free_names
from meterledger.sources.sinks import checkpoint_root

# Sources of one broadcast; more are joined by shuffling.
BROADCAST_SOURCES = 10_000


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) from the hash of ``keys``, on a grid of 2^-53."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean number of appearances of a document, per source.

    ``weights`` has ``source`` and ``weight``; a source without a positive
    weight gets rate 0.  Without ``weights``, target shares are the present
    shares to the power of ``temperature``, which lifts small sources.  Shares
    are of UTF-8 bytes plus one for each document, so that sources without any
    text keep rows too, and the mixed corpus has the expected size of the input.
    """
    sizes = (documents.groupBy(F.col(source_col).alias("source"))
             .agg(F.sum(F.octet_length(F.coalesce(text_col, F.lit(""))) + 1).cast("double").alias("bytes")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("given_source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["given_source"]), "left").drop("given_source")
    weighted = weighted.withColumn("weight", F.greatest(F.lit(0.0), F.coalesce("weight", F.lit(0.0))))
    total = weighted.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    return (weighted.crossJoin(F.broadcast(total))  # one row
            .select("source", F.expr("IF(bytes > 0 AND all_weights > 0, weight / all_weights * all_bytes / bytes, 0D)").alias("rate")))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``source`` and ``steps``: cumulative Poisson probabilities of 0, 1, 2, ... up to where they reach 1 in double precision."""
    counted = rates.withColumn("k", F.explode(F.expr("sequence(0, CAST(rate + 12 * sqrt(rate) + 30 AS INT))")))
    upward = Window.partitionBy("source").orderBy("k")
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.sum(F.log(F.greatest("k", F.lit(1)))).over(upward))
    return (counted.withColumn("chance", chance).withColumn("step", F.sum("chance").over(upward))
            .groupBy("source").agg(F.sort_array(F.collect_list("step")).alias("steps")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``documents`` resampled to the target weights, in random order.

    The columns stay as they are; a document that appears n times has n rows.
    Rows that repeat id and text appear equally often.  A null source is a
    source of its own.  An empty table stays empty.
    """
    checkpoint_root(documents.sparkSession)
    mix_source, steps, draw, copies, copy, place = free_names(
        documents.columns, "mix_source", "mix_steps", "mix_draw", "mix_count", "mix_copy", "mix_order")
    rates = (repetition_rates(documents, weights, temperature, source_col, text_col).where("rate > 0").transform(poisson_steps)
             .select(F.col("source").alias(mix_source), F.col("steps").alias(steps)).checkpoint())
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = [F.lit(seed), F.col(id_col), F.col(text_col)]
    drawn = (documents.withColumn(draw, _uniform(*key))
             .join(rates, documents[source_col].eqNullSafe(F.col(mix_source)))
             .withColumn(copies, F.size(F.filter(steps, lambda p: p <= F.col(draw))))
             .where(F.col(copies) > 0)
             .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
             .withColumn(place, F.xxhash64(copy, draw, F.lit(seed))))
    return (drawn.select(*documents.columns, place)
            .repartition(place).sortWithinPartitions(place).drop(place))
