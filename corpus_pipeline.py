"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, source folder) and returns a DataFrame; its rows
are written as Parquet and read again before the next stage.  All but the last
return the columns of ``documents``; the last adds the shard of each row.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from meterledger.llm import contamination, mixing, quality, sharding, similar
from meterledger.sources.sinks import scratch_path

SHARDS = 16


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source, f"{name}.parquet"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.drop_rejected(docs, _table(spark, source, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return similar.drop_similar(docs, shingle=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, _table(spark, source, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mixing.mix_sources(docs, temperature=0.7)


def shard(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Add the shard of each document; its copies stay together."""
    return sharding.assign_shards(docs, sharding.shard_tree(SHARDS))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` of a source folder; each result is written to the shared scratch folder."""
    docs = _table(spark, source, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
