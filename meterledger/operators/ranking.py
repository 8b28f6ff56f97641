"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.sources.sinks import checkpoint_root


def number_rows(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's position, from 1, in its group's order.

    A window over the group alone would sort a large group in one task.  Here
    the rows are dealt by ranges of the order, so a large group spreads over
    many tasks; a row's position is its place in its range plus the group's
    rows in earlier ranges.  ``order`` must tell all rows of a group apart.
    The dealt rows are checkpointed, because ranges come from a sample and
    would differ if they were drawn again.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("range_no", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "range_no").agg(F.count(F.lit(1)).alias("range_rows"))
              .select(group, "range_no", F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("range_start")))
    place = F.row_number().over(Window.partitionBy(group, "range_no").orderBy(*order))
    return (dealt.withColumn(name, place).join(starts, [group, "range_no"])
            .withColumn(name, F.col(name) + F.col("range_start")).drop("range_no", "range_start"))
