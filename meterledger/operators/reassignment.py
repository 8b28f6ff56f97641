"""Moves of subscribers from plants that sold more energy than they generate to plants with energy to spare."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators.allocation import members
from meterledger.operators.ranking import number_rows
from meterledger.operators.readings import generation_current

# Positions of a plant's members that look up their move together.
BLOCK = 100

MOVES = "plant_id long, first long, last long, new_plant_id long"


def plant_supply(plants: DataFrame, generation: DataFrame, as_of: dt.date) -> DataFrame:
    """Whole kWh that each plant generated a month, on average over the year that ends with the month of ``as_of``."""
    month = F.trunc(F.lit(as_of), "MM")
    year = generation_current(generation).where(F.col("month_start").between(F.add_months(month, -11), month))
    # Loads are whole numbers, so cutting the mean to one changes no comparison.
    mean = "CAST(floor(sum(CAST(generated_kwh AS DECIMAL(38,0))) / count(generated_kwh)) AS BIGINT)"
    supply = year.where("generated_kwh IS NOT NULL").groupBy("generator").agg(F.expr(mean).alias("supply"))
    return plants.select("plant_id", "utility_id", "generator").join(supply, "generator").drop("generator")


def _utility_moves(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Moves within one utility: plant, first and last position moved, new plant.

    ``rows`` are (kwh, plant, amount): first the plants, without kWh, with the
    energy they have to spare (negative if short), then how many members have
    each allowance, largest first.  Each short plant gives up members until it
    is no longer short, or none of its members fits anywhere.
    """
    lack: dict[int, int] = {}
    room: dict[int, int] = {}
    passed: dict[int, int] = {}
    for kwh, level in groupby(rows, key=itemgetter(0)):
        if kwh is None:
            for _, plant, spare in level:
                (lack if spare < 0 else room)[plant] = abs(spare)
            continue
        takers = iter([p for p, free in room.items() if free >= kwh])
        taker = next(takers, None)
        for _, plant, count in level:
            first = passed.get(plant, 0) + 1
            passed[plant] = first + count - 1
            wanted = min(count, -(-lack[plant] // kwh))
            while wanted > 0 and taker is not None:
                moved = min(wanted, room[taker] // kwh)
                if moved:
                    yield plant, first, first + moved - 1, taker
                    first, wanted = first + moved, wanted - moved
                    room[taker] -= moved * kwh
                    lack[plant] -= moved * kwh
                if room[taker] < kwh:
                    taker = next(takers, None)


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    names = ["plant_id", "first", "last", "new_plant_id"]
    for _, own in groupby(rows, key=itemgetter(0)):
        found: list[tuple] = []
        for move in _utility_moves(r[1:] for r in own):
            found.append(move)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)


def plant_reassignments(subscribers: DataFrame, plans: DataFrame, plant_links: DataFrame, plants: DataFrame,
                        generation: DataFrame, as_of: dt.date) -> DataFrame:
    """Per subscriber of a single plant with known output: the plant it should move to, null if it stays.

    A plant is short if its members' allowances exceed what it generates in a
    mean month.  Moves stay within a utility, make no other plant short, and
    are no more than needed; a plant stays short only if none of its members
    fits elsewhere.

    Moves depend on each other, so each utility's are decided in one pass.
    That pass streams the number of members per plant and allowance, not the
    members, and holds two numbers a plant.  Members then look up their move by
    their position in the plant.
    """
    linked = (members(subscribers, plans, as_of).select("subscriber_id", "contracted_kwh")
              .join(plant_links.select("subscriber_id", "plant_id").distinct(), "subscriber_id")
              .join(plants.select("plant_id"), "plant_id"))
    loads = linked.groupBy("plant_id").agg(F.sum(F.col("contracted_kwh").cast("bigint")).alias("load"))
    spare = (plant_supply(plants, generation, as_of).join(loads, "plant_id", "left")
             .select("plant_id", "utility_id", F.expr("supply - coalesce(load, 0)").alias("spare")))
    single = (linked.groupBy("subscriber_id").agg(F.min("plant_id").alias("plant_id"), F.count(F.lit(1)).alias("plants"),
                                                  F.first("contracted_kwh").alias("contracted_kwh"))
              .where("plants = 1").drop("plants").join(spare, "plant_id"))
    placed = number_rows(single, "plant_id", [F.col("contracted_kwh").desc(), F.col("subscriber_id").asc()], "position")

    counts = (placed.where("spare < 0").groupBy("utility_id", "contracted_kwh", "plant_id")
              .agg(F.count(F.lit(1)).alias("amount")))
    steps = (spare.select("utility_id", F.lit(None).cast("int").alias("contracted_kwh"), "plant_id", F.col("spare").alias("amount"))
             .unionByName(counts).repartition("utility_id")
             .sortWithinPartitions("utility_id", F.col("contracted_kwh").desc_nulls_first(), "plant_id"))
    block = f"explode(sequence(first DIV {BLOCK}, last DIV {BLOCK}))"
    moves = steps.mapInArrow(_moves, MOVES).select("*", F.expr(block).alias("block"))
    return (placed.withColumn("block", F.expr(f"position DIV {BLOCK}")).alias("m")
            .join(moves.alias("v"), F.expr("m.plant_id = v.plant_id AND m.block = v.block AND position BETWEEN first AND last"), "left")
            .select("subscriber_id", "m.plant_id", "contracted_kwh", "new_plant_id"))
