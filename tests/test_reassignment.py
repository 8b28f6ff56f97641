"""Proposed moves between plants keep their laws, on made-up plants and on the sample tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from meterledger.operators.readings import generation_current
from meterledger.operators.reassignment import plant_reassignments
from meterledger.plans import reports
from meterledger.sources.tables import SCHEMAS, LedgerTables

AS_OF = dt.date(2025, 12, 31)


def check_laws(tables: LedgerTables, rows: list) -> Counter:
    """Recompute loads and supplies in plain Python and check every law of the proposal; counts moves and short plants."""
    allowance = {r.plan_id: r.contracted_kwh for r in tables.plans.collect()}
    kwh = {r.subscriber_id: allowance[r.plan_id] for r in tables.subscribers.collect()
           if r.signed_on and r.signed_on <= AS_OF and (r.cancelled_on is None or r.cancelled_on > AS_OF)
           and (allowance.get(r.plan_id) or 0) > 0}
    plants = {r.plant_id: r for r in tables.plants.collect()}
    homes = defaultdict(set)
    for r in tables.plant_links.collect():
        if r.subscriber_id in kwh and r.plant_id in plants:
            homes[r.subscriber_id].add(r.plant_id)
    output = defaultdict(list)
    for r in generation_current(tables.generation).collect():
        if dt.date(2025, 1, 1) <= r.month_start <= AS_OF and r.generated_kwh is not None:
            output[r.generator].append(r.generated_kwh)
    supply = {p: sum(output[r.generator]) / len(output[r.generator]) for p, r in plants.items() if output.get(r.generator)}
    load = Counter()
    for subscriber, own in homes.items():
        for plant in own:
            load[plant] += kwh[subscriber]
    short = {p for p in supply if load[p] > supply[p]}

    single = {s: next(iter(own)) for s, own in homes.items() if len(own) == 1 and next(iter(own)) in supply}
    assert {r.subscriber_id: (r.plant_id, r.contracted_kwh) for r in rows} == {s: (p, kwh[s]) for s, p in single.items()}
    assert len(rows) == len(single)
    after = Counter(load)
    moved = [r for r in rows if r.new_plant_id is not None]
    for r in moved:
        assert r.plant_id in short and r.new_plant_id in supply and r.new_plant_id not in short
        assert plants[r.plant_id].utility_id == plants[r.new_plant_id].utility_id
        after[r.plant_id] -= r.contracted_kwh
        after[r.new_plant_id] += r.contracted_kwh
    assert all(after[p] <= supply[p] for p in supply if p not in short)
    assert all(after[r.plant_id] + r.contracted_kwh > supply[r.plant_id] for r in moved)
    free = defaultdict(float)
    for p in supply:
        if p not in short:
            free[plants[p].utility_id] = max(free[plants[p].utility_id], supply[p] - after[p])
    for r in rows:
        if r.new_plant_id is None and r.plant_id in short and after[r.plant_id] > supply[r.plant_id]:
            assert r.contracted_kwh > free[plants[r.plant_id].utility_id]
    return Counter(moved=len(moved), short=len(short), still=sum(after[p] > supply[p] for p in short))


def _ledger(spark, seed: int, people: int = 600) -> LedgerTables:
    """Plants of two utilities, one of them with a third of all subscribers, and odd rows."""
    draw = random.Random(seed)
    plans = [(k, k * 50, None, None) for k in range(8)] + [(8, None, None, None)]
    plants = [(p, None, p % 2, f"g{p}" if p else None, None, None) for p in range(12)]
    subs = [(s, None, None, None, draw.randrange(10), None, None, draw.choice([dt.date(2024, 1, 1)] * 9 + [None, dt.date(2026, 1, 1)]),
             draw.choice([None] * 9 + [AS_OF, dt.date(2026, 2, 1)])) for s in range(people)]
    links = [(s, 1 if s % 3 == 0 else draw.randrange(13)) for s in range(people)]
    links += links[:50] + [(s, 5) for s in range(0, people, 17)]
    made = [(f"g{p}", dt.date(2025, m, 1), draw.choice([str(draw.randrange(200, 15000)), "N/D", None]), None, dt.datetime(2026, 1, 5))
            for p in range(1, 11) for m in (1, 7, 12)] + [("g11", dt.date(2024, 12, 1), "90000", None, dt.datetime(2026, 1, 5))]
    return LedgerTables.of(spark, **{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in (
        ("subscribers", subs), ("plans", plans), ("plants", plants), ("plant_links", links), ("generation", made))})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_moves_keep_their_laws(spark, seed):
    t = _ledger(spark, seed)
    rows = plant_reassignments(t.subscribers, t.plans, t.plant_links, t.plants, t.generation, AS_OF).collect()
    assert check_laws(t, rows)["moved"] > 0


def test_moves_on_the_sample_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        check_laws(LedgerTables.load(spark, folder), reports.plant_reassignments(spark, folder, AS_OF).collect())


def test_no_plants_no_rows(spark):
    t = _ledger(spark, 1)
    none = t.plants.limit(0)
    assert plant_reassignments(t.subscribers, t.plans, t.plant_links, none, t.generation, AS_OF).isEmpty()
