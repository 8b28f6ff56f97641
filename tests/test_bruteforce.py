"""Queries without a SQL statement, checked against brute-force Python.

Inputs are the sf0.01 tables; each check recomputes the result row by row
(sequential loops, union-find, exact sorting) and compares.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from meterledger.plans import reports as R
from meterledger.plans import statements as S
from meterledger.sources.tables import read_table


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def gaps(spark, small_dir):
    return _rows(S.monthly_delivery_gap(spark, small_dir))


@pytest.fixture(scope="module")
def facts(spark, small_dir):
    return _rows(S.statement_facts(spark, small_dir))


def _monthly(gaps, zero_if_null):
    acc = defaultdict(list)
    for g in gaps:
        acc[(g["subscriber_id"], g["month_start"])].append(g["gap_kwh"])
    out = {}
    for k, vals in acc.items():
        vals = [v for v in vals if v is not None]
        out[k] = sum(vals) if vals else (0 if zero_if_null else None)
    return out


def _months_of(monthly):
    per = defaultdict(list)
    for (s, m), v in monthly.items():
        per[s].append((m, v))
    return {s: sorted(v) for s, v in per.items()}


def test_owed_energy_balance(spark, small_dir, gaps):
    want = {}
    for s, months in _months_of(_monthly(gaps, True)).items():
        owed = 0
        for m, g in months:
            owed = max(0, owed - g)
            want[(s, m)] = (g, owed)
    got = {(r.subscriber_id, r.month_start): (r.gap_kwh, r.owed_kwh)
           for r in R.owed_energy_balance(spark, small_dir).collect()}
    assert got == want


def test_cumulative_gap_balance(spark, small_dir, gaps):
    want = {}
    for s, months in _months_of(_monthly(gaps, True)).items():
        bal = 0
        for m, g in months:
            bal += g
            want[(s, m)] = (g, bal)
    got = {(r.subscriber_id, r.month_start): (r.gap_kwh, r.balance_kwh)
           for r in R.cumulative_gap_balance(spark, small_dir).collect()}
    assert got == want


def _next_month(m: dt.date) -> dt.date:
    return dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def test_chronic_shortfall(spark, small_dir, gaps):
    want = set()
    for s, months in _months_of(_monthly(gaps, False)).items():
        run = []
        for m, g in months + [(None, None)]:
            neg = g is not None and g < 0
            if neg and run and _next_month(run[-1][0]) == m:
                run.append((m, g))
                continue
            if len(run) >= 3:
                want.add((s, run[0][0], run[-1][0], len(run), sum(x for _, x in run)))
            run = [(m, g)] if neg else []
    got = {tuple(r) for r in R.chronic_shortfall(spark, small_dir).collect()}
    assert got == want


def test_subscriber_yearly_balance(spark, small_dir, gaps):
    acc = defaultdict(lambda: defaultdict(list))
    for g in gaps:
        acc[(g["subscriber_id"], g["reading_date"].year)][g["month_start"]].append(g)
    want = {}
    for key, months in acc.items():
        def total(col, rows):
            vals = [r[col] for r in rows if r[col] is not None]
            return sum(vals) if vals else None
        allrows = [r for rows in months.values() for r in rows]
        short = sum(1 for rows in months.values() if (total("gap_kwh", rows) or 0) < 0)
        want[key] = (len(months), total("received_kwh", allrows), total("contracted_kwh", allrows),
                     total("gap_kwh", allrows), short)
    got = {(r.subscriber_id, r.reading_year): tuple(r)[2:] for r in R.subscriber_yearly_balance(spark, small_dir).collect()}
    assert got == want


def _components(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = [m for m in members if m in parent]
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = Counter(comp.values())
    return {n: (c, size[c]) for n, c in comp.items()}


def test_holder_groups(spark, small_dir):
    import re
    subs = _rows(S.installation_keys(spark, small_dir).join(
        read_table(spark, small_dir, "subscribers").select("subscriber_id", "tax_id"), "subscriber_id"))
    by_key = defaultdict(list)
    for s in subs:
        tax = re.sub(r"[^0-9]", "", s["tax_id"]) if s["tax_id"] is not None else None
        if tax:
            by_key[("t", tax)].append(s["subscriber_id"])
        if s["installation"]:
            by_key[("i", s["installation"])].append(s["subscriber_id"])
    want = _components([s["subscriber_id"] for s in subs], by_key.values())
    got = {r.subscriber_id: (r.group_id, r.group_size) for r in R.holder_groups(spark, small_dir).collect()}
    assert got == want


def test_plant_share_components(spark, small_dir):
    plants = [r.plant_id for r in read_table(spark, small_dir, "plants").collect()]
    by_sub = defaultdict(list)
    for r in read_table(spark, small_dir, "plant_links").collect():
        by_sub[r.subscriber_id].append(r.plant_id)
    want = _components(plants, by_sub.values())
    got = {r.plant_id: (r.component_id, r.component_size)
           for r in R.plant_share_components(spark, small_dir).collect()}
    assert got == want


def test_statement_sample_is_reproducible_and_binomial(spark, small_dir, facts):
    a = Counter(tuple(r) for r in R.statement_sample(spark, small_dir, seed=7).collect())
    b = Counter(tuple(r) for r in R.statement_sample(spark, small_dir, seed=7).collect())
    assert a == b
    n, p = len(facts), 0.01
    k = sum(a.values())
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    cols = ("subscriber_id", "plant_id", "month_start", "reading_date", "installation", "contracted_kwh",
            "monthly_fee", "received_kwh", "gap_kwh", "applied_discount_pct")
    population = Counter(tuple(f[c] for c in cols) for f in facts)
    assert all(population[row] >= c for row, c in a.items())


def test_bernoulli_sample_of_many_equal_rows(spark):
    from meterledger.operators.sketches import SAMPLE_CHUNK, bernoulli_sample
    copies = 5 * SAMPLE_CHUNK + 17
    df = spark.range(copies).selectExpr("1 AS k", "'same' AS v").unionByName(
        spark.range(300).selectExpr("CAST(id AS INT) AS k", "'other' AS v"))
    got = bernoulli_sample(df, 0.5, seed=3)
    n_same = got.where("v = 'same'").count()
    assert abs(n_same - copies / 2) <= 4 * math.sqrt(copies / 4)
    assert got.count() == bernoulli_sample(df, 0.5, seed=3).count()


def _rank_ok(values, got, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = s.index(got) + 1
    hi = n - s[::-1].index(got)
    return min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_approx_received_quantiles(spark, small_dir, facts):
    groups = defaultdict(list)
    for f in facts:
        if f["received_kwh"] is not None:
            groups[(f["plant_id"], f["reading_year"])].append(f["received_kwh"])
    rows = R.approx_received_quantiles(spark, small_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.plant_id, r.reading_year)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_approx_installations_within_five_percent(spark, small_dir, facts):
    exact = defaultdict(set)
    rows_per = Counter()
    for f in facts:
        rows_per[(f["plant_id"], f["month_start"])] += 1
        if f["installation"] is not None:
            exact[(f["plant_id"], f["month_start"])].add(f["installation"])
    for r in R.approx_installations_per_plant_month(spark, small_dir).collect():
        key = (r.plant_id, r.month_start)
        assert r.statement_rows == rows_per[key]
        assert abs(r.approx_installations - len(exact[key])) <= 0.05 * len(exact[key])


def test_heavy_installations(spark, small_dir):
    parsed = _rows(S.parsed_readings(spark, small_dir))
    per = Counter()
    for p in parsed:
        if p["received_kwh"] is not None and p["received_kwh"] > 0:
            per[p["installation"]] += p["received_kwh"]
    total = sum(per.values())
    got = {r.installation: r.share for r in R.heavy_installations(spark, small_dir).collect()}
    assert {i for i, v in per.items() if v / total >= 0.01} <= set(got)
    for i, share in got.items():
        assert per[i] / total >= 0.009 and abs(share - per[i] / total) <= 0.001


def test_top_shortfall_subscribers(spark, small_dir, facts):
    tot = defaultdict(int)
    seen = set()
    for f in facts:
        key = (f["plant_id"], f["reading_year"], f["subscriber_id"])
        if f["gap_kwh"] is not None:
            tot[key] += f["gap_kwh"]
            seen.add(key)
    per = defaultdict(list)
    for (p, y, s), v in tot.items():
        if v < 0:
            per[(p, y)].append((v, s))
    want = {(p, y, i + 1, s, v) for (p, y), lst in per.items() for i, (v, s) in enumerate(sorted(lst)[:10])}
    got = {tuple(r) for r in R.top_shortfall_subscribers(spark, small_dir).collect()}
    assert got == want


def test_readings_upsert_equals_latest_and_is_idempotent(spark, small_dir):
    from meterledger.operators.readings import merge_current_readings
    latest = R.readings_latest_version(spark, small_dir).drop("versions")
    merged = R.readings_upsert(spark, small_dir)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0
    readings = read_table(spark, small_dir, "readings")
    batch = readings.where("loaded_at >= TIMESTAMP_NTZ'2024-01-01 00:00:00'")
    again = merge_current_readings(merged, batch)
    assert again.exceptAll(merged).count() == 0 and again.count() == merged.count()


def test_cancellations_by_plant(spark, small_dir):
    subs = {r.subscriber_id: r for r in read_table(spark, small_dir, "subscribers").collect()}
    plants = {r.plant_id for r in read_table(spark, small_dir, "plants").collect()}
    links = {(r.subscriber_id, r.plant_id) for r in read_table(spark, small_dir, "plant_links").collect()
             if r.plant_id in plants}
    months = [dt.date(y, m, 1) for y in range(2022, 2026) for m in range(1, 13)]
    want = {}
    for p in plants:
        members = [subs[s] for s, q in links if q == p and s in subs]
        for m in months:
            c = sum(1 for s in members if s.status == "CANCELADO" and s.cancelled_on is not None
                    and s.cancelled_on.year == m.year and s.cancelled_on.month == m.month)
            a = sum(1 for s in members if s.signed_on is not None and s.signed_on < m
                    and (s.cancelled_on is None or s.cancelled_on >= m))
            if c or a:
                want[(p, m)] = (c, a)
    got = {(r.plant_id, r.month_start): (r.cancelled, r.active_at_start)
           for r in R.cancellations_by_plant(spark, small_dir).collect()}
    assert got == want


def test_plan_validity_and_change_log(spark, small_dir):
    hist = _rows(read_table(spark, small_dir, "plan_history"))
    groups = defaultdict(list)
    for h in hist:
        groups[(h["plan_id"], h["changed_at"])].append(h)

    def order_key(h):
        return tuple((0, 0) if h[t] is None else (1, h[t])
                     for t in ("contracted_kwh", "monthly_fee", "nominal_discount_pct"))

    per_plan = defaultdict(list)
    for (p, ts), rows in groups.items():
        best = max(rows, key=order_key)
        distinct = len({(r["contracted_kwh"], r["monthly_fee"], r["nominal_discount_pct"]) for r in rows})
        per_plan[p].append((ts, best, distinct))
    want, log = {}, {}
    for p, versions in per_plan.items():
        versions.sort(key=lambda v: v[0])
        for i, (ts, best, n) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(p, ts)] = (nxt, best["contracted_kwh"], best["monthly_fee"], best["nominal_discount_pct"],
                             nxt is None, n)
            if i > 0:
                prev = versions[i - 1][1]
                changed = sum(1 for t in ("contracted_kwh", "monthly_fee", "nominal_discount_pct")
                              if prev[t] != best[t])
                log[(p, ts)] = (versions[i - 1][0], changed)
    got = {(r.plan_id, r.valid_from): tuple(r)[2:] for r in S.plan_validity_intervals(spark, small_dir).collect()}
    assert got == want
    got_log = {(r.plan_id, r.changed_at): (r.previous_changed_at, r.changed_terms)
               for r in S.plan_change_log(spark, small_dir).collect()}
    assert got_log == log


def test_missing_reading_months(spark, small_dir):
    keys = _rows(S.installation_keys(spark, small_dir))
    months = defaultdict(set)
    for r in read_table(spark, small_dir, "readings").select("installation", "reading_date").collect():
        months[r.installation].add(dt.date(r.reading_date.year, r.reading_date.month, 1))
    want = set()
    for k in keys:
        have = months.get(k["installation"]) if k["installation"] is not None else None
        if not have:
            continue
        m = _next_month(min(have))
        while m < max(have):
            if m not in have:
                want.add((k["subscriber_id"], k["installation"], m))
            m = _next_month(m)
    got = {tuple(r) for r in R.missing_reading_months(spark, small_dir).collect()}
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    from meterledger.operators.graph import connected_components
    # Node i shares key i with node i + 1: one chain, labels must travel its length.
    n = 80
    nodes = spark.range(n).selectExpr("id AS node")
    keys = (spark.range(n - 1).selectExpr("id AS node", "CAST(id AS STRING) AS key")
            .unionByName(spark.range(n - 1).selectExpr("id + 1 AS node", "CAST(id AS STRING) AS key")))
    isolated = spark.range(n, n + 3).selectExpr("id AS node")
    got = {r.node: r.component for r in connected_components(nodes.unionByName(isolated), keys).collect()}
    assert got == {**{i: 0 for i in range(n)}, **{i: i for i in range(n, n + 3)}}
