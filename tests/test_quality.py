"""Data-quality jobs on hand-made subscriber records with odd values.

All ids, names and tax numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from meterledger.operators import quality
from meterledger.sources.tables import SCHEMAS

SIGNED = dt.date(2021, 1, 1)

SUBSCRIBERS = [
    (1, "12345678901#100", "123.456.789-01", "Ana  Silva ", 10, 1, "ATIVO", SIGNED, None),
    (2, "12345678901#100", "12345678901", "ana silva", 10, 1, "ATIVO", SIGNED, None),
    (3, None, None, None, None, None, "CANCELADO", SIGNED, dt.date(2023, 5, 2)),
    (4, "98765432100#", "987", "Bruno", 99, 7, "ATIVO", SIGNED, None),
    (5, "11.222.333/0001-81#20 0", "11.222.333/0001-81", "Firma LTDA", 10, 1, "SUSPENSO", SIGNED, None),
]


def _frames(spark):
    subs = spark.createDataFrame(SUBSCRIBERS, SCHEMAS["subscribers"])
    plans = spark.createDataFrame([(10, 1000, None, None)], SCHEMAS["plans"])
    partners = spark.createDataFrame([(1, "P")], SCHEMAS["partners"])
    return subs, plans, partners


def test_subscribers_validation_codes(spark):
    subs, plans, partners = _frames(spark)
    got = {r.subscriber_id: (r.installation, r.tax_digits, r.problems)
           for r in quality.subscribers_validation(subs, plans, partners).collect()}
    assert got[1] == ("100", "12345678901", ["shared_installation"])
    assert got[2] == ("100", "12345678901", ["shared_installation"])
    assert got[3] == (None, None, ["no_key", "bad_tax_id", "no_plan", "no_partner"])
    assert got[4] == ("", "987", ["empty_installation", "bad_tax_id", "no_plan", "no_partner"])
    # An inner space makes the installation not all digits.
    assert got[5] == ("20 0", "11222333000181", ["not_digits"])


def test_holders_and_conflicts(spark):
    subs, _, _ = _frames(spark)
    holders = {r.tax_digits: tuple(r)[1:] for r in quality.holders_with_many_subscriptions(subs).collect()}
    # Two records of one holder, one installation, both active, one name after normalising.
    assert holders == {"12345678901": (2, 1, 2, 1)}
    conflicts = [tuple(r) for r in quality.installation_conflicts(subs).collect()]
    assert conflicts == [("100", 2, [1, 2], 2)]
