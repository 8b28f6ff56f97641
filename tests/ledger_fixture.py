"""A small hand-made ledger whose statement rows are worked out by hand.

All names, numbers and tax ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from meterledger.sources.tables import SCHEMAS, LedgerTables


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


LOADED = _ts("2024-12-01 00:00:00")

ROWS = {
    "subscribers": [
        (1, "A#1001", "X1", "Sub 1", 10, 1, "ATIVO", _d("2020-01-01"), None),
        (526, "B#1002", "X2", "Sub 526", 20, 1, "ATIVO", _d("2020-01-01"), None),
        (3, "1003", "X3", "Sub 3", 30, 1, "ATIVO", _d("2020-01-01"), None),
        (4, "D#1004", "X4", "Sub 4", 10, 1, "ATIVO", _d("2020-01-01"), None),
        (5, "E#1005", "X5", "Sub 5", 10, 1, "ATIVO", _d("2020-01-01"), None),
        (6, "F#1006", "X6", "Sub 6", 10, None, "ATIVO", _d("2020-01-01"), None),
    ],
    "partners": [(1, "Partner 1")],
    "plants": [(1, "ALPHA", 1, "9001", 100, _d("2020-01-01")), (2, "BETA", 1, "9002", 50, _d("2020-01-01"))],
    "plant_links": [(1, 1), (526, 1), (526, 2), (3, 1), (4, 2), (5, 1), (6, 1)],
    "plans": [(10, 1000, D("800.00"), D("15.00")), (20, 7000, D("5600.00"), D("10.00")),
              (30, 200, D("201.00"), D("5.00"))],
    "plan_history": [
        (10, 1100, D("850.00"), D("12.00"), _ts("2023-02-05 09:00:00")),
        (10, 1150, D("870.00"), D("13.00"), _ts("2023-02-20 09:00:00")),
        (10, 1200, D("900.00"), None, _ts("2023-02-20 09:00:00")),
    ],
    "tariffs": [(1, 2022, 2, D("0.9000")), (1, 2023, 1, D("0.9500")), (1, 2023, 2, D("0.0000")),
                (1, 2024, 1, None)],
    "allowance_overrides": [(526, 7300)],
    "readings": [
        ("1001", _d("2022-12-01"), "500", "0", LOADED, "f1"),
        ("1001", _d("2023-01-01"), "1.234,56", "10,99", LOADED, "f1"),
        ("1001", _d("2023-02-01"), "1.000", None, LOADED, "f1"),
        ("1001", _d("2023-03-01"), None, "", LOADED, "f1"),
        ("1001", _d("2023-07-01"), "900,9", "0,9", LOADED, "f1"),
        ("1001", _d("2024-01-01"), "1.100", "0", LOADED, "f1"),
        ("1001", _d("2024-07-01"), "1.100", "0", LOADED, "f1"),
        ("1002", _d("2023-06-01"), "7.500,00", "0", LOADED, "f1"),
        ("1003", _d("2023-01-01"), "-50,5", ",5", LOADED, "f1"),
        ("1004", _d("2023-01-01"), "100", "0", LOADED, "f1"),
        ("1005", _d("2023-01-01"), "100", "0", LOADED, "f1"),
        ("1006", _d("2023-01-01"), "100", "0", LOADED, "f1"),
    ],
    "generation": [
        ("9001", _d("2022-12-01"), "45.000,50", None, LOADED),
        ("9001", _d("2023-01-01"), None, None, LOADED),
        ("9002", _d("2023-01-01"), "1", None, LOADED),
    ],
}

INSTALLATIONS = ["1001", "1002", "1003", "1004", "1006"]


def ledger(spark) -> LedgerTables:
    return LedgerTables.of(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name])
                                     for name, rows in ROWS.items()})
