"""Exact money and energy measures of a statement row.

Fees and tariffs stay decimal end to end; nothing passes through floating
point, so rounding is half away from zero on the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.functions._sql import operand

PRICE_TYPE = "DECIMAL(15,2)"


def _guard_zero(kwh: str, strict: bool) -> str:
    """With ``strict``, a zero allowance fails the job; otherwise it gives null."""
    if not strict:
        return ""
    return f"WHEN {kwh} = 0 THEN raise_error('zero contracted kWh in a priced row') "


def unit_price(fee: str, kwh: str, strict: bool = False) -> Column:
    """Fee per contracted kWh, rounded half away from zero to 2 places.

    Null when either input is null or the allowance is 0 (with ``strict``, a
    zero allowance fails the job).
    """
    f, k = operand(fee), operand(kwh)
    return F.expr(f"CASE {_guard_zero(k, strict)}"
                  f"WHEN TRUE THEN CAST(try_divide({f}, {k}) AS {PRICE_TYPE}) END")


def applied_discount_pct(fee: str, kwh: str, tariff: str, strict: bool = False) -> Column:
    """Discount a plan achieves against the utility tariff, in percent.

    With r = 1 - (fee / kwh) / tariff on the unrounded price: 0.00 when the
    tariff is 0; null when tariff, fee or allowance is null or the allowance
    is 0; 0.00 when r < 0; otherwise 100 * r rounded half away from zero to
    2 places.  There is no upper cap.  With ``strict``, a zero allowance
    under a non-zero tariff fails the job.
    """
    f, k, t = operand(fee), operand(kwh), operand(tariff)
    ratio = f"(1 - try_divide({f}, CAST({k} AS DECIMAL(10,0)) * {t}))"
    return F.expr(
        f"CASE WHEN {t} = 0 THEN CAST(0 AS {PRICE_TYPE}) {_guard_zero(k, strict)}"
        f"WHEN {t} IS NULL OR {f} IS NULL OR {k} IS NULL OR {k} = 0 THEN CAST(NULL AS {PRICE_TYPE}) "
        f"WHEN {ratio} < 0 THEN CAST(0 AS {PRICE_TYPE}) "
        f"ELSE CAST(round({ratio} * 100, 2) AS {PRICE_TYPE}) END")


def delivery_gap(received: str, allowance: str) -> Column:
    """Energy received minus the allowance when anything was received, else 0.

    A zero, negative or unknown delivery shows a gap of 0, not a shortfall.
    """
    r, a = operand(received), operand(allowance)
    return F.expr(f"CASE WHEN {r} > 0 THEN {r} - CAST({a} AS BIGINT) ELSE CAST(0 AS BIGINT) END")
