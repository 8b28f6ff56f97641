"""Parsing of the utility's pt-BR kWh text into whole kWh.

The utility writes ``.`` between thousands and ``,`` before the fraction.
Statements count whole kWh per column, so the fraction is cut off (not
rounded) before the columns are added: ``0,9`` + ``0,9`` is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.functions._sql import operand


def kwh_sql(text: str, strict: bool = False) -> str:
    """SQL text of ``parse_kwh``."""
    whole = f"trim(substring_index(replace(coalesce({operand(text)}, '0'), '.', ''), ',', 1))"
    if strict:
        # The cast raises when the digits exceed 64 bits; junk raises below.
        value = f"CAST({whole} AS BIGINT)"
        other = f"raise_error(concat('invalid kWh text: ', coalesce({operand(text)}, 'NULL')))"
    else:
        value = f"try_cast({whole} AS BIGINT)"
        other = "NULL"
    # The common case (a signed run of digits) is tested first, so most
    # values cost one pattern match.
    return (f"CAST(CASE WHEN {whole} RLIKE '^[+-]?[0-9]+\\\\z' THEN {value} "
            f"WHEN {whole} RLIKE '^[+-]?\\\\z' THEN CAST(0 AS BIGINT) "
            f"ELSE {other} END AS BIGINT)")


def parse_kwh(text: str, strict: bool = False) -> Column:
    """Whole kWh spelled by a pt-BR text, as BIGINT.

    Null counts as ``'0'``; every ``.`` is removed; what precedes the first
    ``,`` is kept and trimmed of spaces.  Empty text or a lone sign is 0; an
    optionally signed run of ASCII digits is its value; anything else, or a
    value beyond 64 bits, is null.  ``'1.234,56'`` is 1234, ``'12.5'`` is
    125, ``'-1.234,9'`` is -1234, ``',5'`` is 0, ``'N/D'`` is null.
    With ``strict=True`` invalid text fails the job instead, naming the text.
    """
    return F.expr(kwh_sql(text, strict))


def sum_kwh(column: str | Column) -> Column:
    """Sum of whole kWh as BIGINT; null where the total is beyond 64 bits.

    Adding up decimals lets single readings near the 64-bit limit pass
    without stopping a report.
    """
    value = F.col(column) if isinstance(column, str) else column
    return F.sum(value.cast("decimal(38,0)")).try_cast("bigint")


def received_kwh(offpeak: str = "offpeak_text", peak: str = "peak_text") -> Column:
    """Off-peak plus peak whole kWh; null when either text is invalid."""
    return F.expr(f"try_add({kwh_sql(offpeak)}, {kwh_sql(peak)})")
