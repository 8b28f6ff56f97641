"""Calendar buckets of a reading date.

Tariffs are set per half-year: semester 1 is January to June, 2 is July to
December.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.functions._sql import operand


def semester_sql(date: str) -> str:
    return f"CASE WHEN month({operand(date)}) BETWEEN 1 AND 6 THEN 1 ELSE 2 END"


def month_start(date: str) -> Column:
    """First day of the date's month, as DATE."""
    return F.expr(f"trunc({operand(date)}, 'MM')")


def next_month_start(date: str) -> Column:
    """First day of the month after the date's month."""
    return F.expr(f"add_months(trunc({operand(date)}, 'MM'), 1)")


def semester(date: str) -> Column:
    """1 for months 1-6, else 2 (INT)."""
    return F.expr(semester_sql(date))


def semester_label(date: str) -> Column:
    """Label such as ``Semestre_1_2023``."""
    d = operand(date)
    return F.expr(f"concat('Semestre_', CAST({semester_sql(date)} AS STRING), '_', "
                  f"CAST(year({d}) AS STRING))")


def month_index(date: str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for calendar-distance windows."""
    d = operand(date)
    return F.expr(f"year({d}) * 12 + month({d}) - 1")


def month_label(date: str) -> Column:
    """Label such as ``2023-03``."""
    return F.expr(f"date_format({operand(date)}, 'yyyy-MM')")
