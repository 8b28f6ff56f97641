"""Column expressions shared by all jobs.

Each helper takes column names or Spark SQL expressions (as text) and
returns one ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation with no Python on the executors.  Composing
the expression as SQL text costs a single call into the JVM per helper,
which keeps planning fast for jobs with many derived columns.
"""

from meterledger.functions.calendar import (
    month_index,
    month_label,
    month_start,
    next_month_start,
    semester,
    semester_label,
)
from meterledger.functions.keys import installation_key, normalized_name, tax_digits
from meterledger.functions.kwh import kwh_sql, parse_kwh, received_kwh, sum_kwh
from meterledger.functions.money import applied_discount_pct, delivery_gap, unit_price

__all__ = [
    "installation_key", "tax_digits", "normalized_name", "parse_kwh", "kwh_sql", "received_kwh", "sum_kwh",
    "month_start", "month_index", "next_month_start", "semester", "semester_label", "month_label",
    "unit_price", "applied_discount_pct", "delivery_gap",
]
