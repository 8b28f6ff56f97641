"""Keys derived from subscriber records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.functions._sql import operand

# The composite key holds "<tax number>#<installation>".  The installation is
# at most this many characters taken after the first '#'.
INSTALLATION_WIDTH = 99


def installation_key_sql(composite_key: str) -> str:
    k = operand(composite_key)
    return f"replace(substr({k}, instr({k}, '#') + 1, {INSTALLATION_WIDTH}), '#', '')"


def installation_key(composite_key: str) -> Column:
    """Installation number inside a composite key.

    Takes up to 99 characters after the first ``#`` (from the start when
    there is none) and drops any further ``#``: ``1#2#3`` gives ``23``,
    ``x#`` gives the empty text, ``abc`` gives ``abc``, null stays null.
    Spaces and case are kept, because matching to readings is exact.
    """
    return F.expr(installation_key_sql(composite_key))


def tax_digits(tax_id: str) -> Column:
    """Tax number with every character other than 0-9 removed (null stays null)."""
    return F.expr(f"regexp_replace({operand(tax_id)}, '[^0-9]', '')")


def normalized_name(name: str) -> Column:
    """Name trimmed, with inner runs of spaces collapsed and lower-cased."""
    return F.expr(f"lower(regexp_replace(trim({operand(name)}), ' {{2,}}', ' '))")
