"""Word lists and window hashes as Spark SQL columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of words made of digits, a-z and all characters beyond ASCII.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    every = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(every)  # lower() is faster


def split_words(text: Column, separators: str) -> Column:
    """Words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def window_hashes(hashes: str, size: int) -> str:
    """SQL for the hashes of every ``size`` consecutive elements of the array column ``hashes``."""
    count = f"greatest(size({hashes}) - {size - 1}, 0)"
    out = f"slice({hashes}, 1, {count})"
    for k in range(1, size):
        out = f"zip_with({out}, slice({hashes}, {k + 1}, {count}), (a, b) -> xxhash64(a, b))"
    return out
