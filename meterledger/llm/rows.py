"""Add helper columns to tables with any columns, and leave out rows without moving the texts where that can be avoided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one broadcast, at about 50 bytes each; more are taken out by a shuffled join.
BROADCAST_ROWS = 1_000_000


def free_names(taken: list[str], *wanted: str) -> list[str]:
    """The ``wanted`` names, with underscores added where a table already has them."""
    known = {name.lower() for name in taken}
    found = []
    for name in wanted:
        while name.lower() in known:
            name += "_"
        found.append(name)
    return found


def without_rows(documents: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``documents`` without the rows that ``dropped`` names by ``id`` and ``text_hash``."""
    own_id, own_hash = free_names(documents.columns, "dropped_id", "dropped_hash")
    named = dropped.select(F.col("id").alias(own_id), F.col("text_hash").alias(own_hash)).distinct().checkpoint()
    if named.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)
    return documents.join(named, documents[id_col].eqNullSafe(F.col(own_id))
                          & (F.xxhash64(documents[text_col]) == F.col(own_hash)), "left_anti")
