"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may have to be broadcast; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 1_000_000


def join_lookup(big: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
                limit_rows: int = BROADCAST_ROW_LIMIT,
                weight: F.Column | None = None) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup when it is small.

    The lookup's size is measured first (one aggregate, one row to the
    driver): its rows, or the sum of ``weight`` per row for lookups holding
    arrays. A lookup above ``limit_rows`` is joined by a regular shuffle,
    where adaptive execution can still split skewed partitions.
    """
    if weight is None:
        size = lookup.limit(limit_rows + 1).count()
    else:
        size = lookup.agg(F.sum(weight + 1).alias("w")).first()["w"] or 0
    if size <= limit_rows:
        return big.join(F.broadcast(lookup), on=on, how=how)
    return big.join(lookup, on=on, how=how)
