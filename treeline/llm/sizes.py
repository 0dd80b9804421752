"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few dozen bytes each: some tens of megabytes at most.
BROADCAST_ROWS = 500_000


def small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if its counted rows allow it; otherwise joins shuffle both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
