"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most so many rows; otherwise joins shuffle both sides."""
    return F.broadcast(df) if df.count() <= rows else df
