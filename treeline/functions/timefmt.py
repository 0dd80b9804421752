"""Acquisition-time parsing for fire rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def acquired_at(acq_date: str = "acq_date", acq_time: str = "acq_time") -> Column:
    """UTC acquisition timestamp from ``YYYY-MM-DD`` and ``HHMM``.

    The time is left-padded with zeros to four digits ('45' is 00:45). Any
    part that does not parse gives NULL instead of failing the job.
    """
    t = F.lpad(F.trim(F.col(acq_time)), 4, "0")
    ok = F.col(acq_time).rlike(r"^\s*\d{1,4}\s*$")
    text = F.concat(F.col(acq_date), F.lit(" "), t)
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HHmm"))
    return F.when(ok, ts)


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)
