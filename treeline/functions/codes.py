"""Country-code rules shared by the report and the fire summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outlines whose code is unassigned ('-99') in the boundary data but which the
# fire files label with these two-letter codes.
ISO_OVERRIDES = {"France": "FR", "Norway": "NO"}
UNASSIGNED_ISO = "-99"
# The fire files write Namibia's code 'NA', which some readers take as missing.
NAMIBIA = "Namibia"
NAMIBIA_CODE = "NA"


def repaired_code(country: str | Column = "country", full_names: str | Column = "full_names") -> Column:
    """The fire row's country code with Namibia's code restored to 'NA'."""
    country = F.col(country) if isinstance(country, str) else country
    names = F.col(full_names) if isinstance(full_names, str) else full_names
    return F.when(names == F.lit(NAMIBIA), F.lit(NAMIBIA_CODE)).otherwise(country)


def repair_fire_country(fires: DataFrame) -> DataFrame:
    """Set ``country`` to 'NA' wherever ``full_names`` is exactly 'Namibia'."""
    return fires.withColumn("country", repaired_code())


def is_valid_code(code: Column) -> Column:
    """Exactly two characters, compared as stored: no trimming or case folding."""
    return F.coalesce(F.length(code) == 2, F.lit(False))


def valid_country_codes(df: DataFrame, column: str = "country") -> DataFrame:
    return df.where(is_valid_code(F.col(column)))


def patched_iso(name: str | Column = "name", iso: str | Column = "iso_a2") -> Column:
    """iso_a2 with the fixed name-to-code overrides applied."""
    name = F.col(name) if isinstance(name, str) else name
    iso = F.col(iso) if isinstance(iso, str) else iso
    expr = iso
    for country, code in ISO_OVERRIDES.items():
        expr = F.when(name == F.lit(country), F.lit(code)).otherwise(expr)
    return expr


def patch_iso_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("iso_a2", patched_iso())


def drop_unassigned_iso(df: DataFrame, column: str = "iso_a2") -> DataFrame:
    """Drop unassigned ('-99') and NULL codes."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(UNASSIGNED_ISO)))
