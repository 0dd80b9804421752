"""Readers and writers for the tables the jobs consume and produce."""
from treeline.sources.tables import (
    BOX_SCHEMA, COUNTRY_SCHEMA, FIRE_SCHEMA, GT_SCHEMA, LOG_SCHEMA, SCANLINE_SCHEMA,
    load_country_outlines, read_fire_csv, read_fire_years, read_granule_listing, read_manifest_text, read_outline_features, read_table,
)

__all__ = [
    "BOX_SCHEMA", "COUNTRY_SCHEMA", "FIRE_SCHEMA", "GT_SCHEMA", "LOG_SCHEMA", "SCANLINE_SCHEMA",
    "load_country_outlines", "read_fire_csv", "read_fire_years", "read_granule_listing",
    "read_manifest_text", "read_outline_features", "read_table",
]
