"""Column expressions: geodesy, country codes, time parsing and geometry tests."""
