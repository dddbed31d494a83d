"""Exports for downstream systems: CSV files, sequential IDs and disambiguated song titles."""
