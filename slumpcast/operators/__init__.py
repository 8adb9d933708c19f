"""Generic DataFrame transformations for panel data."""
