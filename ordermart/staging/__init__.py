"""Parse raw CSV data into the eight typed staging tables."""
