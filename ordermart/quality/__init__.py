"""Data quality: completeness, uniqueness, validity, consistency and timeliness."""
