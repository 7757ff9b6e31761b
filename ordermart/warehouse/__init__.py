"""Build candidate rows from the staging tables and load them into the star schema."""
