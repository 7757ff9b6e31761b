"""End-to-end pipelines that chain staging, warehouse loading and quality monitoring."""
