"""Streaming jobs for staging, warehouse loading and data quality.

Each job stores its tables and checkpoint under `output_dir`. When restarted with the same
directory, it processes only new files, with exactly-once results even after an interruption.
Exports can correct orders that are years old, so no job uses a watermark or drops late data.
"""
