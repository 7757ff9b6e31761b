"""Schemas, keys and constraints for the staging and warehouse tables."""
