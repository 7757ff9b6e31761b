"""Build and parse warehouse load ids.

An export's first load uses the export name as its id. Each redelivery with changed rows is a
revision: `2025-01-08+1`, `2025-01-08+2`. Quarantined rows that are recovered after a load are
merged as `replay of 2025-01-08`. All of these belong to the export and are rolled back together.
"""

import re

_LOAD_ID = re.compile(
    r"(?:replay of )?(?P<export>.*?)(?:\+(?P<revision>\d+))?", re.DOTALL
)


def make_revision_id(export_name: str, revision: int) -> str:
    """Return the load id for a zero-based revision of an export."""
    return (
        f"{export_name}+{revision}" if revision or "+" in export_name else export_name
    )


def make_replay_id(load_id: str) -> str:
    """Return the load id for the replay that follows a load."""
    return f"replay of {load_id}"


def export_of(load_id: str) -> str:
    """Extract the export name from a load id."""
    return _LOAD_ID.fullmatch(load_id)["export"]


def parse_revision(load_id: str) -> int:
    """Extract the revision number from a load id, defaulting to 0."""
    return int(_LOAD_ID.fullmatch(load_id)["revision"] or 0)
