"""DuckDB SQL stating what the named queries return, one ``<query>.sql`` file each.

The statements read the layer tables as views under their table names and
serve as independent checks of the Spark implementations.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
