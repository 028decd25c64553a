"""DuckDB SQL stating what some queries return, used as independent tests.

Each ``<query>.sql`` file in this folder reads the input tables as views
named after them and returns the query's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """SQL text by query name."""
    folder = resources.files(__name__)
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
