"""SQL statements of what some queries return, for checking them with another engine.

Each ``sql/<query>.sql`` file is standard SQL over the input tables (one view
per table, under its name) that states the rows the query of the same name
must return. Tests run them in DuckDB and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every SQL statement shipped with the library."""
    folder = resources.files("lexiflow.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
