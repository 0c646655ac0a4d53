"""Plain SQL statements of what some reports compute, for cross-checking with DuckDB.

Each ``<report>.sql`` file states one report naively (separate aggregates,
a ranked theta join for as-of lookups) over tables registered as views
under their own names, so it checks the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
