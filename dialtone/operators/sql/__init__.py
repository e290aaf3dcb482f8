"""Reference SQL (DuckDB dialect) stating what a query returns, over views
named after the tables.  Tests compare each query with its statement."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
