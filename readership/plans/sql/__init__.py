"""Reference SQL (DuckDB dialect) stating what each deterministic report returns.

Each ``<report>.sql`` file reads the input tables as views named after them
and is used by the test suite to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
