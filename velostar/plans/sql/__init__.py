"""Reference SQL (DuckDB dialect) stating what a query returns.

Each file is one query over the source tables registered as views by their
names (``bike_trips``, ``city_weather``, ``calendar_loaded``,
``station_loaded``). Tests run them beside the Spark jobs and compare the
results; they are written independently of the Spark code.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL text named ``name``."""
    return (files(__package__) / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
