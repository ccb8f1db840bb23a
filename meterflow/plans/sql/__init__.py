"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file reads the input tables as views named ``site_reference``,
``meter_readings``, ``late_readings`` and ``live_readings``, and computes the
rows of the job of the same name. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
