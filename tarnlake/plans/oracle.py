"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file is an independent statement of a query's
result over the source tables registered as views under their own names;
tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources

NAMES = ["latest_delivery", "cursor_watermarks", "conform_integers", "dim_plan", "audit_staging", "dq_null_pair", "staging_profile", "reporting_cutoff"]


def load(name: str) -> str:
    return resources.files("tarnlake.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in NAMES}
