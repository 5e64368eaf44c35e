"""Reference SQL, in the DuckDB dialect, stating what some of the batch queries return.

Tests run it over the same extracts (registered as views named product_extract,
order_header_extract and order_line_extract) and compare the Spark results with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
