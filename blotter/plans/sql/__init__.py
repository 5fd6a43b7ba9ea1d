"""Reference SQL (DuckDB dialect) stating what some queries return, one ``.sql`` file per query.

The files are checks of the Spark jobs: tests run them in DuckDB over the
same tables, registered as views under their table names, and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
