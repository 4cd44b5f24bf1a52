"""Reference SQL (DuckDB dialect) stating what a job returns, one ``<job>.sql`` file per job.

The tests compare each job with its SQL over the same tables registered as views.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every job's reference SQL, keyed by job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
