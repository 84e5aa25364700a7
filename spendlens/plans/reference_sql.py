"""Reference SQL for the jobs: each ``sql/<job>.sql`` states in plain SQL what the
job of that name returns, over views named after the staged tables
(``naics_extract``, ``psc_extract``, ``subawards``). The tests run these
statements on an embedded engine and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL statement."""
    folder = resources.files("spendlens.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
