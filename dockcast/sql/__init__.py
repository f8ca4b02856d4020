"""Expected-result SQL: for each report with an exact answer, a DuckDB statement
over the stored tables (as views under their names) stating that answer.

Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Report name -> SQL, one ``<name>.sql`` file each in this package."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
