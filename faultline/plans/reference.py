"""Reference SQL of the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
in DuckDB's dialect over the input tables registered as views
under their own names.  The test suite compares every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("faultline.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
