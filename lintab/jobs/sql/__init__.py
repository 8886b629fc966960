"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``NAME.sql`` file states, over the input tables registered as views
under their own names, what the job ``NAME`` returns.  Tests run it in an
independent engine and compare.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
