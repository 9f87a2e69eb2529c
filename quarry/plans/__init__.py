"""Ready-made analyses composed from the operators.

Each module holds pure DataFrame functions (taking the raw tables) and
``*_job(spark, data_dir)`` functions that load the tables from a folder and
run them.  Reference SQL for a job, where one can state its result, is kept
as ``sql/<job>.sql`` beside the code and used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text (DuckDB dialect, tables as views) that states what job ``name`` returns."""
    return resources.files("quarry.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("quarry.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
