"""Ready-made jobs: each function takes a Spark session and the folder holding
the raw tables and returns the job's result as a DataFrame.

Some jobs also ship an equivalent SQL statement (``<name>.sql`` beside the
code) that states what the job returns over the raw tables; it serves as an
independent check of the DataFrame plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns, read from ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
