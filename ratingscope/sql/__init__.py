"""Reference SQL for the queries whose results SQL can state exactly.

Each ``<query>.sql`` file computes, in plain SQL over the tables registered
as views under their own names (``business``, ``review``, ``member``,
``review_lines``, ``business_lines``), what the Spark query of the same name
returns with its default parameters; a file whose name adds a suffix (such as
``_skipping_short_lines``) states the query run with the parameters the
suffix names.  The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reference SQL files, without the ``.sql`` suffix."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
