"""Independent DuckDB SQL reference implementations of the queries, used by the tests to verify their results.

A file with a ``-- uses: a, b`` header can read the results of ``a.sql`` and ``b.sql`` as
tables; ``c as a`` substitutes ``c.sql`` for ``a.sql`` in all later references. Statements omit
load timestamp columns.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], file_stem: str, cte_name: str) -> None:
    if cte_name in ctes:
        return
    sql = files(__name__).joinpath(f"{file_stem}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", line):
            _add_cte(ctes, dependency, alias or dependency)
    ctes[cte_name] = sql
