"""Reference implementations of the jobs in DuckDB SQL over the input tables.

Each definition is a file in the ``sql`` directory next to its job's code and declares its
dependencies in a ``-- uses:`` line. The tests compare every job's output with its definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def definition(name: str, **overrides: str) -> str:
    """Build a self-contained query for a job or relation, with its dependencies as CTEs.

    ``overrides`` maps dependency names to SQL that replaces their definitions.
    """
    ctes = dict(overrides)

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _files()[cte_name].read_text(encoding="utf-8")
            for dependency in " ".join(
                re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
            ).split():
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
