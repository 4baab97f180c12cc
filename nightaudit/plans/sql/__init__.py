"""DuckDB SQL reference implementations of the Spark queries with the same names.

The statements favor clarity over speed, and the tests compare the Spark results against them.
Each statement references tables by name and lists any other statements it depends on in a
``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build an executable query for the named statement, with its dependencies as CTEs."""
    sql_by_name, deps, pending = {}, {}, [name]
    while pending:
        cte = pending.pop()
        sql_by_name[cte] = (
            files(__name__).joinpath(f"{cte}.sql").read_text(encoding="utf-8")
        )
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[cte], re.MULTILINE)
        deps[cte] = uses_match[1].split(", ") if uses_match else []
        pending += deps[cte]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
