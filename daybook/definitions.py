"""Reference definitions of each query's result, written in DuckDB SQL.

The ``sql`` folder of each package holds one file per result. The definitions are deliberately
naive, using dense rows and plain joins, and share no logic with the Spark jobs. They document
the results and serve as the test oracle for the jobs. A file may reference the raw tables and
any other definition by name.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by result name."""
    sql_dirs = (package / "sql" for package in files("daybook").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Build one statement that computes ``name`` from the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        ref
        for ref in _TABLE_REF_PATTERN.findall(definitions()[name])
        if ref in definitions()
    ]
    return list(
        dict.fromkeys(
            [*(dep for ref in direct_deps for dep in _resolve_dependencies(ref)), name]
        )
    )
