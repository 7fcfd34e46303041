"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The queries are written independently of the Spark code so that tests can compare the two. They
expect the input tables as views and a UTC session. A ``-- uses: a, b as c`` directive in a file
exposes the result of ``a.sql`` as the CTE ``a``, and that of ``b.sql`` as ``c``.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Build a self-contained query for ``<name>.sql``, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_sql_steps(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str, alias: str) -> dict[str, str]:
    """Map CTE aliases to SQL for a file and its transitive dependencies, dependencies first."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dep_name, dep_alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            ctes |= _resolve_sql_steps(dep_name, dep_alias or dep_name)
    return ctes | {alias: sql}
