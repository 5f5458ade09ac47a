"""Reference SQL specifications for the jobs that produce exact results.

The statements live in the ``sql`` directory next to the code they describe. They target DuckDB and
favor clarity over scalability. The tests compare the Spark jobs' output against their results.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("whatif.operators", "whatif.plans", "whatif.streaming")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
        if entry.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def list_specification_names() -> list[str]:
    """Return all statement names, sorted. A job's statement is named after its function."""
    return sorted(_load_sql_statements())


def build_specification_query(name: str) -> str:
    """Build a single query over the input tables for the named statement.

    Statements may reference each other as tables. These dependencies are included as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
