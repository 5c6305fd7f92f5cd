"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

The statements favour readability over scalability and independently validate the Spark plans.
A statement declares its dependencies with a ``-- uses: a, b`` directive. Transform steps read
from ``batch``, which a ``-- batch: name`` directive redirects to another set of postings.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_BATCH_DIRECTIVE = re.compile(r"^-- batch: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained query with the named statement and its dependencies as CTEs."""
    ctes = {}
    _collect_statement(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_statement(name: str, ctes: dict[str, str]) -> None:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for batch_source in _BATCH_DIRECTIVE.findall(sql):
        _collect_statement(batch_source, ctes)
        ctes["batch"] = f"SELECT * FROM {batch_source}\n"
    for line in _USES_DIRECTIVE.findall(sql):
        for dependency in line.split(", "):
            _collect_statement(dependency, ctes)
    ctes.setdefault(name, sql)
