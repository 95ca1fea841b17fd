"""Reference implementations in plain DuckDB SQL, used to validate query results.

Each file in ``sql`` is named after the result it computes and can reference the wiki tables and
the other files by name.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_names() -> list[str]:
    """Return the sorted names of all SQL definitions, including shared subqueries."""
    return sorted(_load_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_definitions()[name])
        if table in _load_definitions()
    ]
    return list(
        dict.fromkeys(
            [dep for table in direct_deps for dep in _resolve_dependencies(table)]
            + [name]
        )
    )
