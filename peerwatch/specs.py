"""Reference DuckDB SQL that specifies the expected output of each job with exact results.

The statements are in the `sql` folder of each job's package. They favour clarity over speed and
share no logic with the Spark plans, so tests can compare the two. A `-- uses: a, b` directive
declares other statements that a statement reads as tables, and `{{a}}` inlines the full query of
another statement so it can run on different input. A `-- reads a as b` directive substitutes
statement `a` for `b` in all dependencies.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_TABLE_ALIAS_PATTERN = re.compile(r"^-- reads (\w+) as (\w+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str, statements: dict[str, str]) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by `name`."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(statements[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in direct_deps
                    for cte in _resolve_dependencies(dep, statements)
                ),
                name,
            ]
        )
    )


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query. Each input table must be registered as a view of that name."""
    statements = _load_statements()
    statements = statements | {
        alias: statements[source]
        for source, alias in _TABLE_ALIAS_PATTERN.findall(statements[name])
    }
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in _resolve_dependencies(name, statements)
    )
    expanded_ctes = _INCLUDE_PATTERN.sub(lambda match: build_spec_sql(match[1]), ctes)
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"
