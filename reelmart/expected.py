"""Reference DuckDB SQL that defines the expected result of each query.

The statements live in each package's ``sql`` folder and reference a data folder's tables by name.
They favour readability over scalability, and the tests compare the Spark jobs' output against
them.

A ``-- uses: a, b`` directive makes statements ``a`` and ``b`` available as relations. All models
derive from ``source_titles``; ``a on c`` evaluates ``a`` with statement ``c`` as that source and
exposes it as ``a_on_c``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SOURCE_RELATION = "source_titles"


def build_expected_sql(name: str, source: str = _SOURCE_RELATION) -> str:
    """Return the named statement with all its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for dependency in (
            dependency
            for line in _USES_PATTERN.findall(statement)
            for dependency in line.split(", ")
        ):
            if " on " in dependency:
                ctes[dependency.replace(" ", "_")] = build_expected_sql(
                    *dependency.split(" on ")
                )
            elif dependency == _SOURCE_RELATION:
                ctes[dependency] = build_expected_sql(source)
            elif dependency not in ctes:
                add_dependencies(_load_sql_statements()[dependency])
                ctes[dependency] = _load_sql_statements()[dependency]

    add_dependencies(_load_sql_statements()[name])
    ctes["result"] = _load_sql_statements()[name]
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql.strip()}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML results have no SQL equivalent."""
    return name in _load_sql_statements()


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
