"""Reference SQL definitions of the job results.

Each package's ``sql`` folder defines the expected output of its jobs in straightforward DuckDB
SQL that is not optimized for scale. The tests compare the Spark jobs against these definitions.
A first line ``-- uses: a, b`` declares dependencies on other definitions, read as tables.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a standalone query for ``name`` over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
