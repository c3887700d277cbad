"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

The tests compare each query with the statement of the same name. A file may begin with
`-- uses: a, b` to declare dependencies on the statements `a` and `b`, which are included as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def build_statement(name: str, **overrides: str) -> str:
    """Build a query's full SQL over views named after the input tables. `overrides` replaces statements by name."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = overrides.get(cte_name) or (
            files(__name__) / f"{cte_name}.sql"
        ).read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
