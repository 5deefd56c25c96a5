"""Reference DuckDB SQL for the queries, used to validate the Spark results independently.

A statement references the input tables by name. It can also reference other statements as tables
by declaring them as dependencies on its first line: ``-- uses: a, b``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Return a self-contained ``SELECT`` with its dependencies included as CTEs."""
    cte_bodies: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line, _, rest = sql.partition("\n")
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                collect_ctes(dependency.strip())
            sql = rest
        cte_bodies.setdefault(cte_name, sql)

    collect_ctes(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
