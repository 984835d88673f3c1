"""DuckDB SQL reference implementations of the jobs, over the tables in a data directory.

The tests compare each job with the SQL file of the same name. A file's first line may declare
dependencies as ``-- uses: a, b``; those files are included as common table expressions.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    paths = files(__name__).iterdir()
    return sorted(
        path.name.removesuffix(".sql") for path in paths if path.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
