"""Reference SQL definitions of the built-in queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They favor clarity over scalability,
and the tests validate the Spark implementations against them. A ``-- uses: a, b`` line declares
dependencies on other definitions, which are made available as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Map each definition name to a self-contained query over the tables in a data directory."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text()
        for root in search_dirs
        for path in root.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_query(name) for name in sql_by_name}
