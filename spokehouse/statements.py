"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps its statements in ``sql/<name>.sql``. They are written for clarity rather than
scale and share no code with the Spark jobs, so the tests use them to cross-check job output.
Leading ``-- uses: a, b`` lines declare the other statements that a statement reads as tables. With
``-- uses: more.a``, the table ``more_a`` is statement ``a`` evaluated over alternative sources: the
statements ``more_trips`` and ``more_weather``.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_SQL_FILES)


def render_statement(name: str) -> str:
    """Render a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if "." in cte_name:
            prefix, base_name = cte_name.split(".")
            add_cte(f"{prefix}_trips")
            add_cte(f"{prefix}_weather")
            ctes[f"{prefix}_{base_name}"] = (
                f"WITH trips_clean AS (FROM {prefix}_trips),"
                f" weather_clean AS (FROM {prefix}_weather)\nFROM ({render_statement(base_name)})"
            )
            return
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        while sql.startswith(_USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
