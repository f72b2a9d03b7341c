"""Reference SQL statements, in the DuckDB dialect, that define each query's expected result.

Each package has one file per query in its `sql` directory, and the tests compare the two results. A file
that starts with `-- uses: a, b` can reference the results of `a.sql` and `b.sql` by those names.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL statement in the library, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def read_statement(path: Path) -> str:
    """Read the statement in `path`, prepending its dependencies as common table expressions."""
    sql = path.read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        name.strip() for name in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{get_statement(name)}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def get_statement(name: str) -> str:
    """Return the statement called `name`, ready to run against views named after the input tables."""
    return read_statement(statement_files()[name])
