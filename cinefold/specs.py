"""Reference SQL queries that specify the expected output of the jobs.

Most jobs have a `sql/<job name>.sql` file next to them, written for DuckDB with clarity in mind
rather than scale. The tests compare each job's output against it. A query can declare dependencies
on other queries with lines of the form `-- uses: first, second AS table`. The `AS` form shadows an
input table with a query; the original table remains available as `main.table`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)", re.MULTILINE)


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether the named job has a SQL spec."""
    return name in _find_spec_files()


def load_spec(name: str) -> str:
    """Return a job's query with dependencies inlined as CTEs. It expects a view per input table."""
    query = _find_spec_files()[name].read_text(encoding="utf-8")
    dependencies = [
        dep.split(" AS ")
        for line in _USES_PATTERN.findall(query)
        for dep in line.split(", ")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_spec(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
