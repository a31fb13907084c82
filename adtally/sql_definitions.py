"""Reference DuckDB SQL that defines each query's expected results for tests.

The statements live in the ``sql`` directory next to each query's code. They favour clarity over
performance, and no job runs them. ``${name}`` expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_files())


def build_sql_query(name: str) -> str:
    """Expand a statement into a self-contained query over views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{build_sql_query(match[1])})", template
    )
