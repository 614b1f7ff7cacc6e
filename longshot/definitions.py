"""Reference definitions of the queries, written in DuckDB SQL over the input tables.

Each package keeps its statements in a ``sql`` directory, named after the result they compute.
They favour readability over scalability, and the tests validate the Spark jobs against them.
A ``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Decryption, HTML parsing and ML have none."""
    return name in _files()


def render_definition(name: str) -> str:
    """Return the SQL for ``name`` with all subquery placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{render_definition(match[1])})", template
    )
