"""DuckDB reference queries for validating job output on small datasets.

The queries live in the ``sql`` directories next to the jobs and read the standard tables by name.
A ``${name}`` placeholder expands to the contents of ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def sql(name: str) -> str:
    """Return the named query with all placeholders expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}", lambda m: f"(\n{sql(m[1])})", _SQL_FILES[name].read_text()
    )
