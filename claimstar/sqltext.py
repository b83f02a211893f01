"""Reference SQL queries for the jobs, written for DuckDB over the source tables.

Each query lives in the ``sql`` folder of its job's package. It documents the expected result without
the details of distributed execution, and the tests compare the job's output against it.
"""

import re
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the query ``name``, inlining each ``{{other}}`` placeholder as a subquery."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(paths)}")
    statement = paths[0].read_text(encoding="utf-8").strip()
    return _SUBQUERY_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])}\n)", statement)
