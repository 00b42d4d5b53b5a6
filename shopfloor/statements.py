"""Reference SQL for the jobs' results, in the DuckDB dialect.

Each package stores its statements in its ``sql`` directory, one file per job, named after the job.
They define what a job computes without regard to scale, and the tests compare job output against
them. A ``$name`` placeholder in a file expands to the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job has reference SQL, which exists for deterministic results."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return a job's fully expanded SQL, which queries views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
