"""Reference SQL definitions of the jobs.

Each job has a ``.sql`` file next to its code that defines the expected result as a simple DuckDB
query over the input tables. Jobs never run this SQL; tests compare their output against it. In
these files, ``{{name}}`` includes the contents of ``name.sql``.
"""

import re
from pathlib import Path

DEFINITIONS = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_definition(name: str) -> str:
    """Load the named SQL definition, expanding its includes recursively."""
    sql = DEFINITIONS[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_definition(match[1]), sql)
