"""Reference SQL for each query, written in DuckDB's dialect against the input tables.

The statements favour clarity over scale, and the tests compare each Spark job's output against them. Each lives
in the ``sql`` folder of its query's package, and a ``{{name}}`` placeholder expands to the shared ``_name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def statement(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: statement(f"_{match[1]}"), template)
