"""DuckDB SQL reference queries for independently validating job results.

Each ``.sql`` file is stored next to the code it validates. The queries favor obvious correctness
over speed, and read the stored tables through views of the same names.
"""

import re
from collections.abc import Set
from functools import cache
from pathlib import Path


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``{{other}}`` with that file's SQL as a subquery."""
    sql = _find_sql_paths()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def list_statement_names() -> Set[str]:
    return _find_sql_paths().keys()


@cache
def _find_sql_paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
