"""Load the DuckDB SQL reference implementation of each query.

The reference SQL favors readability over scalability, and the tests compare the Spark jobs
against it. Each file is named after its query and stored in a ``sql`` directory next to it. An
``-- include: <path>`` line expands to the shared common table expressions in that file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_duckdb_sql(query: Callable) -> str | None:
    """Return the SQL for ``query``, or None if absent. It expects views named after the tables."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"(?m)^-- include: (\S+)$",
        lambda match: _expand_includes(_PACKAGE_DIR / match[1]),
        text,
    )
