"""Independent SQL reference implementations of the named queries, used to cross-check results with DuckDB.

Each query's reference SQL is in ``sql/<name>.sql`` in the query's package. It favours obvious correctness
over speed, and reads the raw tables and the definitions in ``warehouse/sql/shared_views.sql``. A
statement can include another with ``${package/name}``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def _sql_file(package: str, name: str):
    return files(f"linegauge.{package}") / "sql" / f"{name}.sql"


def _load_sql(package: str, name: str) -> str:
    template = _sql_file(package, name).read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)/(\w+)\}", lambda match: f"({_load_sql(*match.groups())})", template
    )


def cross_check_sql(query: Callable) -> str | None:
    """Return self-contained DuckDB SQL for a named query, or None if the query has no exact expected result."""
    package = query.__module__.split(".")[1]
    if not _sql_file(package, query.__name__).is_file():
        return None
    return f"{_load_sql('warehouse', 'shared_views')}SELECT * FROM (\n{_load_sql(package, query.__name__)})"
