"""Independent SQL reference implementations of the exact corpus queries, for validating results with DuckDB.

Each query's SQL is in ``sql/<name>.sql``. It enumerates every window and compares every overlapping pair, so it is
easy to verify but only suitable for small corpora. It expects ``doc_id`` to be unique and non-null.
"""

from collections.abc import Callable
from importlib.resources import files


def corpus_check_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL over ``documents`` and ``benchmark``, or None if the query needs a model or vocabulary."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
