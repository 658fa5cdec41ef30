"""Reference queries, in DuckDB SQL, for the contents of the live tables after all files have been processed."""

from pathlib import Path

from stopclock.queries import sql


def statement(name: str) -> str:
    """Load the named SQL statement with its dependencies prepended."""
    return sql.load_statement(name, Path(__file__).parent)
