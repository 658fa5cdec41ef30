"""Plain SQL statements, in DuckDB's dialect, of what the queries return. The tests compare the two.

A statement reads the raw tables by name. If its first line is `-- uses: a, b`, it also reads the results of the
statements `a` and `b`.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str, *further_folders: Path) -> str:
    """The named statement, preceded by all that it uses as common table expressions."""
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        if step in steps:
            return
        paths = [folder / f"{step}.sql" for folder in further_folders]
        text = next(
            (path for path in paths if path.exists()), SQL_DIR / f"{step}.sql"
        ).read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            for used in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
                include(used.strip())
        steps[step] = text

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
        + f"\nSELECT * FROM {name}"
    )
