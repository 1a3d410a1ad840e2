"""Reports restated as straightforward DuckDB SQL over the same tables, to check them against.

Each file here is one report. The files in ``shared`` are sub-queries that reports use by name.
"""

import re
from importlib import resources

from lotline.functions.text import WHITE_SPACE

_SQL_FOLDER = resources.files(__name__)


def report_names() -> list[str]:
    """The reports that have SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def plain_sql(name: str) -> str:
    """One self-contained statement for a report, with the shared sub-queries that it needs."""
    shared: dict[str, str] = {}

    def load(file) -> str:
        text = file.read_text(encoding="utf-8")
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text):
            source = _SQL_FOLDER / "shared" / f"{table}.sql"
            if table not in shared and source.is_file():
                shared[table] = load(source)
        return text

    statement = load(_SQL_FOLDER / f"{name}.sql")
    if shared:
        definitions = ",\n".join(
            f"{table} AS MATERIALIZED (\n{text})" for table, text in shared.items()
        )
        statement = f"WITH {definitions}\nSELECT * FROM (\n{statement})"
    return statement.replace(
        "$white_space",
        f"concat({', '.join(f'chr({ord(space)})' for space in WHITE_SPACE)})",
    )
