"""Reference implementations of the corpus reports in plain DuckDB SQL, used to validate results on the same tables."""

from importlib import resources


def load_corpus_sql(name: str) -> str:
    """Read the SQL statement from ``<name>.sql``."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
