"""Run DuckDB queries against the input tables.

DuckDB runs in a separate process because it prints pages of leak warnings at interpreter exit
when it shares a process with Spark's streaming callback threads.
"""

from concurrent.futures import ProcessPoolExecutor
from functools import cache
from multiprocessing import get_context
from pathlib import Path
from typing import NamedTuple


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_sql(data_dir: str, *statements: str) -> QueryResult:
    """Run the statements on a new connection with each table registered as a view, and return the last result."""
    return (
        _get_process_pool().submit(_execute_statements, data_dir, statements).result()
    )


@cache
def _get_process_pool() -> ProcessPoolExecutor:
    return ProcessPoolExecutor(1, get_context("spawn"))


def _execute_statements(data_dir: str, statements: tuple[str, ...]) -> QueryResult:
    import duckdb

    with duckdb.connect() as connection:
        views = [
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'"
            for path in Path(data_dir).glob("*.parquet")
        ]
        for statement in [*views, *statements[:-1]]:
            connection.execute(statement)
        relation = connection.sql(statements[-1])
        return QueryResult(list(relation.columns), relation.fetchall())
