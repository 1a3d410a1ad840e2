"""Fixtures for the corpus operator tests."""

import threading

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture
def checkpointed(monkeypatch) -> list[DataFrame]:
    """Record the DataFrames checkpointed by the test thread, as their plans are truncated from a result's lineage."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    test_thread = threading.current_thread()

    def record_checkpoint(df: DataFrame) -> DataFrame:
        if threading.current_thread() is test_thread:
            checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return checkpointed_dfs
