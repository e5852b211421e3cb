"""Tests for cleanup of the shared scratch space."""

from pathlib import Path

import pytest

from tallystar.session import run_concurrently, materialize, temporary_scratch


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with pytest.raises(ConnectionError), temporary_scratch(spark):
        tables = run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        scratch_files = [
            Path(table.inputFiles()[0].removeprefix("file:")) for table in tables
        ]
        assert all(file.exists() for file in scratch_files)
        raise ConnectionError
    assert not any(file.exists() for file in scratch_files)
    assert existing_df.count() == materialize(spark.range(3)).count() == 3
