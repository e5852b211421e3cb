"""Tests for database sync, using a database embedded in the Spark process."""

import pytest
from tallystar.plans.marts import MARTS
from tallystar.queries.database import sync_to_database
from tallystar.schemas import STAR_TABLES
from tests.support import facts


def test_sync_row_counts_reconcile(spark, data_root):
    report = sync_to_database(spark, f"{data_root}/sf0.001").collect()
    assert len(report) == len(STAR_TABLES) + len(MARTS)
    assert all(
        0 < row.source_rows == row.sent_rows == row.database_rows for row in report
    )
