"""Tests for the change feed between two commits, checked against a full-table diff in Python."""

from collections import Counter

from tallystar.jobs import loading
from tallystar.jobs.change_feed import row_changes
from tallystar.queries.scratch import copy_to_scratch_store
from tallystar.queries.warehouse import warehouse_change_report
from tallystar.schemas import FACT_SALES, STAGING_TABLES, STAR_TABLES
from tallystar.sources.extract import Extract
from tests.support import to_multiset, batch_timestamp, facts


def test_merge_change_counts_match_full_table_diff(spark, awkward):
    extract = Extract(spark, awkward)
    store = copy_to_scratch_store(extract, *STAR_TABLES)
    loading.catch_up(store, *map(extract.read, STAGING_TABLES))
    expected = Counter()
    for table in STAR_TABLES:
        old, new = (
            {row[0]: row for row in to_multiset(source.read(table))}
            for source in (extract, store)
        )
        expected[table.name, "inserted"] = len(new.keys() - old.keys())
        expected[table.name, "deleted"] = len(old.keys() - new.keys())
        expected[table.name, "updated"] = sum(
            new.get(key, row) != row for key, row in old.items()
        )
    assert {
        row[:2]: row[2] for row in to_multiset(warehouse_change_report(spark, awkward))
    } == +expected
    assert {change_type for _, change_type in +expected} == {
        "inserted",
        "updated",
        "deleted",
    }


def test_reads_only_rewritten_partitions_and_ignores_unchanged_rows(spark, store):
    with store.transaction() as before:
        before.replace(
            FACT_SALES, facts(spark, {}, {}, {"_loaded_at": batch_timestamp(6)})
        )
    with store.transaction() as after:
        rewritten_df = facts(spark, {}, {"sales": None})
        after.replace_partitions(FACT_SALES, rewritten_df, [batch_timestamp(5).date()])
    changes_df = row_changes(before, after, FACT_SALES)
    assert to_multiset(changes_df, "sale_key", "change", "new.sales") == to_multiset(
        [(2, "updated", None)]
    )
    assert all("2025-01-05" in path for path in changes_df.inputFiles())
