"""Tests for atomic transactions on stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.operators.frames import create_literal_df
from tallystar.queries.warehouse import atomic_warehouse_commit
from tallystar.schemas import FACT_SALES, STAR_TABLES, Table
from tallystar.sources.files import FileSystem
from tallystar.sources.store import ConcurrentWriteError, Store
from tests.support import to_multiset, batch_timestamp, facts

NOTES_TABLE = Table("test", "notes", {"id": "bigint", "text": "string"})
COPIES_TABLE = Table("test", "copies", NOTES_TABLE.columns)


def make_notes_df(spark, *rows):
    return create_literal_df(spark, NOTES_TABLE.ddl, rows)


@pytest.fixture
def filled(spark, store):
    with store.transaction() as txn:
        txn.replace(NOTES_TABLE, make_notes_df(spark, (1, "old")))
    return store


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(FACT_SALES).dtypes == list(FACT_SALES.columns.items())
    assert store.read(FACT_SALES).isEmpty()


def test_transaction_is_atomic_for_readers(spark, filled):
    pre_commit_df = filled.read(NOTES_TABLE)
    reader = Store(spark, filled.location)
    with filled.transaction() as txn:
        txn.replace(NOTES_TABLE, txn.read(NOTES_TABLE).withColumn("text", F.lit("new")))
        txn.replace(COPIES_TABLE, txn.read(NOTES_TABLE))
        assert (
            to_multiset(reader.read(NOTES_TABLE)),
            to_multiset(reader.read(COPIES_TABLE)),
        ) == (to_multiset([(1, "old")]), to_multiset([]))
    assert (
        to_multiset(reader.read(NOTES_TABLE))
        == to_multiset(reader.read(COPIES_TABLE))
        == to_multiset([(1, "new")])
    )
    assert to_multiset(pre_commit_df) == to_multiset([(1, "old")])


def test_failed_write_rolls_back_transaction(spark, filled):
    failing_expr = F.expr("if(id = 7, raise_error('disk'), '')")
    failing_df = spark.range(8, numPartitions=4).withColumn("text", failing_expr)
    with pytest.raises(Exception, match="disk"), filled.transaction() as txn:
        txn.replace(COPIES_TABLE, make_notes_df(spark, (2, "written")))
        txn.replace(NOTES_TABLE, failing_df)
    reopened_store = Store(spark, filled.location)
    assert to_multiset(reopened_store.read(NOTES_TABLE)) == to_multiset([(1, "old")])
    assert reopened_store.read(COPIES_TABLE).isEmpty()


def test_crash_before_commit_preserves_existing_rows(spark, filled, monkeypatch):
    def crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(FileSystem, "rename", crash)
        with filled.transaction() as txn:
            txn.replace(NOTES_TABLE, make_notes_df(spark, (2, "lost")))
    reopened_store = Store(spark, filled.location)
    with reopened_store.transaction() as txn:
        txn.append(NOTES_TABLE, make_notes_df(spark, (3, "later")))
    assert to_multiset(reopened_store.read(NOTES_TABLE)) == to_multiset(
        [(1, "old"), (3, "later")]
    )


def test_second_concurrent_commit_fails(spark, filled):
    with pytest.raises(ConcurrentWriteError), filled.transaction() as slow_txn:
        slow_txn.replace(NOTES_TABLE, make_notes_df(spark, (2, "slow")))
        with Store(spark, filled.location).transaction() as fast_txn:
            fast_txn.replace(NOTES_TABLE, make_notes_df(spark, (3, "fast")))
    assert to_multiset(filled.read(NOTES_TABLE)) == to_multiset([(3, "fast")])


def test_append_matches_columns_by_name_and_returns_row_count(spark, filled):
    with filled.transaction() as txn:
        reordered_df = create_literal_df(spark, "text string, id int", [("x", 2)] * 2)
        assert txn.append(NOTES_TABLE, reordered_df) == 2
        assert txn.append(NOTES_TABLE, spark.range(3, 4)) == 1
    assert to_multiset(filled.read(NOTES_TABLE)) == to_multiset(
        [(1, "old"), (2, "x"), (2, "x"), (3, None)]
    )


def test_empty_append_does_not_create_new_version(spark, filled):
    version_before = filled.snapshot().version
    with filled.transaction() as txn:
        assert txn.append(NOTES_TABLE, make_notes_df(spark)) == 0
    assert filled.snapshot().version == version_before


def test_append_rejects_unknown_column(spark, filled):
    with pytest.raises(
        RejectedInputError, match="no column colour"
    ), filled.transaction() as txn:
        txn.append(NOTES_TABLE, spark.range(1).withColumn("colour", F.lit("red")))


def test_partitions_are_replaced_and_deleted_without_rewriting_others(spark, store):
    load_dates = [date(2025, 1, n) for n in (1, 2, 3, 4)]
    with store.transaction() as txn:
        txn.replace(
            FACT_SALES,
            facts(spark, *({"_loaded_at": batch_timestamp(d.day)} for d in load_dates)),
        )
    files_before = store.read(FACT_SALES, load_dates[:1]).inputFiles()
    with store.transaction() as txn:
        rerun_df = facts(
            spark, {"_loaded_at": batch_timestamp(2, hour=23), "order_id": "rerun"}
        )
        txn.replace_partitions(FACT_SALES, rerun_df, load_dates[1:3])
        txn.delete_partitions(FACT_SALES, load_dates[3:])
        txn.delete_partitions(FACT_SALES, load_dates[3:])
    actual = to_multiset(store.read(FACT_SALES), "load_date", "order_id")
    assert actual == to_multiset([(load_dates[0], "O1"), (load_dates[1], "rerun")])
    assert store.read(FACT_SALES, load_dates[:1]).inputFiles() == files_before


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(
        RejectedInputError, match="2025-01-05"
    ), store.transaction() as txn:
        txn.replace_partitions(FACT_SALES, facts(spark, {}), [date(2025, 1, 6)])


def test_surrogate_keys_are_unique_and_never_reused(spark, store):
    with store.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {"sale_key": 2**40}))
        txn.replace(
            FACT_SALES, facts(spark, *[{}] * 50).drop("sale_key").repartition(5)
        )
    keys = {row.sale_key for row in store.read(FACT_SALES).collect()}
    assert len(keys) == 50 and min(keys) > 2**40
    assert store.snapshot().last_key("sale_key") == max(keys)


def test_retired_folders_exclude_retained_versions_and_uncommitted_writes(
    spark, filled
):
    (original_folder,) = filled.snapshot().partitions(NOTES_TABLE)[""]
    with filled.transaction() as txn:
        txn.replace(NOTES_TABLE, make_notes_df(spark, (2, "new")))
        assert filled.retired_folders(keep_versions=1) == []
    assert filled.retired_folders(keep_versions=2) == []
    assert filled.retired_folders(keep_versions=1) == [original_folder]
    assert Path(original_folder.removeprefix("file:")).exists()


def test_readers_see_previous_snapshot_until_merge_commits(spark, awkward):
    rows = atomic_warehouse_commit(spark, awkward).collect()
    stats = {
        (row.table_name, row.moment): (row.row_count, row.checksum) for row in rows
    }
    for table in STAR_TABLES:
        assert (
            stats[table.name, "before"]
            == stats[table.name, "during"]
            != stats[table.name, "after"]
        )
