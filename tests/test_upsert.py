"""Tests for upserts by merge key and constraint enforcement on upserts and appends."""

import pytest
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.jobs.upsert import upsert
from tallystar.operators.frames import create_literal_df
from tallystar.schemas import DIM_CUSTOMER, FACT_SALES, Table
from tallystar.sources.write_checks import ConstraintError
from tests.support import to_multiset, batch_timestamp, facts, make_stored_customers

STOCK_TABLE = Table(
    "test", "stock", {"shop": "string", "item": "int", "units": "int", "note": "string"}
)
MERGE_KEYS = ["shop", "item"]
EXISTING_ROWS = [("a", 1, 10, "kept"), ("a", 2, 20, "absent"), (None, 1, 30, "keyless")]


@pytest.fixture
def changes(spark, store):
    with store.transaction() as txn:
        txn.replace(
            STOCK_TABLE, create_literal_df(spark, STOCK_TABLE.ddl, EXISTING_ROWS)
        )
        yield txn


def counts(spark, *rows):
    return create_literal_df(spark, "shop string, item int, units int", rows)


def test_updates_matched_rows_and_inserts_unmatched_rows_with_defaults(spark, changes):
    source_df = counts(spark, ("a", 1, None), ("A", 1, 5), (None, 1, 6), (None, 1, 6))
    assert (
        upsert(changes, STOCK_TABLE, source_df, MERGE_KEYS, {"note": F.lit("new")}) == 4
    )
    inserted = [("A", 1, 5, "new"), (None, 1, 6, "new"), (None, 1, 6, "new")]
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(
        [("a", 1, None, "kept"), *EXISTING_ROWS[1:], *inserted]
    )


def test_key_only_source_inserts_only_unmatched_rows(spark, changes):
    assert (
        upsert(
            changes,
            STOCK_TABLE,
            counts(spark, ("a", 1, 0), ("b", 1, 0)).drop("units"),
            MERGE_KEYS,
        )
        == 2
    )
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(
        [*EXISTING_ROWS, ("b", 1, None, None)]
    )


def test_applies_source_rows_in_sequence_order(spark, changes):
    source_df = counts(
        spark, ("b", 1, 3), ("b", 1, 1), ("b", 1, 2), ("a", 1, 2), ("a", 1, 1)
    )
    insert_defaults = {"note": F.expr("concat('first ', units)")}
    assert (
        upsert(
            changes,
            STOCK_TABLE,
            source_df,
            MERGE_KEYS,
            insert_defaults,
            sequence_by="units",
        )
        == 5
    )
    expected = [("a", 1, 2, "kept"), *EXISTING_ROWS[1:], ("b", 1, 3, "first 1")]
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(expected)


def test_empty_source_is_noop(spark, changes):
    partitions_before = changes.partitions(STOCK_TABLE)
    assert upsert(changes, STOCK_TABLE, counts(spark), MERGE_KEYS) == 0
    assert changes.partitions(STOCK_TABLE) == partitions_before


@pytest.mark.parametrize(
    "alter, reason",
    [
        (lambda df: df.union(df), "more than once"),
        (lambda df: df.drop("item"), "key columns"),
        (lambda df: df.withColumn("colour", F.lit("red")), "no column colour"),
    ],
)
def test_rejects_invalid_source(spark, changes, alter, reason):
    with pytest.raises(RejectedInputError, match=reason):
        upsert(changes, STOCK_TABLE, alter(counts(spark, ("b", 1, 1))), MERGE_KEYS)
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(EXISTING_ROWS)


def test_rejects_null_sequence_value(spark, changes):
    with pytest.raises(RejectedInputError, match="without units"):
        upsert(
            changes,
            STOCK_TABLE,
            counts(spark, ("b", 1, None)),
            MERGE_KEYS,
            sequence_by="units",
        )


@pytest.mark.parametrize(
    "places, reason",
    [
        ((1, 1, 2), "1 values .* more than once"),
        ((3, 2, 1, 2), "1 values .* more than once"),
        ((None, 1, None), "1 values .* more than once"),
        ((1, None, 2), "1 values .* without units"),
    ],
)
def test_rejects_duplicate_or_null_sequence_values_in_superseded_rows(
    spark, changes, places, reason
):
    source_df = counts(
        spark, ("c", 1, 1), *(("b", 1, sequence_value) for sequence_value in places)
    )
    with pytest.raises(RejectedInputError, match=reason):
        upsert(changes, STOCK_TABLE, source_df, MERGE_KEYS, sequence_by="units")
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(EXISTING_ROWS)


def test_preserves_nulls_in_latest_values_and_insert_defaults(spark, changes):
    source_df = counts(spark, ("b", None, 2), ("b", 7, 1), ("c", 7, 2), ("c", None, 1))
    insert_defaults = {"note": F.expr("concat('first ', item)")}
    assert (
        upsert(
            changes,
            STOCK_TABLE,
            source_df,
            ["shop"],
            insert_defaults,
            sequence_by="units",
        )
        == 4
    )
    assert to_multiset(changes.read(STOCK_TABLE)) == to_multiset(
        [*EXISTING_ROWS, ("b", None, 2, "first 7"), ("c", 7, 2, None)]
    )


def test_single_row_upsert_rewrites_one_bucket(spark, changes):
    upsert(
        changes,
        STOCK_TABLE,
        counts(spark, *(("b", n, n) for n in range(200))),
        MERGE_KEYS,
    )
    folders_before = set(changes.folders_of(STOCK_TABLE))
    rows_before = to_multiset(changes.read(STOCK_TABLE))
    upsert(changes, STOCK_TABLE, counts(spark, ("b", 7, 70)), MERGE_KEYS)
    assert (
        len(folders_before) > 4
        and len(folders_before - set(changes.folders_of(STOCK_TABLE))) == 1
    )
    assert to_multiset(changes.read(STOCK_TABLE)) == rows_before - to_multiset(
        [("b", 7, 7, None)]
    ) + to_multiset([("b", 7, 70, None)])


def test_matches_rows_bucketed_by_different_merge_keys(spark, changes):
    upsert(
        changes,
        STOCK_TABLE,
        counts(spark, *(("b", n, n) for n in range(100, 120))),
        MERGE_KEYS,
    )
    upsert(changes, STOCK_TABLE, counts(spark, ("c", 107, 0)), ["item"])
    assert to_multiset(changes.read(STOCK_TABLE).filter("item = 107")) == to_multiset(
        [("c", 107, 0, None)]
    )


def test_single_row_upsert_rewrites_one_partition(spark, changes):
    changes.replace(
        FACT_SALES,
        facts(spark, *({"_loaded_at": batch_timestamp(n)} for n in (1, 2, 3))),
    )
    folders_before = set(changes.folders_of(FACT_SALES))
    update_df = create_literal_df(spark, "sale_key long, quantity int", [(2, 9)])
    upsert(changes, FACT_SALES, update_df, ["sale_key"])
    (rewritten_folder,) = folders_before - set(changes.folders_of(FACT_SALES))
    assert rewritten_folder.endswith("2025-01-02")
    assert to_multiset(changes.read(FACT_SALES), "sale_key", "quantity") == to_multiset(
        [(1, 1), (2, 9), (3, 1)]
    )


@pytest.mark.parametrize("is_upsert", [False, True], ids=["append", "upsert"])
def test_constraint_violation_rejects_entire_write(spark, changes, is_upsert):
    existing_df = make_stored_customers(spark, (1, "C1", "Ann", "", True))
    changes.replace(DIM_CUSTOMER, existing_df)
    source_rows = [
        (None, "a", "x" * 151),
        (1, "b", ""),
        (5, "c", ""),
        (5, "d", ""),
        (6, "e", "x" * 150),
    ]
    source_df = make_stored_customers(spark, *((*row, "", True) for row in source_rows))
    with pytest.raises(
        ConstraintError, match="required value.*its limit.*unique key"
    ) as exc_info:
        if is_upsert:
            upsert(changes, DIM_CUSTOMER, source_df, ["customer_id"])
        else:
            changes.append(DIM_CUSTOMER, source_df)
    assert exc_info.value.violations == (5, 1, 1, 3)
    assert to_multiset(changes.read(DIM_CUSTOMER)) == to_multiset(existing_df)


def test_required_columns_can_be_omitted_on_update_but_not_insert(spark, changes):
    changes.replace(
        DIM_CUSTOMER, make_stored_customers(spark, (1, "C1", "Ann", "", True))
    )
    update_df, insert_df = (
        create_literal_df(
            spark, "customer_id string, segment string", [(customer_id, "Trade")]
        )
        for customer_id in ("C1", "C2")
    )
    assert upsert(changes, DIM_CUSTOMER, update_df, ["customer_id"]) == 1
    with pytest.raises(ConstraintError, match="required value"):
        upsert(changes, DIM_CUSTOMER, insert_df, ["customer_id"])
