"""Tests for fact table repairs and for merging a branch's star schema."""

from collections import Counter
from itertools import groupby

from tallystar.functions.dates import in_batches
from tallystar.jobs import repairs, takeover
from tallystar.jobs.takeover import BranchExport
from tallystar.queries.branch import constrained_writes
from tallystar.queries.scratch import copy_to_scratch_store
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    STAGING_ORDERS,
    STAR_TABLES,
    MAX_STRING_LENGTHS,
)
from tallystar.sources.extract import Extract
from tests.support import to_multiset, batch_timestamp, facts


def simulate_writes(table, rows):
    def get_unique_keys(row):
        key_values = [
            (key, *map(row.get, key))
            for key in ((table.primary_key,), table.unique)
            if key
        ]
        return [key_value for key_value in key_values if None not in key_value]

    def exceeds_max_length(row):
        return any(
            len(row.get(name) or "") > limit
            for name, limit in MAX_STRING_LENGTHS.items()
        )

    stored_rows = []
    sorted_rows = sorted(
        (row.asDict() for row in rows), key=lambda row: row["_loaded_at"]
    )
    for loaded_at, group in groupby(sorted_rows, key=lambda row: row["_loaded_at"]):
        batch, retained_rows = list(group), stored_rows
        if table in (DIM_CUSTOMER, DIM_PRODUCT):
            (business_key,) = table.unique
            retained_rows = [
                row
                for row in stored_rows
                if row[business_key] not in {new_row[business_key] for new_row in batch}
            ]
        key_counts = Counter(
            key for row in batch + retained_rows for key in get_unique_keys(row)
        )
        violation_counts = (
            sum(
                None in map(row.get, (table.primary_key, *table.required))
                for row in batch
            ),
            sum(map(exceeds_max_length, batch)),
            sum(
                any(key_counts[key] > 1 for key in get_unique_keys(row))
                for row in batch
            ),
        )
        stored_rows = stored_rows if any(violation_counts) else retained_rows + batch
        yield table.name, loaded_at, len(batch), *violation_counts, not any(
            violation_counts
        ), len(stored_rows)


def test_constrained_writes_match_python_simulation(spark, awkward):
    branch = BranchExport(Extract(spark, awkward))
    expected = [
        row for t in STAR_TABLES for row in simulate_writes(t, branch.read(t).collect())
    ]
    assert {row[-2] for row in expected} == {True, False}
    assert to_multiset(constrained_writes(spark, awkward)) == to_multiset(expected)


def test_branch_merge_is_idempotent(spark, awkward):
    extract = Extract(spark, awkward)
    store = copy_to_scratch_store(extract, *STAR_TABLES)
    inserted_counts = []
    for _ in range(2):
        with store.transaction() as txn:
            inserted_counts.append(takeover.merge_branch(txn, BranchExport(extract)))
    assert inserted_counts[0] > 0 and inserted_counts[1] == 0
    assert all(txn.folders_of(t) == txn.base.folders_of(t) for t in STAR_TABLES)
    reasons = to_multiset(store.read(takeover.REJECTED_BRANCH_ROWS), "reason").keys()
    assert reasons == {("null_value",), ("long_text",), ("untranslated_key",)}


def test_order_corrections_match_for_bulk_and_overlapping_incremental_loads(
    spark, awkward
):
    extract = Extract(spark, awkward)
    orders = extract.read(STAGING_ORDERS)
    batches = sorted(loaded_at for (loaded_at,) in to_multiset(orders, "_loaded_at"))
    results = []
    for batch_groups in ([batches], [batches[:3], batches[2:]]):
        store = copy_to_scratch_store(extract, FACT_SALES)
        for batch_group in batch_groups:
            with store.transaction() as txn:
                repairs.replace_orders(
                    txn, orders.filter(in_batches(batch_group)), extract
                )
        assert set(to_multiset(store.read(FACT_SALES), "sale_key").values()) == {1}
        results.append(to_multiset(store.read(FACT_SALES).drop("sale_key")))
    assert results[0] == results[1]


def test_orphan_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, store
):
    orphan = {
        "customer_key": None,
        "ship_date_key": 20250230,
        "_loaded_at": batch_timestamp(6),
    }
    with store.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {"order_date_key": 10101}, orphan))
    unaffected_dirs = store.snapshot().folders_of(
        FACT_SALES, [batch_timestamp(5).date()]
    )
    for _ in range(2):
        with store.transaction() as txn:
            repairs.repair_orphaned_facts(txn)
    assert store.snapshot().version == 2
    assert (
        store.snapshot().folders_of(FACT_SALES, [batch_timestamp(5).date()])
        == unaffected_dirs
    )
    repaired = to_multiset(store.read(FACT_SALES), "customer_key", "ship_date_key")
    assert repaired == to_multiset([(1, 20250103), (2, None)])
    assert to_multiset(store.read(DIM_DATE), "date_key") == to_multiset(
        [(10101,), (20250101,), (20250103,)]
    )
    assert to_multiset(
        store.read(DIM_CUSTOMER), "segment", "is_current"
    ) == to_multiset([("Unknown", True)] * 2)
