"""Load with row-level validation: quarantine invalid records and load the rest."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import total
from tallystar.functions.cells import has_invalid_values, cast_columns
from tallystar.functions.dates import has_invalid_dates
from tallystar.jobs import loading
from tallystar.jobs.screening import BatchSummaries
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.merge import has_non_null_key
from tallystar.plans.dimensions import (
    compute_date_ranges,
    has_key_conflict,
    find_late_arriving_customers,
    summarize_business_keys,
    count_attribute_variants,
)
from tallystar.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    FEEDS,
    LOADED_AT,
    MONEY_TYPE,
    PLACE_COLUMNS,
    PRODUCT,
    Feed,
    Table,
)
from tallystar.session import run_concurrently, materialize
from tallystar.sources.archive import Archive
from tallystar.sources.drops import LOAD_TIME
from tallystar.sources.store import Store

_OUTCOME_KEY = {"drop_date": "date", "file_name": "string", "outcome": "string"}

QUARANTINE = Table(
    "audit",
    "quarantine",
    _OUTCOME_KEY | {"record_id": "bigint", "record_text": "string"},
    partition_by=("drop_date",),
)
OUTCOMES = Table(
    "audit",
    "record_outcomes",
    _OUTCOME_KEY | {"record_count": "bigint", "loaded_sales": MONEY_TYPE},
    partition_by=("drop_date",),
)

_IS_LOADED = "outcome = 'loaded'"


def load_with_quarantine(store: Store, archive: Archive) -> None:
    """Load all drops in an archive in one commit, assigning an outcome to each non-blank record.

    The first applicable outcome is used: `bad_file` (the header is missing a column),
    `invalid_cell`, `unreadable_date`, `bad_key` (null or conflicting ID), `unmatched` (an order
    with an incomplete location or unknown customer) or `loaded`. Rejected records are written to
    `QUARANTINE` with their raw text, and `OUTCOMES` summarizes all records. Reloading a drop
    overwrites its facts and its rows in both tables.
    """
    spark = store.spark
    orders, customers = run_concurrently(
        spark, [partial(_validate_records, archive, feed) for feed in FEEDS]
    )
    valid_customers = customers.filter(_IS_LOADED)
    with store.transaction() as txn:
        orders = _flag_unmatched(orders, valid_customers, txn.read(DIM_CUSTOMER))
        valid_orders = orders.filter(_IS_LOADED)
        updates_by_entity = {
            CUSTOMER: count_attribute_variants(valid_customers, CUSTOMER),
            PRODUCT: count_attribute_variants(valid_orders, PRODUCT),
        }
        loading.load_dimensions(
            txn,
            BatchSummaries(
                valid_orders, compute_date_ranges(valid_orders), updates_by_entity
            ),
        )

        batches = [datetime.combine(day, LOAD_TIME) for day in archive.days]
        records = orders.unionByName(customers, allowMissingColumns=True)
        quarantined_df = records.filter(f"NOT {_IS_LOADED}").select(*QUARANTINE.columns)
        outcomes_df = records.groupBy(*_OUTCOME_KEY).agg(
            F.count("*").alias("record_count"),
            total(F.expr(f"if({_IS_LOADED}, sales, NULL)")).alias("loaded_sales"),
        )
        run_concurrently(
            spark,
            [
                lambda: loading.replace_facts(txn, valid_orders, batches),
                lambda: txn.replace_partitions(
                    QUARANTINE, quarantined_df, archive.days
                ),
                lambda: txn.replace_partitions(OUTCOMES, outcomes_df, archive.days),
            ],
        )


def _validate_records(archive: Archive, feed: Feed) -> DataFrame:
    """Cast a feed's records and assign outcomes from the checks that need only their own file."""
    metadata_cols = ("record_id", "drop_date", "record_text", "header_complete")
    typed_df = archive.cells(feed).select(*metadata_cols, *cast_columns(feed.columns))
    outcome = (
        F.when(~F.col("header_complete"), "bad_file")
        .when(has_invalid_values(feed.columns), "invalid_cell")
        .when(has_invalid_dates(feed.date_columns), "unreadable_date")
        .otherwise("loaded")
    )
    loaded_at = F.expr(f"CAST(concat(drop_date, ' {LOAD_TIME}') AS timestamp_ntz)")
    audit_cols = {
        "file_name": F.lit(feed.file_name),
        "outcome": outcome,
        LOADED_AT: loaded_at,
    }
    # Wrap the join key in a struct for null-safe equality on the ID.
    join_key = F.struct(LOADED_AT, feed.entity.id)
    records = materialize(typed_df.withColumns(audit_cols)).withColumn("_id", join_key)
    invalid_ids = materialize(
        summarize_business_keys(records.filter(_IS_LOADED), feed.entity)
        .filter(has_key_conflict(feed.entity))
        .select(join_key.alias("_id"), F.lit(True).alias("_is_bad"))
    )
    return (
        lookup(records, Dimension(invalid_ids, ["_id"]), how="left")
        .withColumn(
            "outcome", F.expr(f"if({_IS_LOADED} AND _is_bad, 'bad_key', outcome)")
        )
        .drop("_id", "_is_bad")
    )


def _flag_unmatched(
    orders: DataFrame, customers: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    late_customers = materialize(
        find_late_arriving_customers(orders, customers, customer_dim)
    )
    late_lookup = Dimension(
        late_customers.withColumn("is_late", F.lit(True)), [CUSTOMER.id]
    )
    is_known = F.expr(f"is_late IS NULL OR (known_since <= {LOADED_AT}) IS TRUE")
    is_unmatched = F.expr(_IS_LOADED) & ~(
        has_non_null_key([CUSTOMER.id, *PLACE_COLUMNS]) & is_known
    )
    # Only quarantined records need their raw text downstream.
    return materialize(
        lookup(orders, late_lookup, how="left")
        .withColumn(
            "outcome", F.when(is_unmatched, "unmatched").otherwise(F.col("outcome"))
        )
        .withColumn("record_text", F.expr(f"if({_IS_LOADED}, NULL, record_text)"))
        .drop("is_late", "known_since")
    )
