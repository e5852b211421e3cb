"""Export the star schema as a denormalized table for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.plans.facts import MEASURES
from tallystar.plans.star import (
    StarSchema,
    customer,
    order_date,
    place,
    product,
    ship_date,
)
from tallystar.schemas import CUSTOMER, FACT_SALES, PLACE_COLUMNS, PRODUCT, Table
from tallystar.sources.store import Store

_CUSTOMER_COLUMNS = (CUSTOMER.id, *CUSTOMER.attributes)
_PRODUCT_COLUMNS = (PRODUCT.id, *PRODUCT.attributes)
_GEOGRAPHY_COLUMNS = (*PLACE_COLUMNS, "region")

FLAT_SALES = Table(
    "reporting",
    "flat_sales",
    {
        "sale_key": "bigint",
        "order_id": "string",
        "year": "int",
        "month": "int",
        "order_date": "date",
        "ship_date": "date",
        **dict.fromkeys(
            (*_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS, *_GEOGRAPHY_COLUMNS), "string"
        ),
        **{name: FACT_SALES.columns[name] for name in ("ship_mode", *MEASURES)},
    },
    partition_by=("year", "month"),
)


def flatten(star: StarSchema) -> DataFrame:
    """Left join the facts to their dimensions. Attributes are null for unmatched keys."""
    return star.lines(
        order_date("year", "month", "full_date AS order_date"),
        ship_date("full_date AS ship_date"),
        customer(*_CUSTOMER_COLUMNS),
        product(*_PRODUCT_COLUMNS),
        place(*_GEOGRAPHY_COLUMNS),
        how="left",
    ).selectExpr(*FLAT_SALES.columns)


def export_flat(store: Store, star: StarSchema) -> str | None:
    """Overwrite the export and return its root directory, or None if there are no facts.

    The output is Parquet partitioned as `year=.../month=...` and includes facts without a date.
    """
    with store.transaction() as txn:
        txn.replace(FLAT_SALES, flatten(star))
    partition_paths = [
        path for paths in txn.partitions(FLAT_SALES).values() for path in paths
    ]
    return (
        partition_paths[0].rsplit("/", len(FLAT_SALES.partition_by))[0]
        if partition_paths
        else None
    )
