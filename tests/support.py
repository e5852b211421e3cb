"""Test helpers for building small DataFrames and files and comparing results with DuckDB."""

import csv
import io
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

from tallystar.operators.frames import create_literal_df
from tallystar.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_SALES,
    ORDERS,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
)

PAST_TIMESTAMP = datetime(2020, 1, 1)

# Disable auto-broadcast joins and AQE coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DEFAULT_ORDER = {
    "order_id": "O1",
    "customer_id": "C1",
    "order_date": "2025-01-01",
    "ship_date": "2025-01-03",
    "ship_mode": "Post",
    "product_id": "P1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "sub_category": "Kettles",
    "sales": Decimal("10.00"),
    "quantity": 1,
    "discount": Decimal("0.10"),
    "profit": Decimal("2.00"),
    "city": "Ayton",
    "state": "Beeshire",
    "country": "Ceeland",
    "region": "North",
}
DEFAULT_FACT = {
    "order_id": "O1",
    "order_date_key": 20250101,
    "ship_date_key": 20250103,
    "customer_key": 1,
    "product_key": 1,
    "geo_key": 1,
    **{
        name: DEFAULT_ORDER[name]
        for name in ("ship_mode", "quantity", "sales", "discount", "profit")
    },
}


def batch_timestamp(day, hour=2):
    return datetime(2025, 1, day, hour)


def make_table_df(spark, table, rows):
    """Build a DataFrame with the table's schema from dicts. Missing columns are null."""
    return create_literal_df(
        spark, table.ddl, [[row.get(c) for c in table.columns] for row in rows]
    )


def make_staged_orders(spark, *row_overrides):
    """Build staged orders with one default order line per dict of column overrides."""
    defaults = DEFAULT_ORDER | {
        "_loaded_at": batch_timestamp(5),
        "_source_file": "orders.csv",
    }
    return make_table_df(
        spark, STAGING_ORDERS, [defaults | overrides for overrides in row_overrides]
    )


def make_staged_customers(spark, *rows):
    """Build staged customers from (id, name, segment, batch timestamp) tuples."""
    return create_literal_df(spark, STAGING_CUSTOMERS.ddl, rows)


def make_stored_customers(spark, *rows):
    """Build the customer dimension from (key, id, name, segment, is_current) tuples."""
    rows_with_validity = [(*row[:4], PAST_TIMESTAMP, None, row[4]) for row in rows]
    return create_literal_df(spark, DIM_CUSTOMER.ddl, rows_with_validity)


def facts(spark, *row_overrides):
    """Build sales facts with one default row per dict of column overrides."""
    rows = [
        DEFAULT_FACT | {"sale_key": n, "_loaded_at": batch_timestamp(5)} | overrides
        for n, overrides in enumerate(row_overrides, 1)
    ]
    return make_table_df(
        spark,
        FACT_SALES,
        [row | {"load_date": row["_loaded_at"].date()} for row in rows],
    )


def to_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def write_landing_files(drop_dir, orders=({},), customers=(("C1", "Ann", "Retail"),)):
    """Write a drop's CSV files. Each order is a dict of column overrides; None skips a file."""
    drop_dir.mkdir(parents=True, exist_ok=True)
    if orders is not None:
        rows = [
            ORDERS.columns,
            *((DEFAULT_ORDER | overrides).values() for overrides in orders),
        ]
        (drop_dir / ORDERS.file_name).write_bytes(to_csv_text(rows).encode())
    if customers is not None:
        rows = [CUSTOMERS.columns, *customers]
        (drop_dir / CUSTOMERS.file_name).write_bytes(to_csv_text(rows).encode())
    return str(drop_dir)


def to_multiset(rows, *columns):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == list(columns)
    actual = to_multiset(actual_df)
    expected = to_multiset(rows)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
