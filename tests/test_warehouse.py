"""Tests for the warehouse SQL catalog."""

from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.errors import RejectedInputError
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import StarSchema
from tallystar.schemas import FACT_SALES, STAGING_CUSTOMERS, STAR_TABLES
from tallystar.session import session_settings
from tallystar.sources.extract import Extract
from tallystar.sources.store import Store
from tallystar.warehouse import TABLES, Warehouse, copy_tables
from tests.support import to_multiset, batch_timestamp, facts, make_staged_customers

# The skewed join key of each view.
SKEWED_COLUMNS = {
    "monthly_sales": "product_key",
    "customer_ltv": "customer_key",
    "product_performance": "product_key",
}


def read_by_sql_name(warehouse, table):
    return warehouse.spark.sql(f"SELECT * FROM {warehouse.sql_name(table)}")


def test_new_warehouse_has_empty_tables_with_declared_schemas(warehouse):
    warehouse.define()
    for table in TABLES:
        assert read_by_sql_name(warehouse, table).dtypes == list(table.columns.items())
        assert read_by_sql_name(warehouse, table).isEmpty()


def test_catalog_reflects_replaced_appended_and_deleted_rows(spark, warehouse):
    warehouse.define()
    with warehouse.transaction() as txn:
        txn.replace(
            FACT_SALES,
            facts(spark, *({"_loaded_at": batch_timestamp(n)} for n in (1, 2, 3))),
        )
        txn.replace(
            STAGING_CUSTOMERS,
            make_staged_customers(spark, ("C1", "Ann", None, batch_timestamp(1))),
        )
    assert read_by_sql_name(warehouse, FACT_SALES).count() == 3
    assert read_by_sql_name(warehouse, STAGING_CUSTOMERS).count() == 1
    with warehouse.transaction() as txn:
        txn.delete_partitions(FACT_SALES, [date(2025, 1, 1)])
        rerun_df = facts(spark, {"_loaded_at": batch_timestamp(2), "order_id": "rerun"})
        txn.replace_partitions(FACT_SALES, rerun_df, [date(2025, 1, 2)])
        appended_df = facts(
            spark,
            {"sale_key": 4, "_loaded_at": batch_timestamp(3), "order_id": "appended"},
        )
        txn.append(FACT_SALES, appended_df)
        txn.replace(STAGING_CUSTOMERS, make_staged_customers(spark))
    order_ids = to_multiset(read_by_sql_name(warehouse, FACT_SALES), "order_id")
    assert order_ids == to_multiset([("rerun",), ("O1",), ("appended",)])
    assert read_by_sql_name(warehouse, STAGING_CUSTOMERS).isEmpty()


def test_other_session_sees_consistent_partitions_after_crash_at_any_statement(
    spark, warehouse, monkeypatch
):
    reader_session = spark.newSession()
    original_sql = spark.sql

    def replace_three_partitions(order_id):
        with warehouse.transaction() as txn:
            daily_rows = (
                {"_loaded_at": batch_timestamp(n), "order_id": order_id}
                for n in (1, 2, 3)
            )
            txn.replace(FACT_SALES, facts(spark, *daily_rows))

    def make_failing_sql(max_statements):
        statement_counter = count()
        return lambda query: (
            original_sql(query) if next(statement_counter) < max_statements else 1 / 0
        )

    actual = []
    for max_statements in range(3):
        warehouse.expose(FACT_SALES)
        replace_three_partitions("old")
        with monkeypatch.context() as patch, suppress(ZeroDivisionError):
            patch.setattr(spark, "sql", make_failing_sql(max_statements))
            replace_three_partitions("new")
        actual.append(
            to_multiset(
                reader_session.table(warehouse.sql_name(FACT_SALES)), "order_id"
            )
        )
    assert actual == [
        to_multiset([(order_id,)] * 3) for order_id in ("old", "old", "new")
    ]


def test_append_and_reopen_do_not_rewrite_existing_rows(spark, warehouse):
    warehouse.define()
    for key in (1, 2, 3):
        with warehouse.transaction() as txn:
            txn.append(FACT_SALES, facts(spark, {"sale_key": key}))
    Warehouse(spark, warehouse.location, warehouse.prefix).define()
    files = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    rows_written = sum(pq.read_metadata(file).num_rows for file in files)
    assert rows_written == read_by_sql_name(warehouse, FACT_SALES).count() == 3


def test_load_date_filter_prunes_partitions_in_catalog_query(spark, warehouse):
    warehouse.define()
    with warehouse.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {}, {"_loaded_at": batch_timestamp(1)}))
    (file,) = (
        read_by_sql_name(warehouse, FACT_SALES)
        .filter("load_date = '2025-01-01'")
        .inputFiles()
    )
    assert "load_date=2025-01-01" in file


def test_define_syncs_catalog_with_external_commits(spark, warehouse):
    warehouse.define()
    with warehouse.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {}, {"_loaded_at": batch_timestamp(1)}))
    with Store(spark, warehouse.location).transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {"order_id": "elsewhere"}))
    Warehouse(spark, warehouse.location, warehouse.prefix).define()
    assert to_multiset(
        read_by_sql_name(warehouse, FACT_SALES), "order_id"
    ) == to_multiset([("elsewhere",)])


def test_define_rejects_databases_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.define()
    with pytest.raises(RejectedInputError, match="use a prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).define()


def test_location_may_contain_spaces_and_quotes(spark, warehouse, tmp_path):
    special_path_warehouse = Warehouse(
        spark, str(tmp_path / "the shop's data"), warehouse.prefix
    )
    special_path_warehouse.define()
    with special_path_warehouse.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {}))
    assert (
        read_by_sql_name(special_path_warehouse, FACT_SALES).count()
        == special_path_warehouse.read(FACT_SALES).count()
        == 1
    )


def test_reader_sees_committed_facts_without_conflicting_with_writer(spark, warehouse):
    writer = Store(spark, warehouse.location)
    for committed_count in range(4):
        with writer.transaction() as txn:
            txn.append(FACT_SALES, facts(spark, {"sale_key": committed_count}))
            Warehouse(spark, warehouse.location, warehouse.prefix).define()
            assert read_by_sql_name(warehouse, FACT_SALES).count() == committed_count


def test_views_use_aqe_skew_join(spark, warehouse, data_root, as_if_large, capsys):
    warehouse.define()
    copy_tables(Extract(spark, f"{data_root}/sf0.01"), warehouse, STAR_TABLES)
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with session_settings(spark, low_skew_thresholds):
        for view_name, skewed_column in SKEWED_COLUMNS.items():
            view_df = warehouse.view(view_name)
            view_df.collect()
            view_df.explain()
            assert f"Join(skew=true) [{skewed_column}#" in capsys.readouterr().out


def test_exposed_mart_reflects_each_commit(spark, warehouse, awkward):
    star = StarSchema.open(spark, awkward)
    warehouse.expose(MONTHLY_SALES.table)
    for predicate in ("true", "order_date_key < 20230601"):
        mart_df = MONTHLY_SALES.over(
            star.with_table(FACT_SALES, star.facts.filter(predicate))
        )
        with warehouse.transaction() as txn:
            txn.replace(MONTHLY_SALES.table, mart_df)
        assert to_multiset(
            read_by_sql_name(warehouse, MONTHLY_SALES.table), *mart_df.columns
        ) == to_multiset(mart_df)
