"""End-to-end tests for CLI commands in typical operator workflows."""

import pytest

from tallystar.cli import main
from tallystar.queries.database import trial_database
from tallystar.schemas import FACT_SALES
from tallystar.sources.store import Store
from tallystar.streaming.orders import WEEKLY_REVENUE
from tests.support import to_multiset, make_staged_orders, write_landing_files


@pytest.fixture
def command(warehouse, capsys):
    """Provide a CLI runner that targets the test warehouse and returns (exit code, stdout)."""

    def run(name, *args):
        exit_code = main(
            [name, warehouse.location, *map(str, args), "--prefix", warehouse.prefix]
        )
        return exit_code, capsys.readouterr().out

    return run


@pytest.fixture
def landing(tmp_path):
    write_landing_files(tmp_path / "landing" / "2025-01-05")
    # Synthetic data with a deliberately malformed sales amount.
    write_landing_files(tmp_path / "landing" / "2025-01-06", [{}, {"sales": "12,50"}])
    return tmp_path / "landing"


def test_load_query_publish_and_withdraw(spark, warehouse, command, landing, tmp_path):
    assert (
        command("load", landing / "2025-01-05", "--loaded-at", "2025-01-05 02:00")[0]
        == 0
    )
    assert command("check")[0] == 0
    assert "customer_ltv" in command("publish")[1]
    assert (
        "Ann"
        in command("sql", f"SELECT * FROM {warehouse.prefix}reporting.customer_ltv")[1]
    )
    assert spark.read.parquet(command("export")[1].strip()).count() == 1
    with trial_database(spark) as database:
        assert "dwh.fact_sales" in command("sync", database.url)[1]
        replica = Store(spark, str(tmp_path / "copy"))
        main(
            ["init", replica.location, "--prefix", "copy_", "--database", database.url]
        )
        assert to_multiset(replica.read(FACT_SALES)) == to_multiset(
            warehouse.read(FACT_SALES)
        )
    assert command("withdraw", "2025-01-05")[0] == 0
    assert command("check")[0] == 1
    assert "fact_sales" in command("retired", "--keep", 1)[1]


@pytest.mark.parametrize(
    "name, code, rows", [("backfill", 1, 1), ("watch", 1, 1), ("quarantine", 0, 2)]
)
def test_ingestion_commands_handle_malformed_drop(
    warehouse, command, landing, name, code, rows
):
    assert command(name, landing)[0] == code
    query = f"SELECT total_revenue FROM {warehouse.prefix}datamart.monthly_sales"
    assert f"{10 * rows}.00" in command("sql", query)[1]


def test_validate_reports_invalid_value(spark, landing, capsys):
    assert main(["validate", str(landing), "--until", "2025-01-05"]) == 0
    assert main(["validate", str(landing)]) == 1
    assert "12,50" in capsys.readouterr().out


def test_init_from_extract_and_catch_up(warehouse, command, awkward):
    assert command("init", "--extract", awkward)[0] == 0
    initial_partition_count = len(warehouse.snapshot().partitions(FACT_SALES))
    assert command("catch-up", awkward)[0] == 1
    assert len(warehouse.snapshot().partitions(FACT_SALES)) > initial_partition_count


def test_keep_history_creates_new_version_for_renamed_customer(
    warehouse, command, tmp_path
):
    for day, name in ((5, "Ann"), (6, "Anne")):
        write_landing_files(
            tmp_path / "landing" / f"2025-01-0{day}", customers=[("C1", name, "Retail")]
        )
    assert command("init", "--keep-history")[0] == 0
    assert command("backfill", tmp_path / "landing")[0] == 0
    assert warehouse.read(FACT_SALES).select("customer_key").distinct().count() == 2


def test_report_includes_streamed_orders(spark, command, landing, tmp_path):
    input_dir, weekly_dir, report_dir = (
        str(tmp_path / name) for name in ("inbox", "weekly", "result")
    )
    make_staged_orders(spark, {"order_id": "O2"}).write.parquet(input_dir)
    command("load", landing / "2025-01-05")
    assert command("stream", "fact-load", input_dir)[0] == 0
    assert (
        command("stream", "weekly-revenue", input_dir, "--output", weekly_dir)[0] == 0
    )
    assert command("report", "top-customers", "--output", report_dir)[0] == 0
    assert to_multiset(
        spark.read.parquet(report_dir), "customer_name", "total_orders"
    ) == to_multiset([("Ann", 2)])
    assert Store(spark, weekly_dir).read(WEEKLY_REVENUE).count() == 1


def test_duplicate_load_appears_in_diff_and_can_be_removed(warehouse, command, landing):
    for day in ("2025-01-05", "2025-01-06"):
        command("load", landing / "2025-01-05", "--loaded-at", day)
    assert "|fact_sales|inserted|1" in command("diff")[1]
    assert command("remove-reloads")[0] == 0
    assert warehouse.read(FACT_SALES).count() == 1


def test_sync_fails_for_uninitialized_warehouse(command, caplog):
    # Placeholder JDBC URL; no connection is attempted.
    assert command("sync", "jdbc:unused")[0] == 1
    assert "Nothing has been loaded" in caplog.text


def test_watch_continues_after_drop_fails_foreign_key_check(
    warehouse, command, tmp_path
):
    write_landing_files(
        tmp_path / "landing" / "2025-01-05", [{}, {"ship_date": "2024-12-31"}]
    )
    write_landing_files(tmp_path / "landing" / "2025-01-06")
    assert command("watch", tmp_path / "landing", "--gate", "foreign-keys")[0] == 1
    assert [str(row.load_date) for row in warehouse.read(FACT_SALES).collect()] == [
        "2025-01-06"
    ]


def test_saved_models_score_customer_added_after_training(
    spark, command, awkward, tmp_path
):
    prediction_columns = {"clusters": "cluster_id", "repeat-purchases": "score"}
    command("init", "--extract", awkward)
    for model_name in prediction_columns:
        assert command("train", model_name, tmp_path / model_name)[0] == 0
    order_line = {"customer_id": "new", "product_id": "new"}
    command(
        "load",
        write_landing_files(tmp_path / "drop", [order_line], [("new", "Nu", "")]),
    )
    for model_name, column in prediction_columns.items():
        output_dir = tmp_path / f"scored {model_name}"
        assert (
            command("score", model_name, tmp_path / model_name, "--output", output_dir)[
                0
            ]
            == 0
        )
        assert (
            spark.read.parquet(str(output_dir))
            .filter("customer_id = 'new'")
            .first()[column]
            >= 0
        )


def test_orphan_repair_and_compaction_preserve_fact_count(warehouse, command, awkward):
    command("init", "--extract", awkward)
    assert command("correct", awkward)[0] == 1
    assert "Added" in command("consolidate", awkward, "--table-prefix", "branch_")[1]
    fact_count = warehouse.read(FACT_SALES).count()
    assert command("repair-orphans")[0] == command("compact")[0] == 0
    assert warehouse.read(FACT_SALES).count() == fact_count
    assert {
        len(data_dirs)
        for data_dirs in warehouse.snapshot().partitions(FACT_SALES).values()
    } == {1}
