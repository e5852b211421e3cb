"""Migrate a star schema that another system has appended to without validation.

The five source tables have the same columns as the target tables, and `_loaded_at` identifies the
load that wrote each row. Any other value may be null, duplicated or too long, and the source
assigns its own surrogate keys.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import in_batches
from tallystar.jobs.checking import KEY_CHECKS
from tallystar.jobs.screening import ValidationResult
from tallystar.jobs.upsert import upsert
from tallystar.operators.frames import union_all
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.merge import find_new_rows, has_non_null_key
from tallystar.operators.ordered import add_row_numbers
from tallystar.plans.star import FOREIGN_KEYS, TableSource
from tallystar.schemas import (
    DIM_DATE,
    DIMENSION_TABLES,
    ENTITIES,
    FACT_SALES,
    LOADED_AT,
    STAR_TABLES,
    Table,
)
from tallystar.session import run_concurrently, materialize
from tallystar.sources.extract import Extract
from tallystar.sources.store import Store, Transaction
from tallystar.sources.write_checks import (
    ConstraintError,
    Violations,
    exceeds_max_length,
    has_null_required_column,
)

log = logging.getLogger(__name__)

REJECTED_BRANCH_ROWS = Table(
    "audit",
    "branch_rows_set_aside",
    {"table_name": "string", "reason": "string", "row": "string"},
)

_KEYED_DIMENSIONS = [table for table in DIMENSION_TABLES if table.unique]


@dataclass(frozen=True)
class BranchExport:
    """The source system's tables, exported as `<prefix><table>.parquet`."""

    extract: Extract
    prefix: str = "branch_"

    def read(self, table: Table) -> DataFrame:
        columns = table.columns | {LOADED_AT: "timestamp_ntz"}
        return self.extract.read(
            replace(table, name=self.prefix + table.name, columns=columns)
        )


class WriteOutcome(NamedTuple):
    """The result of writing one load to one table, and the table's row count afterwards."""

    table: Table
    load: datetime
    violations: Violations
    table_rows: int

    @property
    def accepted(self) -> bool:
        return not any(self.violations[1:])


def merge_branch(txn: Transaction, branch: TableSource) -> int:
    """Merge the branch's dimensions by business key and remap its facts to target surrogate keys.

    Existing rows are never updated. New dimension members are inserted from their latest row. A
    branch key assigned to several members is left unmapped. Invalid rows and facts with unmapped
    keys go to `REJECTED_BRANCH_ROWS`. Facts loaded by an earlier merge are not inserted again.

    Returns:
        The number of facts inserted.
    """
    spark = txn.spark
    valid_rows = {
        table: branch.read(table).filter(_constraint_violation(table).isNull())
        for table in STAR_TABLES
    }
    run_concurrently(
        spark,
        [partial(_insert_new_members, txn, t, valid_rows[t]) for t in DIMENSION_TABLES],
    )

    mapping_tasks = [
        partial(_build_key_mapping, txn, table, valid_rows[table])
        for table in _KEYED_DIMENSIONS
    ]
    target_keys = {
        table.primary_key: F.col(f"_our_{table.primary_key}")
        for table in _KEYED_DIMENSIONS
    }
    joined = materialize(
        lookup(
            valid_rows[FACT_SALES], *run_concurrently(spark, mapping_tasks), how="left"
        )
    )
    is_mapped = has_non_null_key([f"_our_{key}" for key in target_keys])
    remapped = (
        joined.filter(is_mapped)
        .withColumns(target_keys)
        .select(*FACT_SALES.columns)
        .drop("sale_key")
    )
    load_dates = [day for (day,) in remapped.select("load_date").distinct().collect()]
    if txn.folders_of(FACT_SALES, load_dates):
        remapped = remapped.exceptAll(txn.read(FACT_SALES, load_dates).drop("sale_key"))

    invalid_rows = [
        _to_rejected_rows(branch.read(table), table, _constraint_violation(table))
        for table in STAR_TABLES
    ]
    unmapped = joined.filter(~is_mapped).select(*FACT_SALES.columns)
    rejected = union_all(
        [
            *invalid_rows,
            _to_rejected_rows(unmapped, FACT_SALES, F.lit("untranslated_key")),
        ]
    )
    if rejected_count := txn.replace(REJECTED_BRANCH_ROWS, rejected):
        log.warning(
            "%d rows were set aside in %s",
            rejected_count,
            REJECTED_BRANCH_ROWS.full_name,
        )
    return txn.append(FACT_SALES, remapped)


def copy_with_foreign_key_checks(txn: Transaction, branch: TableSource) -> DataFrame:
    """Append all dimension rows, and the facts of each load that has no orphaned foreign keys.

    Each load is validated against the dimensions as of its load time, so a late-arriving key does
    not make it valid. All loads are validated in one pass over the facts.

    Returns:
        One row per `_loaded_at` that has facts, with `fact_rows`, the orphan count for each foreign
        key, and `accepted`.
    """
    dimension_keys = union_all(
        rows.selectExpr(
            f"'{fk.fact_key}' AS name", f"{fk.table.primary_key} AS key", since
        )
        for fk in FOREIGN_KEYS
        for rows, since in (
            (branch.read(fk.table), f"{LOADED_AT} AS since"),
            (txn.read(fk.table), f"TIMESTAMP_NTZ '{datetime.min}' AS since"),
        )
    )
    first_seen = dimension_keys.groupBy("name", "key").agg(
        F.min("since").alias("since")
    )
    facts = branch.read(FACT_SALES)
    fact_keys = facts.unpivot(LOADED_AT, KEY_CHECKS, "name", "key").groupBy(
        LOADED_AT, "name", "key"
    )
    is_orphan = f"key IS NOT NULL AND (since <= {LOADED_AT}) IS NOT TRUE"
    predicates = {"fact_rows": f"name = '{KEY_CHECKS[0]}'"}
    predicates |= {key: f"name = '{key}' AND {is_orphan}" for key in KEY_CHECKS}
    audit = materialize(
        fact_keys.count()
        .join(first_seen, ["name", "key"], "left")
        .groupBy(LOADED_AT)
        .agg(
            *(
                F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
        .withColumn("accepted", F.greatest(*KEY_CHECKS) == 0)
    )
    errors = {
        load[LOADED_AT]: ", ".join(
            f"{load[k]} orphans in {k}" for k in KEY_CHECKS if load[k]
        )
        for load in audit.collect()
    }
    result = ValidationResult.reach(
        errors, {batch: reason for batch, reason in errors.items() if reason}
    )
    rows = {table: branch.read(table).drop(LOADED_AT) for table in DIMENSION_TABLES}
    rows[FACT_SALES] = result.keep_accepted(facts)
    append_tasks = [partial(txn.append, *item, checked=False) for item in rows.items()]
    run_concurrently(txn.spark, append_tasks)
    return audit


def copy_with_constraint_checks(
    store: Store, branch: TableSource
) -> list[WriteOutcome]:
    """Write each load table by table, rejecting any write that violates a constraint.

    Customers and products are upserted by id, and the other tables are appended to.
    """
    spark = store.spark
    collect_tasks = (
        branch.read(table).select(LOADED_AT).distinct().collect for table in STAR_TABLES
    )
    loads_by_table = dict(
        zip(STAR_TABLES, run_concurrently(spark, list(collect_tasks)), strict=True)
    )
    outcomes = []
    for load in sorted({load for loads in loads_by_table.values() for load in loads}):
        writes = [
            (table, load[LOADED_AT])
            for table in STAR_TABLES
            if load in loads_by_table[table]
        ]
        with store.transaction() as txn:
            outcomes += run_concurrently(
                spark, [partial(_write, txn, branch, *w) for w in writes]
            )
    return outcomes


def _write(
    txn: Transaction, branch: TableSource, table: Table, load: datetime
) -> WriteOutcome:
    rows = branch.read(table).filter(in_batches([load])).select(*table.columns)
    try:
        if any(table is entity.dimension for entity in ENTITIES):
            violations = Violations(upsert(txn, table, rows, table.unique))
        else:
            violations = Violations(txn.append(table, rows))
    except ConstraintError as error:
        log.warning("The load of %s is refused: %s", load, error)
        violations = error.violations
    return WriteOutcome(table, load, violations, txn.read(table).count())


def _constraint_violation(table: Table) -> Column:
    violation = F.when(has_null_required_column(table), "null_value").when(
        exceeds_max_length(table), "long_text"
    )
    return (
        violation.when(~has_non_null_key(table.unique), "null_value")
        if table.unique
        else violation
    )


def _to_rejected_rows(rows: DataFrame, table: Table, reason: Column) -> DataFrame:
    audit_rows = rows.select(F.lit(table.name), reason, F.to_json(F.struct("*")))
    return audit_rows.toDF(*REJECTED_BRANCH_ROWS.columns).filter("reason IS NOT NULL")


def _insert_new_members(txn: Transaction, table: Table, rows: DataFrame) -> None:
    business_key = table.unique or (table.primary_key,)
    key_and_scd_cols = (
        table.primary_key,
        *business_key,
        "valid_from",
        "valid_to",
        "is_current",
    )
    attributes = [name for name in table.columns if name not in key_and_scd_cols]
    latest = rows.groupBy(*business_key).agg(
        F.max(F.struct(LOADED_AT, *attributes)).alias("latest")
    )
    latest = materialize(latest.select(*business_key, "latest.*"))
    new_rows = find_new_rows(latest, txn.read(table), business_key)
    if table is not DIM_DATE:
        new_rows = add_row_numbers(
            new_rows, business_key, table.primary_key, txn.last_key(table.primary_key)
        )
    if "is_current" in table.columns:
        new_rows = new_rows.withColumns(
            {"valid_from": F.col(LOADED_AT), "is_current": F.lit(True)}
        )
    txn.append(table, new_rows.drop(LOADED_AT))


def _build_key_mapping(txn: Transaction, table: Table, rows: DataFrame) -> Dimension:
    """Map each branch surrogate key that identifies exactly one member to its target key."""
    key = table.primary_key
    business_key = F.struct(*table.unique).alias("member")
    source_keys = rows.groupBy(key).agg(
        F.min(business_key).alias("member"), F.max(business_key).alias("other")
    )
    target_keys = (
        txn.read(table).groupBy(business_key).agg(F.min(key).alias(f"_our_{key}"))
    )
    matched = lookup(
        materialize(source_keys.filter("member = other")),
        Dimension(target_keys, ["member"]),
    )
    return Dimension(materialize(matched.select(key, f"_our_{key}")), [key])
