"""Validate constraints on a star schema's current data, regardless of how it was loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import union_all
from tallystar.operators.merge import has_non_null_key
from tallystar.plans.star import StarSchema
from tallystar.schemas import STAR_TABLES, Table
from tallystar.sources.write_checks import exceeds_max_length, has_null_required_column


def check_constraints(star: StarSchema) -> DataFrame:
    """Return the `violating_rows` count and `passed` flag for each table and constraint.

    `not_null` covers the primary and business keys, though a location's business key may contain
    nulls. `primary_key` and `business_key` count all rows with a duplicated key, and
    `text_length` counts rows with a string that exceeds its length limit.
    """
    violations_df = union_all(
        counts_df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table in STAR_TABLES
        for counts_df in _count_violations(table, star.read(table))
    )
    return violations_df.withColumn("passed", F.col("violating_rows") == 0)


def _count_violations(table: Table, df: DataFrame) -> list[DataFrame]:
    # Only one version of an ID may be current. The date dimension's business key is its date.
    business_key = table.unique or table.required
    count_dfs = [
        df.agg(
            F.count_if(has_null_required_column(table)).alias("not_null"),
            F.count_if(exceeds_max_length(table)).alias("text_length"),
        ),
        _count_duplicate_key_rows(df, [table.primary_key]).toDF("primary_key"),
    ]
    if business_key:
        current_df = df.filter("is_current") if "is_current" in table.columns else df
        count_dfs.append(
            _count_duplicate_key_rows(current_df, business_key).toDF("business_key")
        )
    return [
        wide_df.unpivot([], wide_df.columns, "constraint_name", "violating_rows")
        for wide_df in count_dfs
    ]


def _count_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicates_df = (
        df.filter(has_non_null_key(keys)).groupBy(*keys).count().filter("count > 1")
    )
    return duplicates_df.selectExpr("coalesce(sum(count), 0)")
