"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, with known size and no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
