"""Read a folder of Parquet tables exported by another system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystar.schemas import Table


@dataclass(frozen=True)
class Extract:
    """Read-only tables named `<table>.parquet`, or `staging_<table>.parquet` for staging."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        name = f"staging_{table.name}" if table.layer == "staging" else table.name
        return f"{self.folder}/{name}.parquet"

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(self.path(table))
        if not table.generated:
            return df
        return df.selectExpr(
            *(f"{table.generated.get(c, c)} AS {c}" for c in table.columns)
        )
