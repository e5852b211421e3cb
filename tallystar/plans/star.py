"""The star schema: the fact table and its joins to the dimensions."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.lookup import Dimension, lookup
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    Table,
)
from tallystar.sources.extract import Extract


class TableSource(Protocol):
    """Anything that tables can be read from, such as an extract or a snapshot of a store."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class DimensionJoin:
    """A fact table foreign key and the SQL expressions to select from its dimension."""

    fact_key: str
    table: Table
    columns: tuple[str, ...]
    current_only: bool = False

    @property
    def selection(self) -> tuple[str, ...]:
        return (f"{self.table.primary_key} AS {self.fact_key}", *self.columns)

    @property
    def flag(self) -> str:
        return f"has_{'current_' if self.current_only else ''}{self.fact_key}"

    def as_flag(self) -> DimensionJoin:
        """Return a copy of this join that selects only the `flag` column, true for matched rows."""
        return replace(self, columns=(f"true AS {self.flag}",))


def order_date(*columns: str) -> DimensionJoin:
    return DimensionJoin("order_date_key", DIM_DATE, columns)


def ship_date(*columns: str) -> DimensionJoin:
    return DimensionJoin("ship_date_key", DIM_DATE, columns)


def customer(*columns: str, current_only: bool = False) -> DimensionJoin:
    return DimensionJoin("customer_key", DIM_CUSTOMER, columns, current_only)


def product(*columns: str, current_only: bool = False) -> DimensionJoin:
    return DimensionJoin("product_key", DIM_PRODUCT, columns, current_only)


def place(*columns: str) -> DimensionJoin:
    return DimensionJoin("geo_key", DIM_GEOGRAPHY, columns)


FOREIGN_KEYS = (order_date(), ship_date(), customer(), product(), place())


@dataclass(frozen=True)
class StarSchema:
    """Storage-independent access to the five star schema tables."""

    source: TableSource
    substitutes: dict[Table, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Open a star schema from a directory of exported Parquet tables."""
        return cls(Extract(spark, data_dir))

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_SALES)

    def read(self, table: Table) -> DataFrame:
        return (
            self.substitutes[table]
            if table in self.substitutes
            else self.source.read(table)
        )

    def with_table(self, table: Table, df: DataFrame) -> StarSchema:
        """Return a copy of this star schema with `table` overridden by `df`."""
        return StarSchema(self.source, {**self.substitutes, table: df})

    def dimension(self, join: DimensionJoin) -> Dimension:
        dimension_df = self.read(join.table)
        if join.current_only:
            dimension_df = dimension_df.filter("is_current")
        return Dimension(dimension_df.selectExpr(*join.selection), [join.fact_key])

    def lines(self, *joins: DimensionJoin, how: str = "inner") -> DataFrame:
        """Join the facts to the given dimensions, by default keeping only rows that match them all."""
        facts_df = self.facts
        primary_key = (
            FACT_SALES.primary_key
            if FACT_SALES.primary_key in facts_df.columns
            else None
        )
        return lookup(
            facts_df, *map(self.dimension, joins), how=how, spread_by=primary_key
        )
