"""The three reporting marts, each defined once and available as a DataFrame or a SQL view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import percent_sql, ratio_sql
from tallystar.operators.grouping import aggregate_by_dimension
from tallystar.plans.star import (
    DimensionJoin,
    StarSchema,
    customer,
    order_date,
    place,
    product,
)
from tallystar.schemas import FACT_SALES, MONEY_TYPE, Table


@dataclass(frozen=True)
class Mart:
    """An aggregate of the facts, inner-joined to dimensions and grouped by `grain`.

    Spark counts distinct orders by first grouping on the grain and the order id, with map-side
    partial aggregation, so even a heavily skewed group is distributed evenly across partitions.

    Attributes:
        links: The dimensions to join. If one supplies every grain column, it comes last.
        grain: Grouping column names mapped to their SQL types.
        totals: SQL aggregate expressions, keyed by alias.
        measures: The remaining columns, as (name, SQL type, expression over the totals).
    """

    name: str
    links: tuple[DimensionJoin, ...]
    grain: dict[str, str]
    totals: dict[str, str]
    measures: tuple[tuple[str, str, str], ...]
    partition_by: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        """The table in which the mart is stored for reporting tools."""
        columns = self.grain | {name: data_type for name, data_type, _ in self.measures}
        return Table("reporting", self.name, columns, self.partition_by)

    def over(self, star: StarSchema) -> DataFrame:
        """Build the mart from a star schema."""
        totals = [F.expr(f"{sql} AS {name}") for name, sql in self.totals.items()]
        *other_joins, last_join = self.links
        if last_join.columns == tuple(self.grain):
            return self.finish(
                aggregate_by_dimension(
                    star.lines(*other_joins), star.dimension(last_join), *totals
                )
            )
        return self.finish(star.lines(*self.links).groupBy(*self.grain).agg(*totals))

    def finish(self, totals: DataFrame) -> DataFrame:
        """Compute the mart's output columns from the aggregated totals."""
        return totals.selectExpr(*self._columns)

    def view_text(self, database: str) -> str:
        """Return the SQL query that builds the mart from the star schema in `database`."""
        grain = ", ".join(self.grain)
        totals = ", ".join(f"{sql} AS {name}" for name, sql in self.totals.items())
        joins = " ".join(_build_join_sql(join, database) for join in self.links)
        return (
            f"WITH totals AS (SELECT {grain}, {totals} "
            f"FROM {database}.{FACT_SALES.name} {joins} GROUP BY {grain}) "
            f"SELECT {', '.join(self._columns)} FROM totals"
        )

    @property
    def _columns(self) -> list[str]:
        measures = (
            f"CAST({sql} AS {data_type}) AS {name}"
            for name, data_type, sql in self.measures
        )
        return [*self.grain, *measures]


def _build_join_sql(join: DimensionJoin, database: str) -> str:
    where_clause = " WHERE is_current" if join.current_only else ""
    subquery = f"SELECT {', '.join(join.selection)} FROM {database}.{join.table.name}{where_clause}"
    return f"JOIN ({subquery}) USING ({join.fact_key})"


_VOLUME_TOTALS = {
    "orders": "count(DISTINCT order_id)",
    "units": "sum(quantity)",
    "revenue": "sum(sales)",
    "earnings": "sum(profit)",
}
_DISCOUNT_TOTALS = {
    "discount_sum": "sum(discount)",
    "discount_count": "count(discount)",
}
_SALES_MEASURES = (
    ("units_sold", "bigint", "units"),
    ("total_revenue", MONEY_TYPE, "revenue"),
    ("total_profit", MONEY_TYPE, "earnings"),
    ("avg_discount", "decimal(38,4)", ratio_sql("discount_sum", "discount_count", 4)),
    ("profit_margin_pct", MONEY_TYPE, percent_sql("earnings", "revenue")),
)

MONTHLY_SALES = Mart(
    "monthly_sales",
    links=(
        order_date("year", "month", "month_name"),
        product("category"),
        place("region"),
    ),
    grain={
        "year": "int",
        "month": "int",
        "month_name": "string",
        "category": "string",
        "region": "string",
    },
    totals=_VOLUME_TOTALS | _DISCOUNT_TOTALS,
    measures=(("orders_count", "bigint", "orders"), *_SALES_MEASURES),
    partition_by=("year", "month"),
)

CUSTOMER_LTV = Mart(
    "customer_ltv",
    links=(
        order_date("full_date"),
        customer("customer_id", "customer_name", "segment", current_only=True),
    ),
    grain={"customer_id": "string", "customer_name": "string", "segment": "string"},
    totals=_VOLUME_TOTALS
    | {"first_day": "min(full_date)", "last_day": "max(full_date)"},
    measures=(
        ("total_orders", "bigint", "orders"),
        ("total_units", "bigint", "units"),
        ("lifetime_revenue", MONEY_TYPE, "revenue"),
        ("lifetime_profit", MONEY_TYPE, "earnings"),
        ("first_order_date", "date", "first_day"),
        ("last_order_date", "date", "last_day"),
        ("customer_tenure_days", "int", "datediff(last_day, first_day)"),
    ),
)

# Grouped by name, not by id, so a product that was listed under several ids is one row.
PRODUCT_PERFORMANCE = Mart(
    "product_performance",
    links=(product("category", "sub_category", "product_name", current_only=True),),
    grain={"category": "string", "sub_category": "string", "product_name": "string"},
    totals=_VOLUME_TOTALS | _DISCOUNT_TOTALS,
    measures=(("order_count", "bigint", "orders"), *_SALES_MEASURES),
)

MARTS = (MONTHLY_SALES, CUSTOMER_LTV, PRODUCT_PERFORMANCE)


def query_marts(star: StarSchema, sql: str) -> DataFrame:
    """Run a SQL query after registering the marts it references as temporary views."""
    for mart in MARTS:
        # Planning a mart over large dimensions already triggers Spark jobs, so skip unused marts.
        if mart.name in sql.lower():
            mart.over(star).createOrReplaceTempView(mart.name)
    return star.facts.sparkSession.sql(sql)
