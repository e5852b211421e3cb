"""Schema and partitioning definitions for the staging and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

LOADED_AT = "_loaded_at"
PLACE_COLUMNS = ("city", "state", "country")
MONEY_TYPE = "decimal(38,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: schema, partitioning and constraints.

    Attributes:
        layer: The warehouse layer that the table belongs to; maps to a SQL database.
        name: The table's name within its layer.
        columns: Mapping of column name to SQL type, in schema order.
        partition_by: Date or integer partition columns. Partitions can be overwritten individually.
        generated: Mapping of column name to SQL expression, for columns computed on every write.
        primary_key: The column that identifies a row. If set, appends and upserts enforce it along
            with `required`, `unique` and `MAX_STRING_LENGTHS`.
        required: Additional columns that must not be null.
        unique: Columns that form an additional unique key. Rows with a null in the key are exempt.
        surrogate_keys: Columns whose high-water mark is tracked so that keys are never reused.
        identity: The surrogate key that is auto-generated when rows are written without it.
    """

    layer: str
    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    generated: dict[str, str] = field(default_factory=dict)
    primary_key: str | None = None
    surrogate_keys: tuple[str, ...] = ()
    identity: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @classmethod
    def like(cls, layer: str, name: str, df: DataFrame, *partition_by: str) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(layer, name, dict(df.dtypes), partition_by)

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


STAGING_ORDERS = Table(
    "staging",
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "string",
        "ship_date": "string",
        "ship_mode": "string",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "sales": "decimal(12,2)",
        "quantity": "int",
        "discount": "decimal(5,2)",
        "profit": "decimal(12,2)",
        "city": "string",
        "state": "string",
        "country": "string",
        "region": "string",
        LOADED_AT: "timestamp_ntz",
        "_source_file": "string",
    },
)

STAGING_CUSTOMERS = Table(
    "staging",
    "customers",
    {
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        LOADED_AT: "timestamp_ntz",
    },
)

# Maximum string length per column, in code points. Unlisted columns have no limit.
MAX_STRING_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "order_date": 30,
    "ship_date": 30,
    "ship_mode": 50,
    "product_id": 50,
    "category": 50,
    "sub_category": 50,
    "city": 100,
    "state": 100,
    "country": 100,
    "region": 50,
    "customer_name": 150,
    "segment": 50,
    "month_name": 20,
    "day_name": 20,
}

DIM_DATE = Table(
    "dwh",
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    primary_key="date_key",
    required=("full_date",),
)

_SCD2_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}

DIM_CUSTOMER = Table(
    "dwh",
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        **_SCD2_COLUMNS,
    },
    primary_key="customer_key",
    surrogate_keys=("customer_key",),
    required=("customer_id",),
    unique=("customer_id",),
)

DIM_PRODUCT = Table(
    "dwh",
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        **_SCD2_COLUMNS,
    },
    primary_key="product_key",
    surrogate_keys=("product_key",),
    required=("product_id",),
    unique=("product_id",),
)

DIM_GEOGRAPHY = Table(
    "dwh",
    "dim_geography",
    {
        "geo_key": "bigint",
        "city": "string",
        "state": "string",
        "country": "string",
        "region": "string",
    },
    primary_key="geo_key",
    surrogate_keys=("geo_key",),
    unique=PLACE_COLUMNS,
)

# Track dimension keys here too, so a new dimension row never reuses an orphaned fact's foreign key.
FACT_SALES = Table(
    "dwh",
    "fact_sales",
    {
        "sale_key": "bigint",
        "order_id": "string",
        "order_date_key": "bigint",
        "ship_date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "geo_key": "bigint",
        "ship_mode": "string",
        "quantity": "int",
        "sales": "decimal(12,2)",
        "discount": "decimal(5,2)",
        "profit": "decimal(12,2)",
        LOADED_AT: "timestamp_ntz",
        "load_date": "date",
    },
    partition_by=("load_date",),
    generated={"load_date": f"to_date({LOADED_AT})"},
    primary_key="sale_key",
    surrogate_keys=("sale_key", "customer_key", "product_key", "geo_key"),
    identity="sale_key",
)

STAGING_TABLES = (STAGING_ORDERS, STAGING_CUSTOMERS)
DIMENSION_TABLES = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_GEOGRAPHY)
STAR_TABLES = (*DIMENSION_TABLES, FACT_SALES)


@dataclass(frozen=True)
class Entity:
    """An entity identified by a business key, with attributes stored in a dimension table."""

    name: str
    dimension: Table
    key: str
    id: str
    attributes: tuple[str, ...]


CUSTOMER = Entity(
    "customer",
    DIM_CUSTOMER,
    "customer_key",
    "customer_id",
    ("customer_name", "segment"),
)
PRODUCT = Entity(
    "product",
    DIM_PRODUCT,
    "product_key",
    "product_id",
    ("product_name", "category", "sub_category"),
)
ENTITIES = (CUSTOMER, PRODUCT)


@dataclass(frozen=True)
class Feed:
    """A source file in a drop, with its staging table and the entity it describes."""

    file_name: str
    staging: Table
    entity: Entity
    date_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """The required source columns: the staging schema without the lineage columns."""
        return {n: t for n, t in self.staging.columns.items() if not n.startswith("_")}


ORDERS = Feed("orders.csv", STAGING_ORDERS, PRODUCT, ("order_date", "ship_date"))
CUSTOMERS = Feed("customers.csv", STAGING_CUSTOMERS, CUSTOMER)
FEEDS = (ORDERS, CUSTOMERS)
