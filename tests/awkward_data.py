"""A small synthetic test dataset in which nearly every value is an edge case."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    ORDERS,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
    STAR_TABLES,
)
from tallystar.sources.archive import DROP_FILES, DROP_RECORDS
from tests.support import PAST_TIMESTAMP, to_csv_text

LARGE_INT = 2**40
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "🧰",
    'x,"y"\nz',
    "back\\",
    "NULL",
]
CUSTOMER_IDS = ["guest", "", "C 1", "c 1", "C 1 ", *(f"C{n}" for n in range(25))]
PRODUCT_IDS = ["", "🧰", "～", *(f"P{n}" for n in range(22))]
AMOUNTS = [
    None,
    "0",
    "0",
    "0.01",
    "-0.01",
    "10",
    "10",
    "-10",
    "19.99",
    "333.33",
    "9999999999.99",
]
DISCOUNTS = [
    None,
    "0",
    "0.01",
    "0.15",
    "0.16",
    "0.35",
    "0.36",
    "1",
    "1.01",
    "-0.05",
    "999.99",
]
NUMERIC_STRINGS = ["1.005", "-0.125", " 12 ", "+3.", ".5", "1250e-2", "0e9", "7E+1"]
INVALID_CELLS = [
    ("sales", "nan"),
    ("sales", "9999999999.995"),
    ("profit", ""),
    ("profit", "1,204.50"),
    ("quantity", "2.0"),
    ("quantity", "2147483648"),
    ("discount", "1e3"),
    ("region", "🧰" * 51),
]
UNPARSEABLE_DATES = [
    "",
    "2023-02-29",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01",
    "20240-1-1",
]
FIRST_DAY = date(2022, 11, 20)
CALENDAR_DAYS = 420


def write_tables(output_dir, seed=0, with_rows=True):
    """Write all tables as Parquet. If `with_rows` is false, write only their schemas."""
    for table, rows in _TestDataGenerator(seed).tables().items():
        names = [name for name in table.columns if name not in table.generated]
        ddl = ", ".join(f"{name} {table.columns[name]}" for name in names)
        records = (
            [dict(zip(names, row, strict=True)) for row in rows] if with_rows else []
        )
        prefix = "staging_" if table.layer == "staging" else ""
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, output_dir / f"{prefix}{table.name}.parquet")
    return str(output_dir)


class _TestDataGenerator(random.Random):
    def tables(self):
        orders, customers = self.staging()
        files, records = self.drops()
        tables = {
            DIM_DATE: self.calendar(),
            DIM_CUSTOMER: self.dimension(CUSTOMER_IDS[:20], self.customer),
            DIM_PRODUCT: self.dimension(PRODUCT_IDS[:18], self.product),
            DIM_GEOGRAPHY: [(LARGE_INT + n, *self.place()) for n in range(14)],
            FACT_SALES: self.facts(),
            STAGING_ORDERS: orders,
            STAGING_CUSTOMERS: customers,
            DROP_FILES: files,
            DROP_RECORDS: records,
        }
        return tables | dict(self.branch(table, tables[table]) for table in STAR_TABLES)

    def branch(self, table, rows):
        """Build a table for a second star schema. Only the second of three loads violates constraints."""
        columns = table.columns | {"_loaded_at": "timestamp_ntz"}
        names = [name for name in columns if name not in table.generated]
        records = []
        for row_index, row in enumerate(rows[:60]):
            load_index, record = row_index % 3, dict(zip(names, row, strict=False))
            record["_loaded_at"] = datetime(2024, 2 + load_index, 1)
            if table is FACT_SALES:
                # Dimension keys 0, 3 and 6 arrive in the first load; key 2 only arrives in the last.
                dim_keys = [
                    0,
                    3,
                    6,
                    None,
                    *([2, 99] if load_index == 1 else []),
                    *range(3 * load_index - 3),
                ]
                record |= {
                    key: self.choice(dim_keys) for key in table.surrogate_keys[1:]
                }
                record |= {"ship_date_key": None} | (
                    {} if load_index == 1 else {"order_date_key": None}
                )
            elif table is not DIM_DATE:
                record[table.primary_key] = row_index
                if row_index % 2 or table is DIM_GEOGRAPHY and row_index:
                    record[table.unique[0]] = f"branch {row_index % 10}"
            records.append(record)
            if load_index == 1:
                string_col = self.choice(
                    [name for name in names if columns[name] == "string"]
                )
                faults = [
                    {},
                    {names[0]: None},
                    {string_col: "x" * 200},
                    {string_col: "other"},
                    {string_col: None},
                ]
                records.append(record | self.choice(faults))
        branch_table = replace(table, name=f"branch_{table.name}", columns=columns)
        return branch_table, [tuple(record.values()) for record in records]

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def number(self, candidates):
        text = self.choice(candidates)
        return text and Decimal(text)

    def customer(self):
        return self.choice(EDGE_CASE_STRINGS), self.skewed(EDGE_CASE_STRINGS[:5])

    def product(self):
        return self.mostly(
            f"name {self.randrange(150)}", *EDGE_CASE_STRINGS
        ), *self.choices(EDGE_CASE_STRINGS[:5], k=2)

    def place(self):
        city = self.mostly(self.choice("xX"), None, "")
        state = self.mostly("s", None, "s ")
        return (
            city,
            state,
            self.mostly("c", None),
            self.choice(EDGE_CASE_STRINGS[:4] + EDGE_CASE_STRINGS[8:10]),
        )

    def calendar(self):
        days = (
            FIRST_DAY + timedelta(n)
            for n in range(CALENDAR_DAYS)
            if self.random() > 0.1
        )
        return [
            (
                *(int(f"{day:%Y%m%d}"), day, day.year, (day.month + 2) // 3, day.month),
                *(
                    f"{day:%B}",
                    int(f"{day:%V}"),
                    day.weekday(),
                    f"{day:%A}",
                    f"{day:%a}"[0] == "S",
                ),
            )
            for day in days
        ]

    def dimension(self, natural_keys, make_attributes):
        return [
            (LARGE_INT + n, key, *make_attributes(), PAST_TIMESTAMP, *self.validity())
            for n, key in enumerate(natural_keys)
        ]

    def validity(self):
        return self.mostly(None, datetime(2021, 1, 1)), self.mostly(True, False, None)

    def facts(self):
        load_times = [
            datetime(2023, month, 1, hour, 59)
            for month in (3, 7, 11)
            for hour in (0, 23)
        ]
        load_times.append(datetime(2024, 1, 15, 2))
        rows = [self.fact() for _ in range(300)]
        rows += self.choices(rows[:20], k=100)
        return [
            (LARGE_INT + 3 * n, *row, self.choice(load_times))
            for n, row in enumerate(rows)
        ]

    def fact(self):
        order_date = FIRST_DAY + timedelta(self.randrange(-5, CALENDAR_DAYS))
        days = (order_date, order_date + timedelta(self.randrange(-2, 9)))
        return (
            self.mostly(f"O{self.skewed(range(40))}", None, "", "o1", "O1 "),
            *(self.mostly(int(f"{day:%Y%m%d}"), None, 0) for day in days),
            *(
                self.mostly(LARGE_INT + self.skewed(range(n + 2)), None, -1)
                for n in (20, 18, 14)
            ),
            self.choice(EDGE_CASE_STRINGS[:4]),
            self.mostly(self.randrange(1, 5), None, 0, -2, 2**31 - 1),
            *(self.number(candidates) for candidates in (AMOUNTS, DISCOUNTS, AMOUNTS)),
        )

    def delivery(self, batch_date, fault):
        """Generate order lines and customer records as dicts, injecting at most one fault type."""
        products = {product_id: self.product() for product_id in PRODUCT_IDS}
        orders = [self.order(batch_date, products) for _ in range(40)]
        customer_rows = [
            (customer_id, *self.customer())
            for customer_id in self.sample(CUSTOMER_IDS, 12)
        ]
        customers = [
            dict(zip(CUSTOMERS.columns, row, strict=True)) for row in customer_rows
        ]
        orders += map(dict, self.choices(orders[:2], k=8))
        customers += map(dict, customers[:2])
        if fault == "dates":
            for order in orders[:6]:
                order[self.choice(ORDERS.date_columns)] = self.choice(UNPARSEABLE_DATES)
        elif fault == "products":
            orders += [
                orders[0] | {"category": "other"},
                orders[1] | {"product_id": None},
            ]
        elif fault == "customers":
            customers += [
                customers[0] | {"segment": "other"},
                customers[1] | {"customer_id": None},
            ]
        return orders, customers

    def order(self, batch_date, products):
        order_date = batch_date - timedelta(self.choice([-1, 0, 5, 20, 45, 46, 300]))
        ship_date = order_date + timedelta(self.randrange(-2, 9))
        product_id = self.skewed(PRODUCT_IDS)
        values = (
            self.mostly(f"O{self.skewed(range(15))}", None, "", " "),
            self.mostly(self.skewed(CUSTOMER_IDS), None, "never"),
            *(
                self.mostly(str(d), None, f"{d.year}-{d.month}-{d.day}")
                for d in (order_date, ship_date)
            ),
            *(
                self.choice(EDGE_CASE_STRINGS),
                product_id,
                *products[product_id],
                self.number(AMOUNTS),
            ),
            *(
                self.mostly(2, None, 0, -1),
                self.number(DISCOUNTS),
                self.number(AMOUNTS),
            ),
            *self.place(),
        )
        return dict(zip(ORDERS.columns, values, strict=True))

    def staging(self):
        batch_times = [
            datetime(2024, month, 15, hour)
            for month in (1, 3, 8, 12)
            for hour in (9, 23)
        ]
        faults = self.sample(
            ["dates", "products", "customers", "no orders", *[None] * 4], 8
        )
        orders, customers = [], []
        for batch_time, fault in zip(batch_times, faults, strict=True):
            batch_orders, batch_customers = self.delivery(batch_time.date(), fault)
            if fault != "no orders":
                orders += [
                    (*order.values(), batch_time, "orders.csv")
                    for order in batch_orders
                ]
            customers += [
                (*customer.values(), batch_time) for customer in batch_customers
            ]
        return self.sample(orders, len(orders)), self.sample(customers, len(customers))

    def drops(self):
        faults = [
            "dates",
            "products",
            "customers",
            "cells",
            "header",
            "absent",
            "empty",
            None,
            None,
        ]
        files, records = [], []
        for n, fault in enumerate(self.sample(faults, len(faults))):
            batch_date = date(2025, 1, 1) + timedelta(9 * n)
            for feed, rows in zip(
                (ORDERS, CUSTOMERS), self.delivery(batch_date, fault), strict=True
            ):
                if fault == "absent" and feed is CUSTOMERS:
                    continue
                header, csv_records = self.csv_file(feed, rows, fault)
                files.append(
                    (LARGE_INT - len(files), batch_date, feed.file_name, header)
                )
                records += [
                    (7 * (len(records) + i), files[-1][0], text)
                    for i, text in enumerate(csv_records)
                ]
        return files, self.sample(records, len(records))

    def csv_file(self, feed, rows, fault):
        optional_cols = [
            name for name in ("ship_date", "region", "city") if name in feed.columns
        ]
        header = [
            name for name in (*feed.columns, "SALES") if name not in optional_cols
        ]
        header = self.sample(header, len(header)) + optional_cols
        if fault == "empty":
            return (None if feed is ORDERS else ",".join(header)), []
        if feed is ORDERS:
            for row in rows:
                row.update(
                    {
                        c: self.choice(NUMERIC_STRINGS)
                        for c in ("sales", "discount", "profit")
                    }
                )
                row.update(quantity=self.choice(["+2", " 3", "-1", "007"]))
                row.update(
                    {c: "2025-1-2" for c in ORDERS.date_columns if row[c] is None}
                )
            if fault == "cells":
                rows += [rows[0] | {name: text} for name, text in INVALID_CELLS]
        cells = [[row.get(name, "?") for name in header] for row in rows]
        min_fields = len(header) - len(optional_cols)
        cells = [
            self.mostly(row, row[:min_fields], row[: min_fields + 2], [*row, "more"])
            for row in cells
        ]
        csv_records = [to_csv_text([row]).removesuffix("\n") for row in cells] + [
            "",
            "",
        ]
        if fault == "cells":
            csv_records += [" ", ",", '""']
        if fault == "header":
            header = [name.replace("customer_id", "Customer_Id") for name in header]
        return ",".join(header), self.sample(csv_records, len(csv_records))
