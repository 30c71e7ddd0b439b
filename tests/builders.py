"""Small raw exports built in the tests. Every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrine.schema import FACT_SALES_SCHEMA, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, raw_schema

EXPORTED = dt.datetime(2024, 1, 1, 6, 0)


def raw_df(spark, table: str, rows: list[dict]):
    schema = raw_schema(table)
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("src_file", "f-000.xlsx")
        r.setdefault("src_row", i + 2)
        r.setdefault("exported_at", EXPORTED)
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def products(spark, rows):
    return raw_df(spark, RAW_PRODUCTS, [{"ativo": "Sim", **r} for r in rows])


def customers(spark, rows):
    return raw_df(spark, RAW_CUSTOMERS, rows)


def orders(spark, rows):
    return raw_df(spark, RAW_ORDERS, rows)


def fact_lines(spark, rows):
    """Sales lines from dicts of fact columns; money as text. Lines stand in the order given."""
    money = {f.name for f in FACT_SALES_SCHEMA.fields if f.dataType.typeName() == "decimal"}
    full = []
    for i, r in enumerate(rows):
        r = {"src_file": "f-000.xlsx", "src_row": i + 2, "item_pos": 0, **r}
        full.append(tuple(Decimal(r[f.name]) if f.name in money and r.get(f.name) is not None else r.get(f.name) for f in FACT_SALES_SCHEMA.fields))
    return spark.createDataFrame(full, FACT_SALES_SCHEMA)
