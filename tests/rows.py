"""Builders for small synthetic tables. Each row only needs to specify the columns relevant to its test."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll import Mart
from tillroll.sources import schemas
from tillroll.sources.schemas import TableSchema

TODAY = date(2026, 9, 30)
LAYOUTS = {
    schema.name: schema
    for schema in vars(schemas).values()
    if isinstance(schema, TableSchema)
}

_id_counter = count(1)


def line(**columns) -> dict:
    row_id = next(_id_counter)
    return {
        "transaction_id": f"T{row_id:09d}",
        "basket_id": f"B{row_id}",
        "transaction_date": TODAY,
        "customer_id": "C1",
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 1,
        "sales_amount": 100,
        **columns,
    }


def basket(basket_id: str, product_ids, **columns) -> list[dict]:
    return [
        line(basket_id=basket_id, product_id=product_id, **columns)
        for product_id in product_ids
    ]


def product(product_id: str, **columns) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"name of {product_id}",
        "manufacturer_name": "maker",
        "category_large": "food",
        "category_medium": "bread",
        **columns,
    }


def customer(customer_id: str, **columns) -> dict:
    return {"customer_id": customer_id, **columns}


def store(store_id: str, **columns) -> dict:
    return {"store_id": store_id, "store_name": f"name of {store_id}", **columns}


def stock(**columns) -> dict:
    return {"inventory_date": TODAY, "store_id": "S1", "product_id": "P1", **columns}


def make_prediction_row(**columns) -> dict:
    defaults = {
        "prediction_timestamp": datetime(2026, 9, 30, 12),
        "sales_date": TODAY,
        "category_medium": "bread",
    }
    return {"prediction_id": f"id-{next(_id_counter)}", **defaults, **columns}


def make_staged_lines(file_name: str, *texts: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_number": n, "line_text": text}
        for n, text in enumerate(texts, start=1)
    ]


def with_master_tables(**tables: list[dict]) -> dict[str, list[dict]]:
    """Return all input tables. Missing master tables are built from the fact table keys; others default to empty."""
    fact_rows = tables.get("pos_transactions", []) + tables.get("inventory", [])
    for key, make_row in (
        ("product_id", product),
        ("customer_id", customer),
        ("store_id", store),
    ):
        master_ids = sorted({row[key] for row in fact_rows if key in row})
        tables.setdefault(
            schemas.MASTER_TABLE_BY_KEY[key].name,
            [make_row(master_id) for master_id in master_ids],
        )
    return {name: tables.get(name, []) for name in LAYOUTS}


def arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(LAYOUTS[table_name].schema))


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(table_name, rows), LAYOUTS[table_name].schema)


def make_mart(spark, lines: list[dict] = (), **tables: list[dict]) -> Mart:
    tables = with_master_tables(pos_transactions=list(lines), **tables)
    table_names = [schema.name for schema in schemas.BASE_TABLES]
    return Mart(
        spark, **{name: make_df(spark, name, tables[name]) for name in table_names}
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(table_name, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in with_master_tables(**tables).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if a single column is requested."""
    rows = [tuple(row[name] for name in columns or df.columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_sorted(df: DataFrame, *columns: str) -> list:
    return sorted(values(df, *columns), key=repr)
