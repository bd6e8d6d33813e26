"""Schema definitions for all input tables: types, sizes, required columns and keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SPARK_TYPES = {
    "text": StringType(),
    "number": LongType(),
    "tenths": DecimalType(5, 1),
    "date": DateType(),
    "time": IntegerType(),  # seconds since midnight
    "flag": BooleanType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``size`` is the maximum number of characters for text, or of integer digits for numbers."""

    name: str
    kind: str
    size: int | None = None
    required: bool = False
    default: int | bool | None = None

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSchema:
    """A table definition with columns in file order. Key constraints are declared and checked, but never enforced."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    partition_by: str | None = None
    lookup_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to exactly this schema, filling missing optional columns with their defaults."""
        missing_fields = [
            field for field in self.fields if field.name not in rows.columns
        ]
        if missing_required := [
            field.name for field in missing_fields if field.required
        ]:
            raise ValueError(f"rows for {self.name} lack {missing_required}")
        return rows.withColumns(
            {field.name: lit(field.default) for field in missing_fields}
        ).to(self.schema)


PRODUCTS = TableSchema(
    "product_master",
    (
        Field("product_id", "text", 10, required=True),
        Field("jan_code", "text", 13),
        Field("product_name", "text", 200, required=True),
        Field("brand_name", "text", 100),
        Field("manufacturer_name", "text", 100, required=True),
        Field("category_large", "text", 50, required=True),
        Field("category_medium", "text", 50),
        Field("category_small", "text", 50),
        Field("unit_price", "number", 10),
        Field("cost_price", "number", 10),
        Field("unit_volume", "text", 20),
        Field("unit_measure", "text", 10),
        Field("launch_date", "date"),
        Field("product_description", "text", 2000),
        Field("is_new_product", "flag", default=False),
    ),
    primary_key=("product_id",),
)

CUSTOMERS = TableSchema(
    "customer_master",
    (
        Field("customer_id", "text", 10, required=True),
        Field("gender", "text", 4),
        Field("birth_date", "date"),
        Field("age_group", "text", 10),
        Field("prefecture", "text", 10),
        Field("city", "text", 50),
        Field("membership_tier", "text", 20),
        Field("registration_date", "date"),
        Field("family_size", "number", 2),
        Field("has_children", "flag"),
        Field("occupation", "text", 30),
    ),
    primary_key=("customer_id",),
)

STORES = TableSchema(
    "store_master",
    (
        Field("store_id", "text", 5, required=True),
        Field("store_name", "text", 100, required=True),
        Field("prefecture", "text", 10),
        Field("city", "text", 50),
        Field("store_format", "text", 20),
        Field("sales_floor_area", "number", 8),
        Field("opening_date", "date"),
    ),
    primary_key=("store_id",),
)

LINES = TableSchema(
    "pos_transactions",
    (
        Field("transaction_id", "text", 20, required=True),
        Field("basket_id", "text", 20, required=True),
        Field("transaction_date", "date", required=True),
        Field("transaction_time", "time"),
        Field("customer_id", "text", 10, required=True),
        Field("store_id", "text", 5, required=True),
        Field("product_id", "text", 10, required=True),
        Field("quantity", "number", 5, default=1),
        Field("unit_selling_price", "number", 10),
        Field("discount_amount", "number", 10, default=0),
        Field("sales_amount", "number", 10),
        Field("day_of_week", "text", 3),
    ),
    primary_key=("transaction_id",),
    foreign_keys=("customer_id", "store_id", "product_id"),
    partition_by="transaction_date",
    lookup_keys=("transaction_id", "basket_id"),
)

INVENTORY = TableSchema(
    "inventory",
    (
        Field("inventory_date", "date", required=True),
        Field("store_id", "text", 5, required=True),
        Field("product_id", "text", 10, required=True),
        Field("stock_quantity", "number", 8),
        Field("reorder_point", "number", 8),
        Field("safety_stock", "number", 8),
        Field("days_of_supply", "tenths", 4),
        Field("last_replenishment_date", "date"),
    ),
    primary_key=("inventory_date", "store_id", "product_id"),
    foreign_keys=("store_id", "product_id"),
    partition_by="inventory_date",
)

STAGED_LINES = TableSchema(
    "staged_lines",
    (
        Field("file_name", "text", required=True),
        Field("line_number", "number", required=True),
        Field("line_text", "text", required=True),
    ),
)

PREDICTION_LOG = TableSchema(
    "prediction_log",
    (
        Field("prediction_id", "text", 36, required=True),
        Field("prediction_timestamp", "timestamp", required=True),
        Field("sales_date", "date", required=True),
        Field("category_medium", "text", 100),
        Field("category_encoded", "number"),
        Field("transaction_count", "number"),
        Field("unique_customers", "number"),
        Field("total_quantity", "number"),
        Field("avg_unit_price", "double"),
        Field("day_of_week", "int"),
        Field("day_of_month", "int"),
        Field("month", "int"),
        Field("is_weekend", "int"),
        Field("sales_lag_1", "double"),
        Field("sales_lag_7", "double"),
        Field("sales_ma_7", "double"),
        Field("sales_ma_28", "double"),
        Field("predicted_sales", "double"),
        Field("actual_sales", "double"),
    ),
    partition_by="trunc(sales_date, 'week')",
)

FORECASTS = TableSchema(
    "forecast_results",
    (
        Field("forecast_date", "date", required=True),
        Field("category_medium", "text", 100, required=True),
        Field("predicted_sales", "double", required=True),
        Field("created_at", "timestamp", required=True),
    ),
    partition_by="trunc(to_date(created_at), 'week')",
)

SEARCH_REQUESTS = TableSchema(
    "search_requests",
    (
        Field("request_id", "number", required=True),
        Field("query_text", "text"),
        Field("category_large", "text"),
        Field("manufacturer_name", "text"),
        Field("max_price", "number"),
        Field("is_new_product", "flag"),
    ),
)

DESCRIPTION_UPDATES = TableSchema(
    "description_updates",
    (
        Field("update_id", "number", required=True),
        Field("product_id", "text", 10, required=True),
        Field("updated_at", "timestamp", required=True),
        Field("product_description", "text", 2000),
    ),
)

BASE_TABLES = (STORES, PRODUCTS, CUSTOMERS, LINES, INVENTORY)

MASTER_TABLE_BY_KEY = {
    "product_id": PRODUCTS,
    "customer_id": CUSTOMERS,
    "store_id": STORES,
}
