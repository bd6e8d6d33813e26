"""Read access to the star schema used by the analyses."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import footers, schemas
from tillroll.sources.files import Folder
from tillroll.sources.schemas import TableSchema
from tillroll.sources.table import Table


def table_path(spark: SparkSession, data_dir: str, layout: TableSchema) -> str | None:
    """Return the path of the plain Parquet file or directory ``NAME.parquet`` in ``data_dir``, or None if missing."""
    name = f"{layout.name}.parquet"
    return f"{data_dir}/{name}" if Folder(spark, data_dir).has(name) else None


def read_table(spark: SparkSession, data_dir: str, layout: TableSchema) -> DataFrame:
    """Read ``NAME.parquet`` with its declared schema, falling back to the table ``NAME`` written by a load job."""
    if path := table_path(spark, data_dir, layout):
        return (
            spark.read.schema(layout.schema).parquet(path).selectExpr(*layout.columns)
        )
    return Table(spark, f"{data_dir}/{layout.name}").read()


class Mart:
    """Fact tables for receipt lines and inventory snapshots, with their product, customer and store dimensions.

    Tables are loaded lazily from ``data_dir``. Override any of them by passing a DataFrame under its table
    name: ``Mart(spark, pos_transactions=spark.table("sales"), product_master=...)``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = tables
        self._lines_given = schemas.LINES.name in tables

    def table(self, layout: TableSchema) -> DataFrame:
        if layout.name not in self._tables:
            if self.data_dir is None:
                raise KeyError(
                    f"neither a data folder nor the table {layout.name} was given"
                )
            self._tables[layout.name] = read_table(self.spark, self.data_dir, layout)
        return self._tables[layout.name]

    @cached_property
    def lines(self) -> DataFrame:
        return self.table(schemas.LINES)

    @cached_property
    def sales_dates(self) -> tuple[date | None, date | None]:
        """The first and last sales dates. No rows are scanned when the lines come from ``data_dir``."""
        layout, lines = schemas.LINES, self.lines
        if self._lines_given:
            return footers.scan_date_range(lines, layout.partition_by)
        if path := table_path(self.spark, self.data_dir, layout):
            return footers.get_file_date_range(
                self.spark, path, layout.schema, layout.partition_by
            )
        return footers.get_table_date_range(
            Table(self.spark, f"{self.data_dir}/{layout.name}"), layout.partition_by
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.table(schemas.PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table(schemas.CUSTOMERS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table(schemas.STORES)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table(schemas.INVENTORY)
