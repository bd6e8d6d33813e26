"""Get a table's date range from Parquet footer statistics and partition directory names.

Spark can push min/max aggregates down to Parquet footers, but only with the DataSource V2 reader and a setting that is
off by default. Both would affect every other query in the session, so these queries run in a separate session.
"""

from __future__ import annotations

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.table import Table

logger = logging.getLogger(__name__)

DateRange = tuple[date | None, date | None]

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def scan_date_range(df: DataFrame, column: str) -> DateRange:
    return tuple(df.agg(F.min(column), F.max(column)).collect()[0])


def create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session with the storage settings of ``spark`` and Parquet aggregate pushdown enabled."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **_AGGREGATE_PUSHDOWN_CONF}.items():
        if (
            name in _AGGREGATE_PUSHDOWN_CONF
            or not name.startswith("spark.")
            or name.startswith("spark.sql.parquet.")
        ):
            session.conf.set(name, value)
    return session


def get_file_date_range(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DateRange:
    """Return the date range from Parquet footers, falling back to a column scan if any footer lacks statistics."""
    try:
        return scan_date_range(
            create_pushdown_session(spark).read.schema(schema).parquet(path), column
        )
    except (Py4JJavaError, PySparkException):
        logger.warning(
            "the footers of %s do not give the range of %s; reading the column",
            path,
            column,
        )
        return scan_date_range(spark.read.schema(schema).parquet(path), column)


def get_table_date_range(table: Table, column: str) -> DateRange:
    """Return the date range from a table's partition directory names and the footers of its base files.

    Falls back to a scan if the table is not partitioned by ``column``, or if the first or last base date was deleted.
    """
    folders, base_path, superseded = table.contents()
    base_range = (
        get_file_date_range(table.spark, base_path, table.read(()).schema, column)
        if base_path
        else ()
    )
    partitions = {folder.rpartition("=")[2] for folder in folders}
    if table.partition_by != column or any(
        str(day) in superseded and str(day) not in partitions for day in base_range
    ):
        return scan_date_range(table.read(), column)
    days = [*map(date.fromisoformat, partitions), *filter(None, base_range)]
    return min(days, default=None), max(days, default=None)
