"""Jobs that load, validate and maintain the base tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Workspace
from tillroll.operators import loading, maintenance, quality
from tillroll.operators.merging import merge_lines
from tillroll.plans.calendar import CLOSING_DAY, HOURLY_RUNS
from tillroll.sources.landing import Landing, open_landing
from tillroll.sources.schemas import INVENTORY, LINES, PRODUCTS, STAGED_LINES
from tillroll.streaming.ingest import ingest_files


def load_staged_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Create or replace the five base tables from the landing files, and return a per-table load report."""
    workspace = Workspace(spark, work_dir)
    landing = open_landing(workspace, data_dir, landing_dir)
    loading.load_tables(landing, workspace)
    return loading.load_report(landing, workspace)


def load_product_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Create or replace the product table from the landing files."""
    workspace = Workspace(spark, work_dir)
    loading.load_tables(
        open_landing(workspace, data_dir, landing_dir, [PRODUCTS]),
        workspace,
        [PRODUCTS],
    )
    return workspace.table(PRODUCTS.name).read()


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Append unprocessed POS files to the working sales table, and return the new rows."""
    workspace = Workspace(spark, work_dir)
    sales = workspace.working_copy(data_dir, LINES)
    previous_revision = sales.revision()
    ingest_files(
        open_landing(workspace, data_dir, landing_dir, [LINES]), workspace, LINES
    )
    return sales.read(since=previous_revision)


def load_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Validate the landing files without loading them, and quarantine invalid records for correction upstream.

    Previously quarantined records from other files are preserved.
    """
    workspace = Workspace(spark, work_dir)
    landing = open_landing(workspace, data_dir, landing_dir)
    return loading.replace_quarantined_records(
        workspace, loading.find_rejects(landing), landing.files()
    )


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert a batch into the five working tables by primary key, master tables first, and report each key's outcome.

    Reads the files in ``landing_dir`` if given, otherwise the staged lines. Rerunning a batch returns the same report.
    """
    staged = (
        Landing(spark, landing_dir).numbered_lines()
        if landing_dir
        else Mart(spark, data_dir).table(STAGED_LINES)
    )
    return merge_lines(staged, Workspace(spark, work_dir), data_dir)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all declared key and NOT NULL constraints."""
    return quality.check_constraints(Mart(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each base table."""
    return quality.table_row_counts(Mart(spark, data_dir))


def replay_prior_year(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] | datetime = HOURLY_RUNS,
    work_dir: str | None = None,
) -> DataFrame:
    """Append prior-year sales for the hour before each run time as new sales lines, and return them."""
    return maintenance.replay_prior_year(
        Workspace(spark, work_dir).working_copy(data_dir, LINES), run_times
    )


def roll_inventory_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = CLOSING_DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Roll the latest prior inventory snapshot forward to ``today``, and return the working inventory table."""
    inventory = Workspace(spark, work_dir).working_copy(data_dir, INVENTORY)
    maintenance.roll_inventory_snapshot(inventory, today)
    return inventory.read()
