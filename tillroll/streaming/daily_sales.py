"""Incremental aggregation of receipt lines into daily sales per medium category.

Lines can arrive weeks late or be duplicated, and the line count must stay exact. A watermark would drop late data, and
keeping every ID in Spark's state store would cause unbounded state. IDs are therefore stored in a regular table, the
ledger: each batch looks up only its own dates and ID ranges there, and adds its delta to the stored totals. Date
partitions are compacted as they grow, so the cost per batch stays constant over the life of the stream. A batch that
spans many days, such as a backfill, is written once and sorted by ID instead of as one file per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, broadcast, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import measures as M
from tillroll.functions.calendar import is_in_dates
from tillroll.operators.features import SERIES_KEY, TARGET, VOLUMES
from tillroll.operators.joins import BROADCAST_ROWS
from tillroll.operators.portions import repartition_by_size
from tillroll.sources.keyed_files import LookupKeys
from tillroll.sources.table import Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import runner
from tillroll.streaming.appends import append_with_compaction

Transform = Callable[[DataFrame], DataFrame]

FRESHNESS = "10 minutes"
DAILY_PARTITION = "trunc(sales_date, 'month')"
LEDGER_PARTITION = "transaction_date"
BULK_DAYS = (
    100  # batches with more distinct dates than this are written to the bulk ledger
)

_LINE_KEY = ["transaction_date", "transaction_id", "product_id"]
_TOTAL_COLUMNS = [TARGET, *VOLUMES]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def _within_id_ranges(lines: DataFrame, days: Sequence[Row]) -> Column:
    """Build a date and ID range filter for possible duplicates of ``lines``.

    The two latest dates each get their own range, separate from late-arriving data. The ranges are computed without
    ``groupBy``, because Spark sorts all rows to find the min or max of a string column per group.
    """
    day_groups = filter(None, (days[:-2], days[-2:-1], days[-1:]))
    date_filters = [
        is_in_dates("transaction_date", [day.sales_date for day in group])
        for group in day_groups
    ]
    id_columns = [
        when(date_filter, F.col("transaction_id")) for date_filter in date_filters
    ]
    predicate = lit(False)
    for date_filter, bounds in zip(
        date_filters,
        lines.agg(*(array(F.min(col), F.max(col)) for col in id_columns)).first(),
    ):
        predicate |= date_filter & F.col("transaction_id").between(*bounds)
    return predicate


@dataclass(frozen=True)
class DailyTotals:
    """Maintains the ``daily`` totals, partitioned by month, and the ``ledger`` of processed lines, partitioned by day.

    ``derive`` adds columns computed from each daily row independently, such as calendar features.
    """

    daily: Table
    ledger: Table
    products: DataFrame
    derive: Transform = unchanged
    bulk_ledger: Table | None = None

    @classmethod
    def with_ledgers(
        cls,
        daily: Table,
        workspace: Workspace,
        name: str,
        products: DataFrame,
        derive: Transform = unchanged,
    ) -> DailyTotals:
        ledger = workspace.table(f"ledgers/{name}", LEDGER_PARTITION)
        bulk_ledger = workspace.table(
            f"bulk_ledgers/{name}", keyed=LookupKeys(["transaction_id"])
        )
        return cls(daily, ledger, products, derive, bulk_ledger)

    def absorb(self, lines: DataFrame, run_id: str) -> None:
        """Add ``lines`` to the totals and then to the ledger, skipping any table that already committed ``run_id``.

        This order ensures that a retried batch is never deduplicated against itself, wherever the job was interrupted.
        """
        days = sorted(
            lines.withColumn("sales_date", F.col("transaction_date"))
            .groupBy(
                "sales_date",
                self.daily.partition().alias("in_daily"),
                self.ledger.partition().alias("in_ledger"),
            )
            .agg(M.rows().alias("size"))
            .collect()
        )
        if run_id not in self.daily.runs():
            self._add_to_totals(lines, days, run_id)
        if self.bulk_ledger is not None and len(days) > BULK_DAYS:
            row_count = sum(day.size for day in days)
            self.bulk_ledger.append_once(
                repartition_by_size(
                    lines.select(_LINE_KEY), row_count, "transaction_id", ranged=True
                ),
                run_id,
            )
            return
        # An existing ledger, which may be the sales table itself, selects its own columns; a new one needs only keys.
        entries = lines if self.ledger.exists() else lines.select(_LINE_KEY)
        append_with_compaction(
            self.ledger, entries, {day.in_ledger for day in days}, run_id
        )

    def _add_to_totals(
        self, lines: DataFrame, days: Sequence[Row], run_id: str
    ) -> None:
        months = {day.in_daily for day in days}
        row_count = sum(day.size for day in days)
        flagged_lines = lines.select(
            *_LINE_KEY, "sales_amount", "quantity", lit(True).alias("is_new")
        )
        ledger_dfs = (
            [self.ledger.read({day.in_ledger for day in days})]
            if self.ledger.exists()
            else []
        )
        if self.bulk_ledger is not None and self.bulk_ledger.exists():
            ledger_dfs.append(self.bulk_ledger.read())
        if days and ledger_dfs:
            incoming_ids = lines.select("transaction_id")
            candidates = reduce(
                DataFrame.union, (df.select(_LINE_KEY) for df in ledger_dfs)
            )
            candidates = candidates.filter(_within_id_ranges(lines, days))
            if row_count <= BROADCAST_ROWS:
                incoming_ids = broadcast(incoming_ids)
            else:
                total_rows = row_count + candidates.count()
                incoming_ids, candidates = (
                    repartition_by_size(df, total_rows, "transaction_id")
                    for df in (incoming_ids, candidates)
                )
            duplicates = candidates.join(
                incoming_ids, "transaction_id", "left_semi"
            ).withColumn("is_new", lit(False))
            flagged_lines = flagged_lines.unionByName(
                duplicates, allowMissingColumns=True
            )

        categorized_lines = flagged_lines.join(
            self.products.dropna(subset="category_medium"), "product_id"
        )
        deltas = (
            repartition_by_size(categorized_lines, row_count, "transaction_id")
            .withColumnRenamed("transaction_date", "sales_date")
            .groupBy(*SERIES_KEY, "transaction_id")
            .agg(
                M.sales().alias(TARGET),
                bool_and("is_new").cast("long").alias("txn_count"),
                M.units().alias("total_qty"),
            )
            .drop("transaction_id")
        )
        if self.daily.exists():
            deltas = deltas.union(self.daily.read(months).select(deltas.columns))
        totals = deltas.groupBy(SERIES_KEY).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )
        self.daily.replace_partitions(self.derive(totals), months, [run_id])


def stream_daily_sales(
    lines: DataFrame,
    totals: DailyTotals,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``totals`` from a stream of lines. Pass `FRESHNESS` as ``trigger_interval`` to keep the query running."""
    projected_df = lines.select(*_LINE_KEY, "sales_amount", "quantity")
    return runner.start(projected_df, totals.absorb, checkpoint_dir, trigger_interval)
