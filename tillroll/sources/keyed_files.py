"""Parquet file layout and pushdown filters for key lookups.

Files are sorted by their first key column, so min/max statistics let the reader skip most row groups and pages. Every
key column also has a Bloom filter, which allows row group skipping regardless of sort order. Both use standard Spark
writer options, and the reader applies them to equality or range predicates pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

MAX_RANGES = 64  # Per filter; every scanned row is tested against all ranges
MAX_STRETCHES = 10_000  # Key prefix ranges collected to the driver to build the filter
_SUFFIX_TRIM_LENGTHS = (0, 3, 6, 1000)


@dataclass(frozen=True)
class LookupKeys:
    """A table's lookup key ``columns`` and Parquet write settings. Row groups are sized to fit a 1 MB Bloom filter."""

    columns: Sequence[str] = ()
    group_rows: int = 500_000
    page_rows: int = 20_000

    def writer(self, rows: DataFrame, *partition_by: str) -> DataFrameWriter:
        if not self.columns:
            return rows.write.partitionBy(*partition_by)
        options = {
            "parquet.block.row.count.limit": self.group_rows,
            "parquet.page.row.count.limit": self.page_rows,
            # Candidate Bloom filters successively halve in size; each row group keeps the smallest that fits.
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{name}": True for name in self.columns},
            **{
                f"parquet.bloom.filter.candidates.number#{name}": 10
                for name in self.columns
            },
        }
        sorted_df = rows.sortWithinPartitions(*partition_by, self.columns[0])
        return sorted_df.write.options(**options).partitionBy(*partition_by)


NO_LOOKUP_KEYS = LookupKeys()


def _stretches(keys: DataFrame, column: str) -> list[tuple[str, str]]:
    """Return the min and max key per prefix, using the smallest suffix trim that stays within ``MAX_STRETCHES``."""
    for trim_length in _SUFFIX_TRIM_LENGTHS:
        prefix = left(column, length(column) - trim_length)
        ranges = (
            keys.dropna(subset=column)
            .groupBy(prefix)
            .agg(F.min(column), F.max(column))
            .head(MAX_STRETCHES + 1)
        )
        if len(ranges) <= MAX_STRETCHES:
            break
    return sorted((lower, upper) for _, lower, upper in ranges)


def build_key_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown filter matching every value in a string ``column`` of ``keys``.

    Small key sets use equality predicates. Larger ones use ranges, split where adjacent keys have the shortest common
    prefix to limit false positives.
    """
    ranges = []
    for lower, upper in _stretches(keys, column):
        if ranges and lower <= ranges[-1][1]:
            ranges[-1][1] = max(upper, ranges[-1][1])
        else:
            ranges.append([lower, upper])
    if not ranges:
        return lit(False)
    gaps = sorted(
        range(1, len(ranges)),
        key=lambda i: len(commonprefix([ranges[i - 1][1], ranges[i][0]])),
    )
    splits = [0, *sorted(gaps[: MAX_RANGES - 1]), len(ranges)]
    bounds = [(ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(splits)]
    key_col = col(column)
    return reduce(
        or_,
        (
            key_col == lower if lower == upper else key_col.between(lower, upper)
            for lower, upper in bounds
        ),
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Semi-join ``rows`` with the persisted ``keys`` on ``column``, using predicate pushdown to skip row groups."""
    return (
        rows.filter(build_key_pushdown_filter(keys, column))
        .join(keys, column, "left_semi")
        .select(rows.columns)
    )
