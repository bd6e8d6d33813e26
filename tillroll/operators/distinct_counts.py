"""Exact distinct counts using bitmaps of encoded ids.

For multiple distinct counts, Spark shuffles one wide row per group and id. Here ids are encoded as integers, nearby ids
in a group are packed into one bitmap, and only the bitmaps are shuffled. They are keyed by id bucket (``page``) as well
as by group, so a skewed group is still distributed across the cluster. Small groups gain little from this packing, so
for large inputs `BitmapAggregator` first splits their rows into partitions of bounded size.

Ids such as ``B000000007`` are sequential, so they can be encoded directly: the prefix letter, length and number form a
unique, dense code, without a join to a dictionary as large as the sales table. Any other id keeps its raw string in
``spelling`` and gets its own bitmap, so counts are exact for arbitrary strings.

`BitmapAggregator` uses 64-bit bitmaps, which Spark merges in generated code. `build_bitmaps` uses Spark's built-in
32,768-bit bitmaps, which are slower to build but produce far fewer rows, for tables that are merged repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    expr,
    shiftright,
    try_divide,
    when,
)

from tillroll.functions import measures as M
from tillroll.operators.portions import aggregate_in_partitions

_NUMBERED_ID_PATTERN = r"^[A-Za-z][0-9]{1,15}\z"
_BITMAP_KEY = ["id_kind", "spelling", "page"]


def _encode_ids(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``id_cols`` into ``id_kind`` and a numeric ``code`` or raw ``spelling``; both are null for a null id."""
    stack_args = ", ".join(
        f"{index}, string(`{name}`)" for index, name in enumerate(id_cols)
    )
    stacked = df.selectExpr(
        "*", f"stack({len(id_cols)}, {stack_args}) AS (id_kind, spelling)"
    )
    encoded_id = expr(
        "shiftleft(ascii(spelling) * 32L + octet_length(spelling), 50) + bigint(substr(spelling, 2))"
    )
    code = when(col("spelling").rlike(_NUMBERED_ID_PATTERN), encoded_id).when(
        col("spelling").isNotNull(), 0
    )
    return stacked.withColumn("code", code).withColumn(
        "spelling", when(col("code") == 0, col("spelling"))
    )


class BitmapAggregator:
    """Computes sums and distinct counts in a single pass. Its methods return aggregate expressions for use in `by`."""

    def __init__(self):
        self._sums: dict[str, Column] = {}
        self._ids: list[str] = []

    def sum(self, value: Column | str) -> Column:
        self._sums.setdefault(
            str(value), expr(value) if isinstance(value, str) else value
        )
        return F.sum(f"sum_{list(self._sums).index(str(value))}")

    def count(self, condition: str = "true") -> Column:
        return M.zero_if_null(self.sum(f"int({condition})"))

    def mean(self, value: str) -> Column:
        return try_divide(self.sum(value), self.count(f"{value} IS NOT NULL"))

    def distinct(self, column: str) -> Column:
        """Count the distinct non-null values of ``column``."""
        if column not in self._ids:
            self._ids.append(column)
        return M.zero_if_null(
            F.sum(when(col("id_kind") == self._ids.index(column), bit_count("bitmap")))
        )

    @classmethod
    def by(
        cls,
        df: DataFrame,
        group_exprs: Sequence[Column],
        measures: Mapping[str, Callable[[BitmapAggregator], Column]],
    ) -> DataFrame:
        """Aggregate ``measures`` by the named ``group_exprs``. Returns a single row if ``group_exprs`` is empty."""
        aggregator = cls()
        group_keys = df.select(*group_exprs).columns
        agg_exprs = [
            measure(aggregator).alias(name) for name, measure in measures.items()
        ]
        sum_cols = {
            f"sum_{index}": value
            for index, value in enumerate(aggregator._sums.values())
        }
        id_cols = {
            f"id_{index}": col(name) for index, name in enumerate(aggregator._ids)
        }
        projected = df.select(
            *group_exprs,
            *(value.alias(name) for name, value in (sum_cols | id_cols).items()),
        )
        if not id_cols:
            return projected.groupBy(*group_keys).agg(*agg_exprs)

        def aggregate_partition(partition_df: DataFrame) -> DataFrame:
            sum_exprs = [
                F.sum(when(col("id_kind") == 0, col(name))).alias(name)
                for name in sum_cols
            ]
            bitmap = expr("bit_or(shiftleft(1L, int(code & 63))) AS bitmap")
            bucketed = _encode_ids(partition_df, list(id_cols)).withColumn(
                "page", shiftright("code", 6)
            )
            return (
                bucketed.groupBy(*group_keys, *_BITMAP_KEY)
                .agg(bitmap, *sum_exprs)
                .groupBy(*group_keys)
                .agg(*agg_exprs)
            )

        return aggregate_in_partitions(projected, group_keys, aggregate_partition)


def build_bitmaps(
    df: DataFrame,
    group_keys: Sequence[str],
    id_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Build mergeable bitmaps of ``id_cols`` per group. Sums are stored only on the first id column's bitmap rows."""
    sum_exprs = [
        F.sum(when(col("id_kind") == 0, col(name))).alias(name) for name in sum_cols
    ]
    bucketed = _encode_ids(
        df.select(*group_keys, *id_cols, *sum_cols), id_cols
    ).withColumn("page", bitmap_bucket_number("code"))
    bitmap = bitmap_construct_agg(bitmap_bit_position("code")).alias("bitmap")
    return bucketed.groupBy(*group_keys, *_BITMAP_KEY).agg(bitmap, *sum_exprs)


def merge_bitmap_counts(
    bitmaps: DataFrame,
    group_keys: Sequence[str],
    count_names: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Roll up `build_bitmaps` output to ``group_keys``, with sums and exact distinct counts named ``count_names``."""
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    buckets = bitmaps.groupBy(*group_keys, *_BITMAP_KEY).agg(
        bitmap_count(bitmap_or_agg("bitmap")).alias("ids"), *sum_exprs
    )
    count_exprs = (
        M.zero_if_null(F.sum(when(col("id_kind") == index, col("ids"))))
        for index in range(len(count_names))
    )
    return buckets.groupBy(*group_keys).agg(
        *sum_exprs,
        *(count.alias(name) for count, name in zip(count_exprs, count_names)),
    )
