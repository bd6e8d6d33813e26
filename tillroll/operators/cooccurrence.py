"""Exact basket co-occurrence counts for item pairs.

Lines are first deduplicated into one item set per basket, so duplicates add no work and basket size is bounded by the
catalogue size. Regular baskets are then exploded into pairs, whose counts are partially aggregated before the shuffle.

Large ("wide") baskets, such as a default receipt id that covers most of the catalogue, are not exploded into item
pairs. Items that appear in exactly the same large baskets are interchangeable there, so they form one *cohort*, and
large baskets are counted per cohort pair: one such basket needs a single count, and three yield at most seven cohorts.
Many dissimilar large baskets yield small cohorts, and counting them is distributed across the cluster. Cohorts are
expanded back to items only for pairs that can qualify for the result, so nothing is capped or dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    when,
    xxhash64,
)

from tillroll.functions import measures as M
from tillroll.operators.joins import detect_hot_keys, spread
from tillroll.operators.ranking import top_per_group
from tillroll.sources.workspace import checkpoint

LARGE_BASKET_THRESHOLD = 500  # distinct items; well above the largest trade orders
MAX_CONTENDERS = 1000  # if this many items are candidates for the top pairs, skip pruning and pair all items


def basket_sets(
    lines: DataFrame, set_exprs: Mapping[str, Column], is_hot: Column | None = None
) -> DataFrame:
    """Return one row per basket, with a sorted array of distinct values for each expression in ``set_exprs``.

    Every task that reads lines of a hot basket sees most of its items, and a single task would have to merge all those
    partial sets. To avoid this skew, lines matching ``is_hot`` are first deduplicated across the cluster.
    """
    entries = (
        lines.filter(col("basket_id").isNotNull())
        .withColumns(dict(set_exprs))
        .select("basket_id", *set_exprs)
    )
    if is_hot is not None:
        entries = entries.filter(~is_hot).union(entries.filter(is_hot).distinct())
    return entries.groupBy("basket_id").agg(
        *(sort_array(collect_set(name)).alias(name) for name in set_exprs)
    )


def detect_hot_baskets(lines: DataFrame) -> Column | None:
    """Detect hot basket ids and return the ``is_hot`` predicate for `basket_sets`, or None if there are none."""
    hot_keys = detect_hot_keys(lines.dropna(subset="basket_id"), "basket_id")
    return col("basket_id").isin(hot_keys) if hot_keys else None


@dataclass(frozen=True)
class Baskets:
    """One row per basket with its sorted ``items`` and, optionally, the subset eligible as ``companions``."""

    rows: DataFrame
    wide_above: int = LARGE_BASKET_THRESHOLD
    may_be_wide: bool = True

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        item_col: str,
        companion: Column | None = None,
        wide_above: int = LARGE_BASKET_THRESHOLD,
        is_hot: Column | None = None,
    ) -> Baskets:
        """Collect distinct ``item_col`` values per basket. ``companion`` selects the lines eligible as companions."""
        set_exprs = {"items": col(item_col)}
        if companion is not None:
            set_exprs["companions"] = when(companion, col(item_col))
        return cls(basket_sets(lines, set_exprs, is_hot), wide_above)

    def stored(self) -> Baskets:
        """Checkpoint the baskets so that later aggregations do not reshuffle the lines."""
        checkpointed = checkpoint(self.rows)
        return replace(self, rows=checkpointed).at_most(
            checkpointed.agg(F.max(size("items"))).first()[0] or 0
        )

    def at_most(self, max_items: int) -> Baskets:
        """Declare an upper bound on basket size. If it rules out large baskets, their branch of the plan is skipped."""
        return replace(
            self, may_be_wide=self.may_be_wide and max_items > self.wide_above
        )

    def total(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self.rows.agg(M.rows()).scalar()

    def item_counts(self) -> DataFrame:
        """Return the number of baskets containing each item, as ``(item, baskets)``."""
        return (
            self.rows.select(explode("items").alias("item"))
            .groupBy("item")
            .agg(M.rows().alias("baskets"))
        )

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return ``(item, companion, shared)``, with ``item < companion``, for pairs in ``min_count`` or more baskets."""
        pairs = _unordered_counts(self._ordinary())
        if self.may_be_wide:
            cohorts = self._cohorts()
            frequent = cohorts.counts.filter(col("wide_shared") >= min_count)
            candidates = frequent.join(cohorts.items, "item_cohort").join(
                cohorts.companions, "companion_cohort"
            )
            pairs = cohorts.add_to(
                pairs, candidates.filter(col("item") < col("companion"))
            )
        return pairs.filter(col("shared") >= min_count)

    def strongest_pairs(self, limit: int, min_count: int) -> DataFrame:
        """Return the top ``limit`` pairs from `frequent_pairs`, pruning items that cannot qualify before pairing.

        Pairs of the most frequent items set a support threshold. A pair cannot appear in more baskets than either of
        its items, so items below the threshold can be pruned.
        """
        top_items = self.item_counts().orderBy(desc("baskets")).head(MAX_CONTENDERS)
        seed_baskets = self._only([row["item"] for row in top_items[: limit + 1]])
        num_pairs, lowest_count = (
            top_pairs(seed_baskets.frequent_pairs(min_count), limit)
            .agg(M.rows(), F.min("shared"))
            .first()
        )
        threshold = lowest_count if num_pairs and num_pairs == limit else min_count
        candidates = [row["item"] for row in top_items if row["baskets"] >= threshold]
        baskets = self._only(candidates) if len(candidates) < MAX_CONTENDERS else self
        return top_pairs(baskets.frequent_pairs(threshold), limit)

    def top_companions_of(self, items: Sequence, k: int) -> DataFrame:
        """Return `top_companions` for a few ``items``. The cost is linear in basket size, so cohorts are not needed."""
        targets = F.filter("items", lambda item: item.isin(list(items)))
        companions = col("companions" if "companions" in self.rows.columns else "items")
        return _top_pairs_per_item(
            _directed_counts(
                self.rows.select(targets.alias("items"), companions.alias("companions"))
            ),
            k,
        )

    def top_companions(self, k: int) -> DataFrame:
        """Return each item's top ``k`` companions as ``(item, companion, shared, rank)``; ties go to the lowest id."""
        if "companions" in self.rows.columns:
            pairs = _directed_counts(self._ordinary())
        else:
            pairs = _symmetrize_pairs(_unordered_counts(self._ordinary()))
        if self.may_be_wide:
            cohorts = self._cohorts()
            pairs = cohorts.add_to(pairs, cohorts.leading_companions(k))
        return _top_pairs_per_item(pairs, k)

    def _only(self, items: list) -> Baskets:
        filtered = replace(
            self,
            rows=self.rows.withColumn(
                "items", F.filter("items", lambda item: item.isin(items))
            ),
        )
        return filtered.at_most(len(items))

    def _ordinary(self) -> DataFrame:
        return self.rows.filter(size("items").between(2, self.wide_above))

    def _cohorts(self) -> _Cohorts:
        return _Cohorts.of(self.rows.filter(size("items") > self.wide_above))


def top_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return pairs.orderBy(desc("shared"), "item", "companion").limit(limit)


def _top_pairs_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [desc("shared"), "companion"], k, "rank")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "companion").agg(M.rows().alias("shared"))


def _unordered_counts(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("items", posexplode("items").alias("index", "item"))
    later_items = F.slice("items", col("index") + 2, size("items"))
    return _count_pairs(
        exploded.select("item", explode(later_items).alias("companion"))
    )


def _directed_counts(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("companions", explode("items").alias("item"))
    pairs = exploded.select("item", explode("companions").alias("companion"))
    return _count_pairs(pairs.filter(col("item") != col("companion")))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    pair_cols = [col(name) for name in ("item", "companion", "companion", "item")]
    return pairs.select(stack(lit(2), *pair_cols).alias("item", "companion"), "shared")


@dataclass(frozen=True)
class _Cohorts:
    """Items grouped by the set of large baskets containing them, with co-occurrence counts per cohort pair."""

    items: DataFrame  # item, item_cohort
    companions: DataFrame  # companion, companion_cohort
    counts: DataFrame  # item_cohort, companion_cohort, wide_shared

    @classmethod
    def of(cls, large_baskets: DataFrame) -> _Cohorts:
        items, item_baskets = cls._group(large_baskets, "items", "item")
        companions, companion_baskets = cls._group(
            large_baskets,
            "companions" if "companions" in large_baskets.columns else "items",
            "companion",
        )
        basket_cohorts = companion_baskets.groupBy("basket_id").agg(
            collect_list("companion_cohort").alias("present")
        )
        counts = (
            spread(
                item_baskets.join(basket_cohorts, "basket_id"),
                "basket_id",
                "item_cohort",
            )
            .select("item_cohort", explode("present").alias("companion_cohort"))
            .groupBy("item_cohort", "companion_cohort")
            .agg(M.rows().alias("wide_shared"))
        )
        return cls(items, companions, counts)

    @staticmethod
    def _group(
        large_baskets: DataFrame, array_col: str, item_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the item-to-cohort and basket-to-cohort mappings. A cohort's id is its smallest item id.

        Each item's set of baskets is identified by a 128-bit fingerprint, so the set never has to be collected.
        """
        cohort_col = f"{item_col}_cohort"
        basket_items = large_baskets.select(
            "basket_id", explode(array_col).alias(item_col)
        )
        fingerprint = array(
            *(bit_xor(xxhash64(lit(seed), "basket_id")) for seed in (1, 2))
        )
        members = (
            basket_items.groupBy(item_col)
            .agg(fingerprint.alias("fingerprint"))
            .select(
                item_col,
                F.min(item_col)
                .over(Window.partitionBy("fingerprint"))
                .alias(cohort_col),
            )
        )
        representatives = members.filter(col(item_col) == col(cohort_col))
        return members, basket_items.join(representatives, item_col).select(
            "basket_id", cohort_col
        )

    def leading_companions(self, k: int) -> DataFrame:
        """Return each item's top companions, counting large baskets only.

        Regular baskets can only increase a count, so any other companion must co-occur in one to reach the top ``k``.
        One extra candidate is kept because the item itself may be among them.
        """
        top_members = top_per_group(
            self.companions, ["companion_cohort"], ["companion"], k + 1, "member_rank"
        )
        candidates = self.counts.join(top_members, "companion_cohort")
        ranked = top_per_group(
            candidates,
            ["item_cohort"],
            [desc("wide_shared"), "companion"],
            k + 1,
            "rank",
        )
        return ranked.join(self.items, "item_cohort").filter(
            col("item") != col("companion")
        )

    def add_to(self, regular_counts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Sum the regular and large basket counts for every pair in ``regular_counts`` or ``candidates``."""
        join_keys = ["item", "companion"]
        return (
            regular_counts.join(candidates.select(join_keys), join_keys, "full")
            .join(self.items, "item", "left")
            .join(self.companions, "companion", "left")
            .join(self.counts, ["item_cohort", "companion_cohort"], "left")
            .select(
                *join_keys,
                (M.zero_if_null("shared") + M.zero_if_null("wide_shared")).alias(
                    "shared"
                ),
            )
        )
