"""Turn numbering and path compression for conversations that are too long for one row or one task.

Turns are numbered across the cluster and split into fixed-length segments (the ``stretch`` column). If a segment is
identical in all conversations that share the prefix before it, the trie cannot branch there. Such a segment is
compressed into one step before the paths are sorted, and its node is expanded back into a chain afterwards. A path then
has one step per segment, with individual turns only in its first segment and in segments where another conversation
diverges or ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.ratios import integer_divide
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import with_position

SEGMENT_TURNS = 1024


def _split_by_length(
    turns: DataFrame, segment_turns: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``turns`` into conversations that fit in one segment and longer ones (stored in ``scratch``, or None)."""
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = store(
        turn_counts.filter(col("count") > segment_turns).select(
            "conv_id", lit(True).alias("is_long")
        )
    )
    if long_ids.isEmpty():
        return turns, None
    flagged = lookup(turns, long_ids, "conv_id", "left")
    short_turns = flagged.filter(col("is_long").isNull()).select(turns.columns)
    return short_turns, scratch.store(flagged.filter("is_long").select(turns.columns))


def _number_by_range_partition(
    turns: DataFrame, order_by: Sequence[str], segment_turns: int
) -> DataFrame:
    """Add ``depth`` to materialized ``turns``. File position breaks ties, so duplicate rows can span partitions."""
    with_row_id = turns.withColumn("stored_at", monotonically_increasing_id())
    ranked = with_position(with_row_id, ["conv_id", *order_by, "stored_at"])
    ranked = ranked.withColumn("tile", integer_divide("position", lit(segment_turns)))
    spans = ranked.groupBy("conv_id").agg(
        F.min("position").alias("first"),
        sequence(F.min("tile"), F.max("tile")).alias("tiles"),
    )
    start_positions = spans.select("conv_id", "first", explode("tiles").alias("tile"))
    depth = col("position") - col("first") + 1
    return ranked.join(start_positions, ["conv_id", "tile"]).select(
        *turns.columns, depth.alias("depth")
    )


def with_depth(
    turns: DataFrame, order_by: Sequence[str], segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id``, ordered by ``order_by`` with nulls first.

    ``conv_id`` must not be null. No task sorts more of a conversation than one segment or its own range partition.
    """
    with ScratchDirectory(turns.sparkSession) as scratch:
        short_turns, long_turns = _split_by_length(turns, segment_turns, scratch)
        depth = (
            row_number()
            .over(Window.partitionBy("conv_id").orderBy(*order_by))
            .cast("bigint")
        )
        numbered = short_turns.withColumn("depth", depth)
        return (
            numbered
            if long_turns is None
            else numbered.unionByName(
                _number_by_range_partition(long_turns, order_by, segment_turns)
            )
        )


def _stretches(turns: DataFrame) -> DataFrame:
    """Summarize each conversation segment with its ``content`` hash, ``last`` depth, ``is_folded`` and ``steps_before``.

    Segments are compared with others that have the same prefix hash. A prefix hash collision causes an unnecessary
    comparison, which may leave a segment uncompressed but never compresses one that branches.
    """
    sorted_turns = sort_array(collect_list(struct("depth", "digest")))
    segments = turns.groupBy("conv_id", "stretch").agg(
        md5(array_join(sorted_turns["digest"], "")).alias("content"),
        count("*").alias("turns"),
        F.max("depth").alias("last"),
    )
    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = coalesce(
        bit_xor(xxhash64("stretch", "content")).over(prefix_window), lit(0)
    )
    segments = segments.withColumn("past", prefix_hash)
    # Never compress the first segment: it is shared with the short conversations, which are not compared here.
    is_compressed = (col("stretch") > 0) & (F.min("content") == F.max("content"))
    flagged = segments.join(
        segments.groupBy("stretch", "past").agg(is_compressed.alias("is_folded")),
        ["stretch", "past"],
    )
    num_steps = when(col("is_folded"), 1).otherwise(col("turns"))
    return flagged.withColumn(
        "steps_before", coalesce(F.sum(num_steps).over(prefix_window), lit(0))
    )


def _assign_steps(long_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each turn a ``step``, flag whether it ``opens`` or ``closes`` it, and count the step's ``words_before`` it."""
    turns = _number_by_range_partition(long_turns, ["turn", "digest"], segment_turns)
    turns = turns.withColumn(
        "stretch", integer_divide(col("depth") - 1, lit(segment_turns))
    )
    position_in_segment = col("depth") - col("stretch") * segment_turns
    is_uncompressed = ~col("is_folded")
    cumulative_words = F.sum("words").over(
        Window.partitionBy("conv_id", "stretch").orderBy("depth")
    )
    return turns.join(_stretches(turns), ["conv_id", "stretch"]).select(
        "conv_id",
        "depth",
        "words",
        (
            col("steps_before")
            + when(is_uncompressed, position_in_segment).otherwise(1)
        ).alias("step"),
        when(is_uncompressed, col("digest")).otherwise(col("content")).alias("digest"),
        (is_uncompressed | (position_in_segment == 1)).alias("opens"),
        (is_uncompressed | (col("depth") == col("last"))).alias("closes"),
        when(is_uncompressed, 0)
        .otherwise(cumulative_words - col("words"))
        .alias("words_before"),
    )


@dataclass(frozen=True)
class PathCompression:
    """The compressed ``steps`` to build paths from, and the ``long_turns`` needed to expand their trie back to turns.

    Steps have ``conv_id``, ``digest`` and ``words`` columns. They are ordered by ``turn`` in short conversations and by
    ``step`` in long ones.
    """

    steps: DataFrame
    long_turns: DataFrame | None = None

    @classmethod
    def of(
        cls, turns: DataFrame, segment_turns: int, scratch: ScratchDirectory
    ) -> PathCompression:
        """Compress materialized ``turns`` with ``conv_id``, ``turn``, ``digest`` and ``words`` columns.

        The steps are only valid for the lifetime of ``scratch``.
        """
        short_turns, long_turns = _split_by_length(turns, segment_turns, scratch)
        short_turns = short_turns.withColumn("step", lit(None).cast("bigint"))
        if long_turns is None:
            return cls(short_turns)
        long_turns = store(_assign_steps(long_turns, segment_turns))
        step_words = (col("words_before") + col("words")).alias("words")
        steps = long_turns.filter("closes").select(
            "conv_id", "step", "digest", step_words
        )
        return cls(
            short_turns.unionByName(steps, allowMissingColumns=True),
            long_turns.drop("digest"),
        )

    def unfolded_nodes(self, nodes: DataFrame) -> DataFrame:
        """Expand each step into a chain with one node per turn. These differ only in depth, links and token counts."""
        if self.long_turns is None:
            return nodes
        expanded = nodes.withColumnRenamed("depth", "step").join(
            self.long_turns, ["conv_id", "step"], "left"
        )
        tokens_saved_before = (col("n_convs") - 1) * coalesce("words_before", lit(0))
        column_updates = {
            "depth": coalesce("depth", "step"),
            "parent_conv_id": when(~col("opens"), col("conv_id")).otherwise(
                col("parent_conv_id")
            ),
            "n_children": when(~col("closes"), 1).otherwise(col("n_children")),
            "saved_tokens": col("saved_tokens") - tokens_saved_before,
            "n_tokens": coalesce("words", "n_tokens"),
        }
        return expanded.withColumns(column_updates).select(nodes.columns)

    def unfolded_members(self, members: DataFrame) -> DataFrame:
        """Set each member's depth to that of its last turn. Joining on ``member_id`` avoids hot keys from duplicates."""
        if self.long_turns is None:
            return members
        lengths = self.long_turns.groupBy(col("conv_id").alias("member_id")).agg(
            F.max("depth").alias("turns")
        )
        with_lengths = members.join(lengths, "member_id", "left")
        return with_lengths.withColumn("depth", coalesce("turns", "depth")).select(
            members.columns
        )
