"""Synonym rewriting for search queries. The thesaurus is joined to the query phrases, so it can be any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    trim,
    when,
)

from tillroll.sources.workspace import checkpoint

THESAURUS_SCHEMA = "said string, means string"


def _is_inside_word(position: Column) -> Column:
    """Check for a Latin letter or digit both at and just before ``position`` in ``text``. Japanese has no word delimiters."""
    return substring(concat(lit(" "), "text"), position, 2).rlike("[a-z0-9]{2}")


def _extract_phrases(queries_df: DataFrame, lengths: list[int]) -> DataFrame:
    """Extract all substrings of the given ``lengths`` that do not split a word, with their ``[start, end)`` offsets."""
    start, end = col("start"), col("end")
    starts_df = queries_df.withColumn(
        "start", explode(sequence(lit(1), F.length("text") + 1))
    )
    return (
        starts_df.filter(~_is_inside_word(start))
        .withColumn(
            "end", explode(transform(lit(lengths), lambda length: start + length))
        )
        .filter((end <= F.length("text") + 1) & ~_is_inside_word(end))
        .select(
            "search_id",
            "start",
            "end",
            substring("text", start, end - start).alias("said"),
        )
    )


def _replaced(matches: Column) -> Column:
    """Replace the sorted ``matches`` in ``text``, skipping any that overlap an earlier replacement."""

    def make_accumulator(output: Column, next_position: Column) -> Column:
        return struct(output.alias("done"), next_position.alias("rest"))

    def apply_match(acc: Column, match: Column) -> Column:
        unmatched_text = substring("text", acc["rest"], match["start"] - acc["rest"])
        output = concat(acc["done"], unmatched_text, lit(" "), match["means"], lit(" "))
        return when(
            match["start"] >= acc["rest"], make_accumulator(output, match["end"])
        ).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return concat(acc["done"], substr("text", acc["rest"]))

    return aggregate(
        matches, make_accumulator(lit(""), lit(1)), apply_match, append_remainder
    )


def apply_synonyms(searches: DataFrame, thesaurus: DataFrame) -> DataFrame:
    """Replace thesaurus phrases (``said``) in each query's ``text`` with their synonyms (``means``).

    Both inputs must be lowercase, and ``searches`` must have one row per ``search_id``. Matching is a single
    leftmost-longest pass, so replacements are never rewritten. Each replacement is padded with spaces. A phrase with
    several synonyms expands to all of them, and one with only an empty or null synonym is removed. Entries with a
    blank phrase are ignored.
    """
    synonyms = array_join(sort_array(collect_set("means")), " ").alias("means")
    synonyms_df = checkpoint(
        thesaurus.filter(trim("said") != "").groupBy("said").agg(synonyms)
    )
    lengths = synonyms_df.agg(collect_set(F.length("said"))).first()[0]
    if not lengths:
        return searches
    match = struct("start", (-col("end")).alias("longest_first"), "end", "means")
    matched_phrases_df = _extract_phrases(
        searches.select("search_id", "text"), lengths
    ).join(synonyms_df, "said")
    matches_df = matched_phrases_df.groupBy("search_id").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    rewritten_text = coalesce(_replaced(col("matches")), "text")
    return (
        searches.join(matches_df, "search_id", "left")
        .withColumn("text", rewritten_text)
        .select(searches.columns)
    )
