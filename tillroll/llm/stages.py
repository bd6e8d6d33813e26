"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return rows of
their input unchanged, whatever the schema, and empty input gives empty output. Texts of any length are processed
without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillroll.llm.jobs import (
    MAX_REPEATS,
    MIN_SEATS,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    packing_manifest,
    read,
)
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.minhash import drop_near_duplicates
from tillroll.llm.mixing import mix_sources
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.llm.toxicity import THRESHOLD, ToxicityClassifier
from tillroll.llm.voters import MAX_MINED_TERMS

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct, so that columns added by an operator cannot overwrite it."""
    return docs.select("text", struct("*").alias("row"))


def drop_toxic(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    max_terms: int = MAX_MINED_TERMS,
) -> DataFrame:
    """Keep documents with toxicity below `THRESHOLD`, using a classifier trained on ``docs`` and the ``labels`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Labels that yield more than
    ``max_terms`` abusive words and stems are rejected.
    """
    classifier = ToxicityClassifier.fit(
        docs, read(spark, data_dir, "labels"), max_terms=max_terms
    )
    return (
        classifier.score(_wrap_rows(docs))
        .filter(col("toxicity") < THRESHOLD)
        .select("row.*")
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that are unambiguously in one of the ``lang`` column's languages, regardless of their own label.

    Null texts and texts without letters are dropped. If no row has a language label, all rows are kept. A tie between
    two languages counts as ambiguous, and duplicate rows are kept or dropped together.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs
    return (
        identifier.identify(_wrap_rows(docs)).filter(~col("ambiguous")).select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Texts without words are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Texts without words are dropped.

    Duplicate rows are sampled together, and ties for a block are broken in favour of the earlier source.
    """
    return mix_sources(
        docs, SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS, min_seats=MIN_SEATS
    ).apply(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the position of every chunk in the training sequences. Upsampled documents are packed once per copy."""
    return packing_manifest(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir``, materialising each stage's output as Parquet."""
    docs = read(spark, data_dir, "documents")
    with ScratchDirectory(spark) as scratch:
        for stage in stages[:-1]:
            docs = scratch.store(stage(spark, docs, data_dir))
        return store(stages[-1](spark, docs, data_dir))
