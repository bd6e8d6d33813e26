"""Data skew tests for corpora in which most rows have a null or duplicate id."""

import pytest
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from tests.plans import largest_task_share
from tillroll.llm.linear import sample_training_rows
from tillroll.llm.minhash import drop_near_duplicates
from tillroll.llm.mixing import mix_sources


@pytest.fixture
def docs(spark, shuffle_joins):
    """Return 9,000 distinct documents: 6,000 with a null id, 2,000 with id -1 and 1,000 with unique ids."""
    row_id = col("id")
    doc_id = when(row_id % 9 == 0, row_id).when(row_id % 9 < 3, -1)
    text = concat(lit("word"), row_id.cast("string"))
    df = spark.range(9000, numPartitions=16)
    return df.select(
        doc_id.alias("doc_id"), text.alias("text"), lit("web").alias("source")
    )


def test_deduplication_avoids_task_skew(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.agg(
        count("*"), count("doc_id"), count_if(col("doc_id") == -1)
    ).first() == (7001, 1001, 1)
    assert largest_task_share(deduplicated_df) < 0.4


def test_source_mixing_avoids_task_skew(docs):
    mixed_df = mix_sources(docs, [1], share=2, max_repeats=2).apply(docs)
    assert mixed_df.count() == 18_000
    assert largest_task_share(mixed_df) < 0.4


def test_training_sample_is_stable_with_duplicate_ids_and_rows(docs):
    sample_df = sample_training_rows(docs, lit(0.1), seed=0)
    assert sample_df.count() == pytest.approx(900, rel=0.15)
    assert set(
        sample_training_rows(docs.union(docs), lit(0.1), seed=0).collect()
    ) == set(sample_df.collect())
