"""Pipeline that converts raw documents into packed training sequences.

Filters out toxic documents and those with an ambiguous language, keeps one document per near-duplicate cluster,
mixes the sources according to their weights, and packs the result into sequences of 2,048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.drop_unclear_language),
    ("minhash_near_dedup", stages.keep_one_of_each),
    ("source_mixing", stages.mix_to_weights),
    ("best_fit_packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in ``sf_dir`` and return the packed document chunks."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
