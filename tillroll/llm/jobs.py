"""Jobs that run each corpus operator on a data directory, using the training corpus settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic,
quality), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url), ``conversations`` (conv_id, turn, role,
text) and ``benchmark`` (item_id, text). Jobs that train a model hold out a subset of the documents and flag it in their
output. The split is based on the CRC-32 of the id so that other tools can reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
    when,
)

from tillroll.llm import quality
from tillroll.llm.embedding_dedup import link_embeddings
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.language_model import score_documents
from tillroll.llm.license_templates import BASE_PHRASES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.minhash import find_near_duplicates
from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import SEQUENCE_LENGTH, pack
from tillroll.llm.prefix_trie import build_prefix_trie
from tillroll.llm.ranked_search import rank_documents
from tillroll.llm.signatures import MinHash
from tillroll.llm.tokenizing import tokenize_and_chunk
from tillroll.llm.toxicity import THRESHOLD, ToxicityClassifier
from tillroll.llm.url_filters import ALLOW, BLOCK, Rule, filter_urls, rule_table
from tillroll.llm.voters import MAX_MINED_TERMS

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
MIN_SEATS = 1000  # minimum average number of blocks allocated per source; the block size is reduced to reach it

SITE_PRIORITY = 1
SITE_RULES = (
    Rule(BLOCK, "net", "/", SITE_PRIORITY),
    Rule(ALLOW, "example.net", "/en/", SITE_PRIORITY),
    Rule(BLOCK, "example.com", "/de/", SITE_PRIORITY),
    Rule(ALLOW, "org", "/fr/", SITE_PRIORITY),
)
# Hostname keywords that indicate advertising, adult content, gambling, drug sales, piracy or spam.
UNWANTED_HOST_WORDS = "ads adserver adult porn xxx bets betting casino poker pills viagra warez spam".split()
KEYWORD_RULES = tuple(Rule(BLOCK, f"*^{word}^*") for word in UNWANTED_HOST_WORDS)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of matches for the three base phrases.

    ``score`` is the document's highest template coverage, or 0 if no licence is found.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    spans = col("license_spans")
    base_spans = F.filter(spans, lambda span: span["phrase"].isin(list(BASE_PHRASES)))
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def packing_manifest(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with its token ids replaced by a checksum."""
    chunks_df = tokenize_and_chunk(docs, sequence_length, tokenizer_file)
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), sequence_length
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack document tokens into training sequences with the minimum bin slack heuristic and return the manifest."""
    return packing_manifest(
        read(spark, data_dir, "documents"), sequence_length, tokenizer_file
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its connected component."""
    return link_embeddings(read(spark, data_dir, "embeddings"), threshold)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained on 90% of the documents."""
    scored_corpus = score_documents(
        read(spark, data_dir, "documents"), ~in_fold(0, 10), order
    )
    return scored_corpus.scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scored_corpus.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the language labels of 75% of the documents."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(docs)
    score = col("lang_score").alias("score")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", score, "ambiguous"
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept after deduplication."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinHash(shingle_words, threshold)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to hostname keyword rules.

    ``decided_by`` identifies the rule that was applied, whether a site rule or a keyword rule.
    """
    verdicts_df = filter_urls(
        read(spark, data_dir, "pages"), rule_table(spark, SITE_RULES + KEYWORD_RULES)
    )
    site_rule = when(col("priority") == SITE_PRIORITY, col("rule")).alias("rule")
    return verdicts_df.select(
        "page_id", "host", "path", site_rule, "verdict", col("rule").alias("decided_by")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: dict | Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    block_words: int = 1024,
    min_seats: int = MIN_SEATS,
) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    docs = read(spark, data_dir, "documents")
    mix = mix_sources(
        docs, weights, share, max_repeats, block_words, seed=seed, min_seats=min_seats
    )
    effective_block_words = lit(mix.block_words).alias("block_words")
    return mix.documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        effective_block_words,
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    max_terms: int = MAX_MINED_TERMS,
) -> DataFrame:
    """Score document toxicity with a model trained on labelling functions and the labels of 75% of the documents."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    train_labels_df = read(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = ToxicityClassifier.fit(
        docs, train_labels_df, max_terms=max_terms
    ).score(docs)
    score = col("toxicity")
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score"), predicted
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its last turn, its members and the words saved by sharing it."""
    turns_df = read(spark, data_dir, "conversations")
    return build_prefix_trie(turns_df).with_turns(turns_df)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = quality.THRESHOLD,
    max_positives: int = quality.MAX_POSITIVES,
) -> DataFrame:
    """Score document quality with a model trained on all texts and the positive labels from 80% of the documents."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    positives_df = read(spark, data_dir, "labels").filter(
        ~is_held_out & (col("quality") == 1)
    )
    scored_df = quality.QualityClassifier.fit(docs, positives_df, max_positives).score(
        docs
    )
    score = col("quality_score")
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score"), predicted
    )


def benchmark_matches(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top documents by BM25 for each benchmark item, as candidates for training data contamination."""
    return rank_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), limit
    )
