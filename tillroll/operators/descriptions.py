"""Generate product descriptions and merge description updates into the product table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    trim,
    when,
)

from tillroll.operators.replies import ResponseCache, TextGenerator

# Asks for one plain Japanese paragraph of at most 150 characters, addressed to retail buyers.
INSTRUCTION = "小売のバイヤーに次の商品を紹介します。装飾のない日本語の一段落、150文字までにまとめてください。\n"
UNKNOWN_BRAND = "不明"

_UPDATE_FIELDS = ["updated_at", "update_id", "product_description"]


def product_facts() -> Column:
    """Format a product's attributes for the prompt. Returns null if the list price is null."""
    facts = format_string(
        "商品名: %s / ブランド: %s / メーカー: %s / カテゴリ: %s>%s>%s / 定価: %s円",
        "product_name",
        coalesce("brand_name", lit(UNKNOWN_BRAND)),
        "manufacturer_name",
        "category_large",
        coalesce("category_medium", lit("")),
        coalesce("category_small", lit("")),
        "unit_price",
    )
    return when(col("unit_price").isNotNull(), facts)


def template_generator() -> TextGenerator:
    """Return a text generator that restates each prompt's product facts as a sentence, without a language model."""
    instruction = INSTRUCTION
    return (
        lambda prompts: prompts.str.removeprefix(instruction)
        .str.replace(": ", "は")
        .str.replace(" / ", "、")
        + "です。"
    )


def with_generated_descriptions(
    products: DataFrame, response_cache: ResponseCache, run_id: str = ""
) -> DataFrame:
    """Set each product's description to the generated response, and add the run that requested it as ``asked_by``.

    Prompts are deduplicated, and those with a cached response are not sent to the generator.
    """
    with_prompts = products.withColumn(
        "prompt", concat(lit(INSTRUCTION), product_facts())
    )
    with_responses = with_prompts.join(
        response_cache.to(with_prompts, run_id), "prompt", "left"
    )
    return with_responses.withColumn("product_description", col("reply")).select(
        *products.columns, "asked_by"
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each product's latest update by timestamp, then id. Supports streaming, with one state row per product."""
    latest = updates.groupBy("product_id").agg(
        F.max(struct(*_UPDATE_FIELDS)).alias("newest")
    )
    return latest.select("product_id", "newest.*")


def merge_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each product's latest description into the product table, trimming surrounding spaces.

    The table stores the applied ``update_id`` and ``updated_at``, so a late-arriving older update is ignored.
    Replaying the current update restores its description.
    """
    if "update_id" not in products.columns:
        null_cols = {
            name: lit(None).cast(updates.schema[name].dataType)
            for name in ("update_id", "updated_at")
        }
        products = products.withColumns(null_cols)
    latest = latest_updates(updates).withColumn(
        "product_description", trim("product_description")
    )
    incoming = latest.select("product_id", struct(*_UPDATE_FIELDS).alias("offered"))
    is_latest = struct("offered.updated_at", "offered.update_id") >= struct(
        "updated_at", "update_id"
    )
    resolved = when(col("offered").isNotNull() & is_latest, col("offered")).otherwise(
        struct(*_UPDATE_FIELDS)
    )
    merged = products.join(incoming, "product_id", "left").withColumns(
        {name: resolved[name] for name in _UPDATE_FIELDS}
    )
    return merged.drop("offered")
