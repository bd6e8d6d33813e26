"""Product search and product description maintenance.

Each search processes the whole search requests table, or a single ``text`` query with optional ``filters`` such as
``{"max_price": 300}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import Mart, Workspace
from tillroll.operators import descriptions, search, semantic
from tillroll.operators.replies import ResponseCache, TextGenerator
from tillroll.operators.search import EQUALITY_FILTERS
from tillroll.operators.search_index import SearchIndex
from tillroll.session import create_small_df
from tillroll.sources.schemas import DESCRIPTION_UPDATES, PRODUCTS, SEARCH_REQUESTS


def _get_search_requests(
    mart: Mart, text: str | None, filters: dict | None
) -> DataFrame:
    if text is None and not filters:
        return mart.table(SEARCH_REQUESTS)
    types = {"max_price": "bigint"} | {
        name: PRODUCTS.schema[name].dataType.simpleString() for name in EQUALITY_FILTERS
    }
    if unknown := sorted(set(filters or ()) - set(types)):
        raise ValueError(f"cannot filter on {unknown}; the filters are {sorted(types)}")
    ddl = ", ".join(
        ["request_id bigint", "query_text string", *map(" ".join, types.items())]
    )
    return create_small_df(
        mart.spark, [{"request_id": 0, "query_text": text, **(filters or {})}], ddl
    )


def keyword_product_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    filters: dict | None = None,
) -> DataFrame:
    """Return all products matching each request's keyword, with pack size and list margin."""
    mart = Mart(spark, data_dir)
    return search.keyword_search(
        _get_search_requests(mart, text, filters), mart.products
    )


def search_hits_with_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    filters: dict | None = None,
) -> DataFrame:
    """Return sales for the products matched by each keyword search."""
    mart = Mart(spark, data_dir)
    return search.hits_with_sales(
        _get_search_requests(mart, text, filters), mart.products, mart.lines
    )


def ranked_product_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    filters: dict | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the most relevant product descriptions for each request."""
    mart = Mart(spark, data_dir)
    return search.ranked_search(
        _get_search_requests(mart, text, filters), mart.products, limit
    )


def search_maintained_index(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    filters: dict | None = None,
    limit: int = 10,
    catch_up: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the most relevant current descriptions for each request from the persisted index.

    The index is built only once. Pending product changes and description updates are applied before searching;
    disable ``catch_up`` if other jobs already apply them.
    """
    mart = Mart(spark, data_dir)
    index = SearchIndex(Workspace(spark, work_dir), mart.products)
    if catch_up:
        index.follow(mart.products)
        index.apply(descriptions.latest_updates(mart.table(DESCRIPTION_UPDATES)))
    return index.search(_get_search_requests(mart, text, filters), limit)


def semantic_product_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = None,
    filters: dict | None = None,
    synonyms: dict | str | None = None,
    choices: str | None = None,
    limit: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the products most semantically similar to each request, even if they share no terms with it.

    ``synonyms`` is a mapping or the path to a Parquet thesaurus (said, means). ``choices`` is the path to a Parquet
    click log (query_text, product_id), used to learn expansion terms from shoppers' queries.
    Term and product embeddings are persisted and retrained only when the catalogue or expansion terms change.
    """
    mart = Mart(spark, data_dir)
    synonyms = spark.read.parquet(synonyms) if isinstance(synonyms, str) else synonyms
    expansion_terms = (
        semantic.get_expansion_terms(spark.read.parquet(choices)) if choices else None
    )
    model = semantic.SemanticModel.stored(
        Workspace(spark, work_dir), mart.products, expansion_terms
    )
    return semantic.semantic_search(
        _get_search_requests(mart, text, filters), mart.products, limit, synonyms, model
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    product_ids: Sequence[str] = (),
    limit: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Recommend substitutes for ``product_ids`` (default: all products) by semantic nearest-neighbour search."""
    products = Mart(spark, data_dir).products
    query_df = (
        products.filter(col("product_id").isin(list(product_ids)))
        if product_ids
        else products
    )
    return semantic.similar_products(
        semantic.SemanticModel.stored(Workspace(spark, work_dir), products),
        query_df,
        limit,
    )


def describe_products(
    spark: SparkSession,
    data_dir: str,
    *,
    writer: TextGenerator | None = None,
    writer_name: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Regenerate every description in the working product table using ``writer`` (default: an offline template).

    Responses are cached under ``writer_name``, so subsequent runs send only uncached prompts.
    """
    workspace = Workspace(spark, work_dir)
    products = workspace.working_copy(data_dir, PRODUCTS)
    cache = ResponseCache(
        workspace, writer or descriptions.template_generator(), writer_name
    )
    products.replace(
        descriptions.with_generated_descriptions(products.read(), cache).drop(
            "asked_by"
        )
    )
    return products.read().select(
        "product_id", descriptions.product_facts().alias("facts"), "product_description"
    )


def merge_description_updates(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge each product's latest description update into the working product table."""
    products = Workspace(spark, work_dir).working_copy(data_dir, PRODUCTS)
    products.replace(
        descriptions.merge_updates(
            products.read(), Mart(spark, data_dir).table(DESCRIPTION_UPDATES)
        )
    )
    return products.read().select(
        "product_id", "product_description", "update_id", "updated_at"
    )
