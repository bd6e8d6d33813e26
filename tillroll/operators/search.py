"""Batch product search over a table of requests.

Requests are matched to products through an inverted index, never a cross join. Requests are the large side of the
join, so they stay distributed and the index is broadcast whenever the catalogue's measured size allows it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    log,
    lower,
    md5,
    min_by,
    rlike,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.text import literal_grams, tokens, wildcard_regex
from tillroll.operators.catalog import list_price_margin
from tillroll.operators.joins import (
    fits_broadcast,
    detect_hot_keys,
    salted_join,
    spread,
)
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import PRODUCT_LABELS
from tillroll.sources.workspace import checkpoint

# Product attributes that a request table may include as optional filter columns, in addition to ``max_price``.
EQUALITY_FILTERS = (
    "product_name",
    "brand_name",
    "manufacturer_name",
    "category_large",
    "category_medium",
    "category_small",
    "unit_price",
    "cost_price",
    "is_new_product",
)
KEYWORD_FIELDS = ("product_name", "brand_name", "product_description")

# BM25 as in Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
K1 = 1.2
B = 0.75

MAX_BROADCAST_CHARS = 4_000_000  # Total catalogue text length; an index has only a few small entries per character

JoinStrategy = Callable[[DataFrame], DataFrame]


def choose_catalog_join_strategy(products: DataFrame) -> JoinStrategy:
    """Return a join hint for catalogue-derived tables: broadcast if the text is small enough, otherwise a no-op."""
    total_chars = F.sum(length(concat_ws("", *products.columns)))
    return (
        broadcast
        if fits_broadcast(products, total_chars, MAX_BROADCAST_CHARS)
        else lambda df: df
    )


def with_filters(requests: DataFrame, **columns: Column) -> DataFrame:
    """Select ``request_id``, the given ``columns``, and the request's filters packed into the ``wanted`` struct."""
    filter_columns = [name for name in EQUALITY_FILTERS if name in requests.columns]
    max_price = (
        col("max_price") if "max_price" in requests.columns else lit(None).cast("long")
    )
    filters = struct(*filter_columns, max_price.alias("max_price")).alias("wanted")
    return requests.select(
        "request_id", *(value.alias(name) for name, value in columns.items()), filters
    )


def within_filters(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that pass the filters in ``wanted``. A null attribute fails any filter set on it."""
    filters = col("wanted")
    conditions = [
        filters[name].isNull()
        | (
            col("unit_price") <= filters[name]
            if name == "max_price"
            else col(name) == filters[name]
        )
        for name in candidates.schema["wanted"].dataType.names
    ]
    return candidates.filter(reduce(and_, conditions))


def _search_columns(requests: DataFrame) -> list[str]:
    return [name for name in requests.columns if name != "request_id"]


def _search_id(requests: DataFrame) -> Column:
    return md5(to_json(struct(*_search_columns(requests)))).alias("search_id")


def deduplicate_searches(requests: DataFrame) -> DataFrame:
    """Return the distinct searches in ``requests``, each keyed by a ``search_id`` hashed from its columns."""
    return (
        requests.select(_search_columns(requests))
        .distinct()
        .select("*", _search_id(requests))
    )


def join_results_to_requests(
    requests: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the ``results`` for searches from `deduplicate_searches` back to every request, salting hot keys."""
    request_keys = checkpoint(requests.select("request_id", _search_id(requests)))
    return salted_join(
        request_keys,
        results,
        "search_id",
        detect_hot_keys(request_keys, "search_id"),
        how,
        "request_id",
    ).drop("search_id")


def _keyword_requests(requests: DataFrame) -> DataFrame:
    return with_filters(requests, keyword=coalesce(lower("query_text"), lit("")))


def _keyword_matches(
    searches: DataFrame, id_column: str, products: DataFrame
) -> DataFrame:
    """Return one row per search and matching product.

    A product can only match if it contains every character unigram and bigram of the keyword. Candidates are retrieved
    by the rarest n-gram and then verified against the full keyword. This runs once per distinct keyword, and the
    matches are joined back to the searches with hot keywords salted to avoid skew.
    """
    join_hint = choose_catalog_join_strategy(products)
    lowercased = products.withColumns(
        {f"lower_{name}": lower(name) for name in KEYWORD_FIELDS}
    )
    texts = [col(f"lower_{name}") for name in KEYWORD_FIELDS]
    index = checkpoint(
        spread(lowercased, "product_id")
        .select(
            "product_id", explode(literal_grams(concat_ws("%", *texts))).alias("gram")
        )
        .groupBy("gram")
        .agg(collect_list("product_id").alias("holders"))
    )
    rarest_ngrams = (
        searches.select("keyword")
        .distinct()
        .withColumn("gram", explode(literal_grams("keyword")))
        .join(
            join_hint(index.select("gram", size("holders").alias("frequency"))),
            "gram",
            "left",
        )
        .groupBy("keyword")
        .agg(min_by("gram", struct(M.zero_if_null("frequency"), "gram")).alias("gram"))
    )
    candidates = (
        spread(rarest_ngrams, "keyword")
        .withColumn(
            "pattern", when(col("keyword").rlike("[%_]"), wildcard_regex("keyword"))
        )
        .join(join_hint(index), "gram")
        .withColumn("product_id", explode("holders"))
    )
    pattern = col("pattern")
    match_conditions = [
        when(pattern.isNull(), text.contains(col("keyword"))).otherwise(
            rlike(text, pattern)
        )
        for text in texts
    ]
    matches = candidates.join(join_hint(lowercased), "product_id").filter(
        reduce(or_, match_conditions)
    )
    return within_filters(
        salted_join(
            searches,
            matches,
            "keyword",
            detect_hot_keys(searches, "keyword"),
            by=id_column,
        )
    )


def keyword_search(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return every product whose name, brand or description contains a request's query text, ignoring case.

    As in SQL ``LIKE``, ``%`` matches any sequence of characters and ``_`` matches one. A request without query text
    returns all products that pass its filters.
    """
    enriched = products.withColumns(
        {
            "unit_size": concat("unit_volume", "unit_measure"),
            "margin_pct": list_price_margin(),
        }
    )
    return _keyword_matches(_keyword_requests(requests), "request_id", enriched).select(
        "request_id",
        *PRODUCT_LABELS,
        "unit_price",
        "cost_price",
        "unit_size",
        "is_new_product",
        "margin_pct",
    )


def hits_with_sales(
    requests: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the number of `keyword_search` matches, their total sales and the top seller for each request."""
    keyword_requests = _keyword_requests(requests)
    product_sales = lines.groupBy("product_id").agg(
        M.zero_if_null(M.sales()).alias("sold")
    )
    best_seller = F.min(
        when(col("sold").isNotNull(), struct(-col("sold"), "product_id"))
    )["product_id"]
    results = (
        _keyword_matches(
            deduplicate_searches(keyword_requests),
            "search_id",
            checkpoint(products.join(product_sales, "product_id", "left")),
        )
        .groupBy("search_id")
        .agg(
            M.rows().alias("matched_products"),
            count("sold").alias("selling_products"),
            F.sum("sold").alias("total_sales"),
            best_seller.alias("top_product_id"),
        )
    )
    return join_results_to_requests(keyword_requests, results, "left").fillna(0)


def build_term_index(documents: DataFrame, terms: Column) -> DataFrame:
    """Build ``(token, product_id, term_count, description_tokens)`` postings from each product's ``terms`` array."""
    return (
        documents.select("product_id", terms.alias("terms"))
        .select(
            "product_id",
            "terms",
            size("terms").cast("long").alias("description_tokens"),
        )
        # A plain explode makes Spark add a filter on the array's size, which would tokenize every text again.
        .select(
            "product_id", "description_tokens", explode_outer("terms").alias("token")
        )
        .dropna(subset="token")
        .groupBy("token", "product_id")
        .agg(
            M.rows().alias("term_count"),
            F.max("description_tokens").alias("description_tokens"),
        )
    )


def build_description_index(products: DataFrame) -> DataFrame:
    """Build an inverted index of the product descriptions."""
    return build_term_index(
        spread(products, "product_id"), tokens("product_description")
    )


def rarity(doc_freq: Column, num_docs: int) -> Column:
    return log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def saturation(mean_length: Column | float) -> Column:
    """Compute the BM25 term frequency component from ``term_count``, normalized by description length."""
    term_freq = col("term_count")
    return (
        (K1 + 1)
        * term_freq
        / (term_freq + K1 * (1 - B + B * col("description_tokens") / mean_length))
    )


def get_index_stats(index: DataFrame) -> tuple[int, float]:
    """Return the number of indexed descriptions and their mean length in tokens."""
    num_docs, total_tokens = index.agg(M.products(), F.sum("term_count")).first()
    return num_docs, total_tokens / num_docs if num_docs else 1.0


def bm25_weights(index: DataFrame) -> DataFrame:
    """Return ``(token, product_id, weight)``, where ``weight`` is the posting's contribution to a BM25 score."""
    index = checkpoint(index)
    num_docs, mean_length = get_index_stats(index)
    weight = rarity(M.rows().over(Window.partitionBy("token")), num_docs) * saturation(
        mean_length
    )
    return index.select("token", "product_id", weight.alias("weight"))


def top_k_hits(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products per search by score rounded to six decimals, breaking ties by lowest id."""
    rounded = scores.withColumn("rounded_score", F.round("score", 6))
    return top_per_group(
        rounded, ["search_id"], [desc("rounded_score"), "product_id"], k, "hit_rank"
    )


def tokenize_requests(requests: DataFrame) -> DataFrame:
    return with_filters(
        requests, terms=sort_array(array_distinct(tokens("query_text")))
    )


def ranked_search(
    requests: DataFrame,
    products: DataFrame,
    k: int = 10,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` products that pass each request's filters, ranked by BM25 on the description.

    ``index`` is the output of `build_description_index` and is built if omitted. Every call computes weights for the
    entire index, so prefer a `SearchIndex` for many small calls.
    """
    join_hint = choose_catalog_join_strategy(products)
    weights = bm25_weights(
        build_description_index(products) if index is None else index
    )
    tokenized_requests = tokenize_requests(requests)
    scores = (
        spread(deduplicate_searches(tokenized_requests), "search_id")
        .withColumn("token", explode("terms"))
        .join(join_hint(weights.join(products, "product_id")), "token")
        .transform(within_filters)
        .groupBy("search_id", "product_id")
        .agg(F.sum("weight").alias("score"))
    )
    return join_results_to_requests(tokenized_requests, top_k_hits(scores, k)).select(
        "request_id", "hit_rank", "product_id", "score"
    )
