"""Semantic search trained on the catalogue itself, with no language model required.

Each product is a sparse row of weighted terms, normalized for character width, case and kana script. A truncated SVD
of those rows gives every term and product a dense vector (latent semantic analysis; Deerwester et al., 1990), so that
co-occurring terms lie close together, as do products with similar terms. A query vector is the sum of its term
vectors, and its nearest products are returned even if they share no term with the query.

A single kanji carries meaning, while kana bigrams are mostly grammar or noise. The terms are therefore words, kanji
unigrams, kanji bigrams and character trigrams; a kana bigram counts only if it is a whole word in the catalogue.

Two optional sources cover vocabulary missing from the catalogue, such as other languages or words describing a need. A
thesaurus rewrites queries with synonyms. A click log adds query terms to the clicked products before the SVD
(document expansion), which generalizes those terms to similar products that have no clicks yet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    pandas_udf,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.functions import measures as M
from tillroll.operators import search, thesaurus, vectors
from tillroll.operators.joins import spread
from tillroll.operators.sales import CATEGORY_LEVELS
from tillroll.operators.vectors import TermSpace
from tillroll.session import create_small_df
from tillroll.sources.workspace import Workspace, checkpoint

CATEGORY_WEIGHT = 2.0  # Boost for category terms relative to name and description terms
CONFIDENT_SHARE = 0.5  # Minimum fraction of query terms in the vocabulary for a hit to be marked confident
MIN_CLICKS = 2  # Minimum clicks on a product from queries containing a term before that term is added to it
MAX_EXPANSION_TERMS = 64  # Per-product cap, so expansion terms do not outweigh a best seller's own description

Synonyms = Mapping[str, str] | DataFrame | None

_TABLES = ("vocabulary", "term_vectors", "product_vectors")
_CATEGORY_MARK, _SHORT_WORD_MARK = "#", "="  # Token prefixes that never occur in a word
_KANJI = r"\p{IsHan}"
_HIRAGANA = "[ぁ-ゖ]"
_KATAKANA = "[ァ-ヶー]"
_JAPANESE = f"[{_KANJI}{_HIRAGANA}{_KATAKANA}]"
_SHORT_WORD = f"(?<!{_JAPANESE}){_JAPANESE}{{1,2}}(?!{_JAPANESE})|(?<!{_KATAKANA}){_KATAKANA}{{2}}(?!{_KATAKANA})"


def _normalize_text(text: Column) -> Column:
    """Apply Unicode NFKC normalization and lowercase the text."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.fillna("").str.normalize("NFKC").str.lower()

    return normalize(text)


def _extract_overlapping_matches(text_column: str, pattern: str) -> Column:
    """Extract all matches of ``pattern``, including overlapping ones."""
    return regexp_extract_all(text_column, lit(f"(?=({pattern}))"), 1)


def _terms(text_column: str, short_word_pattern: str) -> Column:
    """Tokenize normalized text, converting katakana to hiragana only after tokenization."""
    terms = concat(
        regexp_extract_all(text_column, lit(f"[a-z0-9]+|{_KANJI}"), 0),
        _extract_overlapping_matches(text_column, f"{_KANJI}{{2}}"),
        _extract_overlapping_matches(text_column, f"{_JAPANESE}{{3}}"),
        transform(
            _extract_overlapping_matches(text_column, short_word_pattern),
            lambda word: concat(lit(_SHORT_WORD_MARK), word),
        ),
    )
    katakana, hiragana = (
        "".join(map(chr, range(ord(first), ord(last) + 1)))
        for first, last in ("ァヶ", "ぁゖ")
    )
    return transform(terms, lambda term: translate(term, katakana, hiragana))


def _postings(products: DataFrame) -> DataFrame:
    """Build ``(product_id, token, on_shelf, in_title)`` postings for product terms plus one marker per category."""
    text_fields = {
        "shelf": concat_ws(" ", *CATEGORY_LEVELS),
        "name": concat_ws(" ", "product_name", "brand_name"),
        "body": col("product_description"),
    }
    category_markers = array(
        *(concat(lit(f"{_CATEGORY_MARK}{level} "), level) for level in CATEGORY_LEVELS)
    )
    normalized = spread(products, "product_id").withColumns(
        {name: _normalize_text(text) for name, text in text_fields.items()}
    )
    tokenized = normalized.withColumns(
        {name: _terms(name, _SHORT_WORD) for name in text_fields}
    )
    tokenized = tokenized.withColumn(
        "shelf", concat("shelf", array_compact(category_markers))
    )
    is_category_term = array_contains("shelf", col("token"))
    return tokenized.withColumn(
        "token", explode_outer(array_distinct(concat(*text_fields)))
    ).select(
        "product_id",
        "token",
        is_category_term.alias("on_shelf"),
        (is_category_term | array_contains("name", col("token"))).alias("in_title"),
    )


def get_expansion_terms(
    clicks: DataFrame,
    min_clicks: int = MIN_CLICKS,
    max_terms: int = MAX_EXPANSION_TERMS,
) -> DataFrame:
    """Return ``(product_id, token)`` expansion terms from a log with one ``(product_id, query_text)`` row per click.

    Each product gets its top ``max_terms`` terms by click count, with ties broken by token and a minimum of
    ``min_clicks``. Rows with a null are ignored. Duplicate rows are aggregated first, so each is tokenized only once.
    """
    click_counts = (
        clicks.select("product_id", "query_text")
        .dropna()
        .groupBy("product_id", "query_text")
        .count()
    )
    terms = click_counts.withColumn("text", _normalize_text(col("query_text"))).select(
        "product_id",
        "count",
        explode(array_distinct(_terms("text", _SHORT_WORD))).alias("token"),
    )
    term_clicks = terms.groupBy("product_id", "token").agg(
        F.sum("count").alias("choices")
    )
    rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("choices"), "token")
    )
    ranked = term_clicks.where(col("choices") >= min_clicks).withColumn("place", rank)
    return checkpoint(
        ranked.where(col("place") <= max_terms).select("product_id", "token")
    )


def _add_expansion_terms(
    postings: DataFrame, expansion_terms: DataFrame, products: DataFrame
) -> DataFrame:
    """Merge the ``expansion_terms`` of known products into the postings, treating them as description terms."""
    combined = postings.unionByName(
        expansion_terms.join(products, "product_id", "left_semi"),
        allowMissingColumns=True,
    )
    flags = (
        bool_or(col(flag).eqNullSafe(True)).alias(flag)
        for flag in ("on_shelf", "in_title")
    )
    return combined.groupBy("product_id", "token").agg(*flags)


def _compute_fingerprint(df: DataFrame, *columns: str) -> str:
    row_count, digest = df.agg(
        M.rows(), F.hex(bit_xor(xxhash64(to_json(struct(*columns)))))
    ).first()
    return f"{row_count}-{digest or 0}"


def _build_sparse_rows(entries: DataFrame, weight: Column, *keys: str) -> DataFrame:
    term_weights = sort_array(
        collect_list(struct(xxhash64("token").alias("term"), weight.alias("weight")))
    )
    grouped = entries.groupBy(*keys).agg(term_weights.alias("held"))
    return grouped.select(
        *keys, col("held.term").alias("terms"), col("held.weight").alias("weights")
    )


@dataclass(frozen=True)
class SemanticModel:
    """An LSA model of a catalogue: its ``vocabulary``, term vectors and product vectors."""

    vocabulary: DataFrame
    term_vectors: DataFrame
    product_vectors: DataFrame

    @classmethod
    def learn(
        cls,
        products: DataFrame,
        save_table: Callable[[str, DataFrame], DataFrame] = lambda _, df: checkpoint(
            df
        ),
        expansion_terms: DataFrame | None = None,
    ) -> SemanticModel:
        """Fit the model on all products and any terms from `get_expansion_terms`.

        ``save_table`` persists a table by name; the product vectors are saved last.
        """
        postings = (
            _postings(products)
            if expansion_terms is None
            else _add_expansion_terms(_postings(products), expansion_terms, products)
        )
        num_products = products.count()
        postings = checkpoint(postings)
        term_stats = postings.groupBy("token").agg(
            M.rows().alias("holders"), bool_or("in_title").alias("names_a_product")
        )
        vocabulary = save_table(
            "vocabulary",
            term_stats.withColumn(
                "rarity", search.rarity(col("holders"), num_products)
            ),
        )
        weight = col("rarity") * when(col("on_shelf"), CATEGORY_WEIGHT).otherwise(1)
        sparse_rows = checkpoint(
            spread(
                _build_sparse_rows(
                    postings.join(vocabulary, "token"), weight, "product_id"
                ),
                "product_id",
            )
        )

        frequent_terms = (
            vocabulary.orderBy(desc("holders"), "token")
            .limit(vectors.MAX_TERMS)
            .select(xxhash64("token"))
        )
        # With one dimension per product, the SVD would only reproduce its input and learn no latent similarity.
        dimensions = min(vectors.MAX_DIMENSIONS, int(num_products ** (2 / 3)))
        space = TermSpace.fit(
            sparse_rows, frequent_terms.toArrow()[0].to_numpy(), dimensions
        )
        embeddings = sparse_rows.withColumn("vector", space.row_vector())
        return cls(
            vocabulary,
            save_table("term_vectors", space.term_vectors(products.sparkSession)),
            save_table(
                "product_vectors",
                embeddings.join(
                    products.select("product_id", *search.EQUALITY_FILTERS),
                    "product_id",
                ),
            ),
        )

    @classmethod
    def stored(
        cls,
        workspace: Workspace,
        products: DataFrame,
        expansion_terms: DataFrame | None = None,
    ) -> SemanticModel:
        """Load the workspace's model for this exact catalogue and expansion terms, or fit and save it if missing."""
        fingerprint = _compute_fingerprint(
            products, "product_id", "product_description", *search.EQUALITY_FILTERS
        )
        if expansion_terms is not None:
            fingerprint += (
                f"-{_compute_fingerprint(expansion_terms, 'product_id', 'token')}"
            )
        model_workspace = Workspace(
            workspace.spark, workspace.path("meanings", fingerprint)
        )
        if not model_workspace.table(_TABLES[-1]).exists():
            return cls.learn(products, model_workspace.store, expansion_terms)
        return cls(*(model_workspace.table(name).read() for name in _TABLES))


def _with_normalized_text(searches: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Add a ``text`` column holding the normalized query text with any synonyms applied."""
    searches = searches.withColumn("text", _normalize_text(col("query_text")))
    if synonyms is None:
        return searches
    if not isinstance(synonyms, DataFrame):
        entries = [
            {"said": phrase, "means": replacement}
            for phrase, replacement in synonyms.items()
        ]
        synonyms = create_small_df(
            searches.sparkSession, entries, thesaurus.THESAURUS_SCHEMA
        )
    normalized_synonyms = synonyms.select(
        *(_normalize_text(col(name)).alias(name) for name in ("said", "means"))
    )
    return thesaurus.apply_synonyms(checkpoint(searches), normalized_synonyms)


def _extract_query_terms(searches: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each search's in-vocabulary terms with their weight (``emphasis``) and query coverage (``understood``).

    Terms that appear in no title describe a usage context rather than a product. They are down-weighted by the square
    root of their count, so that a long context does not outweigh a short product name.
    """
    kanji_unigrams = transform(
        _extract_overlapping_matches("text", _KANJI),
        lambda kanji: concat(lit(_SHORT_WORD_MARK), kanji),
    )
    terms = array_distinct(concat(_terms("text", f"{_JAPANESE}{{2}}"), kanji_unigrams))

    token = col("token")
    in_vocabulary = col("names_a_product").isNotNull()
    per_search = Window.partitionBy("search_id")
    # Out-of-vocabulary terms that span two scripts or are only candidate short words are noise, so coverage skips them.
    is_informative = in_vocabulary | token.rlike(
        f"^(?:[a-z0-9]+|{_KANJI}|[{_HIRAGANA}ー]+)$"
    )
    is_context_term = ~col("names_a_product")
    damping = when(
        is_context_term, sqrt(count_if(is_context_term).over(per_search))
    ).otherwise(1)
    return (
        searches.select("search_id", "wanted", explode(terms).alias("token"))
        .join(vocabulary, "token", "left")
        .where(is_informative)
        .withColumn("understood", avg(in_vocabulary.cast("int")).over(per_search))
        .where(in_vocabulary)
        .withColumn("emphasis", col("rarity") / damping)
    )


def semantic_search(
    requests: DataFrame,
    products: DataFrame,
    k: int = 10,
    synonyms: Synonyms = None,
    meanings: SemanticModel | None = None,
) -> DataFrame:
    """Return the top ``k`` products that pass each request's filters, fitting a model if ``meanings`` is omitted.

    ``shares_word`` flags lexical matches, and ``is_confident`` flags hits for queries with enough vocabulary
    coverage. A query with no in-vocabulary terms returns no hits rather than arbitrary ones. ``synonyms`` maps query
    phrases to catalogue terms, either as a mapping or as a DataFrame with ``said`` and ``means`` columns.
    """
    meanings = meanings or SemanticModel.learn(products)
    join_hint = search.choose_catalog_join_strategy(products)
    prepared_requests = search.with_filters(requests, query_text=col("query_text"))
    query_terms = _extract_query_terms(
        _with_normalized_text(search.deduplicate_searches(prepared_requests), synonyms),
        join_hint(meanings.vocabulary),
    )
    queries = _build_sparse_rows(
        query_terms, col("emphasis"), "search_id", "wanted", "understood"
    )
    queries = checkpoint(
        queries.withColumn(
            "vector", TermSpace.read(meanings.term_vectors).request_vector()
        )
    )

    hits = search.top_k_hits(
        vectors.find_nearest_products(queries, meanings.product_vectors, k), k
    )
    confidence_flags = queries.select(
        "search_id", (col("understood") >= CONFIDENT_SHARE).alias("is_confident")
    )
    return search.join_results_to_requests(
        prepared_requests,
        hits.join(confidence_flags, "search_id").join(
            join_hint(products), "product_id"
        ),
    ).select(
        "request_id",
        "hit_rank",
        "product_id",
        "product_name",
        "category_small",
        "score",
        "shares_word",
        "is_confident",
    )


def similar_products(
    meanings: SemanticModel, source_products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar other products as substitutes for each ``product_id`` in ``source_products``."""
    product_vectors = meanings.product_vectors
    queries = product_vectors.join(
        source_products, "product_id", "left_semi"
    ).selectExpr(
        "product_id AS search_id",
        "terms",
        "weights",
        "vector",
        "struct(bigint(NULL) AS max_price) AS wanted",
    )
    nearest_products = vectors.find_nearest_products(queries, product_vectors, k + 1)
    hits = search.top_k_hits(
        nearest_products.where(col("search_id") != col("product_id")), k
    )
    return hits.join(product_vectors, "product_id").select(
        col("search_id").alias("product_id"),
        col("hit_rank").alias("similar_rank"),
        col("product_id").alias("similar_id"),
        col("product_name").alias("similar_name"),
        "score",
    )
