"""Persistent product search index, maintained incrementally from product changes and description updates.

Each term's IDF and score upper bound are stored alongside the postings. A search therefore reads only its query terms
and can prune products that cannot reach the top ``k`` (MaxScore; Turtle and Flood, 1995).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lead, lit, struct, when

from tillroll.functions import measures as M
from tillroll.operators import search
from tillroll.operators.joins import spread
from tillroll.operators.ranking import top_per_group
from tillroll.operators.search import EQUALITY_FILTERS, build_description_index
from tillroll.sources.keyed_files import LookupKeys, build_key_pushdown_filter
from tillroll.sources.workspace import Workspace, checkpoint

INDEX_PARTITION = "pmod(xxhash64(product_id), 8)"
TOKEN_LOOKUP_KEYS = LookupKeys(["token"], page_rows=256)

SCORE_TOLERANCE = 2e-6  # Scores equal to six decimals tie, so products this close to the threshold are not pruned

_APPLIED_UPDATE_TYPE = "struct<updated_at: timestamp_ntz, update_id: bigint>"


def term_statistics(entries: DataFrame) -> DataFrame:
    """Compute each token's IDF (``rarity``) and score upper ``bound``, along with the index's ``mean_length``."""
    num_docs, mean_length = search.get_index_stats(entries)
    idf = search.rarity(M.rows(), num_docs)
    upper_bound = idf * F.max(search.saturation(mean_length))
    term_stats = entries.groupBy("token").agg(
        idf.alias("rarity"), upper_bound.alias("bound")
    )
    return term_stats.withColumn("mean_length", lit(mean_length))


def _sum_scores(entries: DataFrame) -> DataFrame:
    return entries.groupBy("search_id", "product_id").agg(
        F.sum("weight").alias("score")
    )


def find_top_k_candidates(
    query_terms: DataFrame, postings: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return ``(search_id, product_id, score)`` for the products that could rank in a search's top ``k``.

    ``query_terms`` has one row per search and term, with its upper ``bound``. The top ``k`` products for the term with
    the highest bound are scored first, and their minimum score is the pruning threshold. The lowest-bound terms whose
    cumulative bound is below the threshold are non-essential: they are looked up only for products that match an
    essential term and could still reach the threshold.
    """
    per_search = Window.partitionBy("search_id")
    by_bound = per_search.orderBy("bound", "token")
    query_terms = query_terms.withColumns(
        {
            "reach": F.sum("bound").over(by_bound),
            "stronger": lead("token").over(by_bound),
        }
    )

    def match_products(terms: DataFrame) -> DataFrame:
        return (
            terms.join(postings, "token")
            .join(products, "product_id")
            .transform(search.within_filters)
        )

    def lookup_weights(candidates: DataFrame, terms: DataFrame) -> DataFrame:
        lookups = candidates.select("search_id", "product_id").join(
            terms.select("search_id", "token"), "search_id"
        )
        return lookups.join(postings, ["token", "product_id"]).select(
            "search_id", "product_id", "weight"
        )

    top_term_matches = match_products(query_terms.filter(col("stronger").isNull()))
    seed_scores = _sum_scores(
        lookup_weights(
            top_per_group(
                top_term_matches, ["search_id"], [desc("weight"), "product_id"], k, "n"
            ),
            query_terms,
        )
    )
    thresholds = seed_scores.groupBy("search_id").agg(
        when(M.rows() == k, F.min("score") - SCORE_TOLERANCE).alias("to_beat")
    )
    is_non_essential = col("reach") < M.zero_if_null("to_beat")
    min_partial_score = M.zero_if_null("to_beat") - M.zero_if_null(
        F.max(when(is_non_essential, col("reach"))).over(per_search)
    )
    query_terms = checkpoint(
        query_terms.join(thresholds, "search_id", "left").withColumns(
            {"is_weak": is_non_essential, "needed": min_partial_score}
        )
    )

    essential_matches = match_products(
        spread(query_terms.filter("NOT is_weak"), "search_id")
    )
    partial_scores = essential_matches.groupBy("search_id", "product_id", "needed").agg(
        F.sum("weight").alias("weight")
    )
    candidate_scores = checkpoint(
        partial_scores.filter(col("weight") >= col("needed")).drop("needed")
    )
    return _sum_scores(
        candidate_scores.union(
            lookup_weights(candidate_scores, query_terms.filter("is_weak"))
        )
    )


class SearchIndex:
    """A search index stored in a workspace, built from ``products`` if it does not exist.

    ``entries`` holds the postings. ``indexed`` holds each product's filter attributes, the indexed
    ``product_description``, and the update that description came from, if any. A change is recorded in ``indexed``
    only after its postings are written, so an interrupted change is reapplied on the next run.
    """

    def __init__(self, workspace: Workspace, products: DataFrame):
        self.products = products
        self.entries = workspace.table(
            "search_index", INDEX_PARTITION, TOKEN_LOOKUP_KEYS
        )
        self.indexed = workspace.table("search_index_products")
        self._terms = workspace.table("search_index_terms", "0", TOKEN_LOOKUP_KEYS)
        if not self.indexed.exists():
            self.entries.replace(build_description_index(products))
            self.indexed.replace(self._as_listed(products))

    @staticmethod
    def _as_listed(products: DataFrame) -> DataFrame:
        text = col("product_description")
        null_update = lit(None).cast(_APPLIED_UPDATE_TYPE).alias("applied")
        return products.select(
            "product_id",
            *EQUALITY_FILTERS,
            text.alias("listed_description"),
            text,
            null_update,
        )

    def _replace(
        self, to_reindex: DataFrame, new_rows: DataFrame, changed: DataFrame
    ) -> None:
        """Upsert the postings for ``to_reindex``, then replace the ``changed`` products' rows with ``new_rows``."""
        if not to_reindex.isEmpty():
            self.entries.upsert(
                build_description_index(to_reindex), ["product_id"], to_reindex
            )
        self.indexed.replace(
            self.indexed.read()
            .join(changed, "product_id", "left_anti")
            .unionByName(new_rows)
        )

    def follow(self, products: DataFrame) -> None:
        """Take in the products that are new, changed or gone. Only those with another description are indexed again."""
        self.products = products
        tracked_columns = ["product_id", *EQUALITY_FILTERS, "listed_description"]
        indexed = self.indexed.read()
        previous = indexed.select(
            "product_id",
            struct(*tracked_columns).alias("known"),
            struct("*").alias("before"),
        )
        joined = self._as_listed(products).join(previous, "product_id", "full")
        in_source = col("product_name").isNotNull()
        text_unchanged = in_source & col("before").isNotNull()
        text_unchanged &= col("listed_description").eqNullSafe(
            col("before.listed_description")
        )
        merged_columns = {
            name: when(text_unchanged, col("before")[name])
            for name in ("product_description", "applied")
        }
        merged_columns["product_description"] = merged_columns[
            "product_description"
        ].otherwise(col("product_description"))
        changed = checkpoint(
            joined.filter(
                ~struct(*tracked_columns).eqNullSafe(col("known"))
            ).withColumns({**merged_columns, "same_text": text_unchanged})
        )
        if not changed.isEmpty():
            new_rows = changed.filter(in_source).drop("known", "before", "same_text")
            self._replace(changed.filter(~col("same_text")), new_rows, changed)

    def apply(self, latest_updates: DataFrame) -> None:
        """Reindex existing products that have a newer update in ``latest_updates`` (at most one row per product)."""
        update_version = struct("updated_at", "update_id")
        indexed = self.indexed.read()
        matched = indexed.drop("product_description").join(latest_updates, "product_id")
        newer_updates = matched.filter(
            col("applied").isNull() | (update_version > col("applied"))
        ).withColumn("applied", update_version)
        changed = checkpoint(newer_updates.select(indexed.columns))
        if not changed.isEmpty():
            self._replace(changed, changed, changed)

    def terms(self) -> DataFrame:
        """Return the stored `term_statistics`, recomputing them only if the postings have changed."""
        run_id = f"entries/{self.entries.revision()}"
        if run_id not in self._terms.runs():
            self._terms.replace_partitions(
                term_statistics(self.entries.read()), ["0"], [run_id]
            )
        return self._terms.read()

    def postings(self, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return term statistics and weighted postings for ``tokens``; predicate pushdown skips most other pages."""
        token_filter = build_key_pushdown_filter(tokens, "token")
        term_stats = self.terms().filter(token_filter)
        weight = (col("rarity") * search.saturation(col("mean_length"))).alias("weight")
        return term_stats, self.entries.read().filter(token_filter).join(
            term_stats, "token"
        ).select("token", "product_id", weight)

    def search(
        self, requests: DataFrame, k: int = 10, prune: bool = False
    ) -> DataFrame:
        """Return `ranked_search` hits from the stored index, with the product name and the description's ``update_id``.

        With ``prune``, only the products selected by `find_top_k_candidates` are scored. The hits are identical, but
        the extra stages have cost more than they saved on catalogues of up to 120,000 products.
        """
        tokenized_requests = search.tokenize_requests(requests)
        indexed = self.indexed.read()
        searches = spread(
            checkpoint(search.deduplicate_searches(tokenized_requests)), "search_id"
        )
        query_terms = searches.select(
            "search_id", "wanted", explode("terms").alias("token")
        )
        term_stats, postings = self.postings(query_terms)
        join_hint = search.choose_catalog_join_strategy(
            indexed.select("product_id", "product_description", *EQUALITY_FILTERS)
        )
        query_terms = query_terms.join(join_hint(term_stats), "token")
        products = join_hint(indexed.select("product_id", *EQUALITY_FILTERS))
        if prune:
            scores = find_top_k_candidates(
                query_terms, join_hint(checkpoint(postings)), products, k
            )
        else:
            scores = _sum_scores(
                search.within_filters(
                    query_terms.join(join_hint(postings), "token").join(
                        products, "product_id"
                    )
                )
            )
        hits = search.top_k_hits(scores, k)
        enriched_hits = hits.join(
            join_hint(
                indexed.select("product_id", "product_name", "applied.update_id")
            ),
            "product_id",
        )
        output_columns = [
            "request_id",
            "hit_rank",
            "product_id",
            "product_name",
            "update_id",
            "score",
        ]
        return search.join_results_to_requests(
            tokenized_requests, enriched_hits
        ).select(output_columns)
