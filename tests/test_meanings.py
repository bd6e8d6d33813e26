import numpy as np
import pytest

from tests.needs import HELD_OUT_QUERIES, TUNING_QUERIES
from tests.plans import only_scalable_plans
from tests.rows import make_df, product, collect_sorted, values, write_tables
from tillroll import Mart, Workspace
from tillroll.operators import search, semantic, vectors
from tillroll.operators.vectors import TermSpace
from tillroll.plans.search import semantic_product_search, similar_products

SPARSE_VECTOR_SCHEMA = "terms array<bigint>, weights array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sparse(row: np.ndarray) -> tuple[list, list]:
    return np.flatnonzero(row).tolist(), row[row != 0].tolist()


@pytest.fixture(scope="module")
def catalogue(spark, data_root):
    products_df = Mart(spark, str(data_root / "sf0.001")).products
    return products_df, semantic.SemanticModel.learn(products_df)


def test_term_space_matches_numpy_svd(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.random((6, 80)) < 0.15)[rng.integers(6, size=600)] + 0.2 * (
        rng.random((600, 80)) < 0.05
    )
    df = spark.createDataFrame(
        list(map(sparse, matrix)), SPARSE_VECTOR_SCHEMA
    ).repartition(3)
    _, singular_values, components = np.linalg.svd(
        l2_normalize(matrix), full_matrices=False
    )
    fitted = TermSpace.fit(df, np.arange(80)[::-1], 6)
    for space in (fitted, TermSpace.read(fitted.term_vectors(spark))):
        assert space.strengths == pytest.approx(singular_values[:6], rel=1e-4)
        assert np.abs(components[:6] @ space.directions) == pytest.approx(
            np.eye(6), abs=1e-3
        )


def test_tiled_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_PROBES", 7)
    monkeypatch.setattr(vectors, "TILE_PRODUCTS", 25)
    rng = np.random.default_rng(1)
    embeddings = l2_normalize(rng.normal(size=(120, 5)))
    term_weights = (rng.random((120, 9)) < 0.3) + np.eye(9)[np.arange(120) % 9]
    prices = [None, 1, 2, 3] * 25
    brands = ["a", "b", None, "a", "c"] * 20
    filters = [
        (brand, max_price)
        for brand in (None, "a", "b", "z")
        for max_price in (None, 0, 1, 2, 3)
    ]
    vector_schema = f"vector array<double>, {SPARSE_VECTOR_SCHEMA}"
    vector_rows = [
        (embedding.tolist(), *sparse(row))
        for embedding, row in zip(embeddings, term_weights)
    ]
    products_df = spark.createDataFrame(
        [(f"P{n:03d}", prices[n], brands[n], *vector_rows[n]) for n in range(100)],
        f"product_id string, unit_price bigint, brand_name string, {vector_schema}",
    )
    queries_df = spark.createDataFrame(
        [(str(n), filters[n], *vector_rows[100 + n]) for n in range(20)],
        f"search_id string, wanted struct<brand_name string, max_price int>, {vector_schema}",
    )
    scores = (
        embeddings[100:] @ embeddings[:100].T
        + vectors.LEXICAL_WEIGHT
        * l2_normalize(term_weights)[100:]
        @ l2_normalize(term_weights)[:100].T
    )
    expected = []
    for n, (brand, max_price) in enumerate(filters):
        matches = [
            p
            for p in np.argsort(-scores[n])
            if scores[n, p] >= vectors.MIN_SCORE and brand in (None, brands[p])
        ]
        matches = [
            p
            for p in matches
            if max_price is None or (prices[p] is not None and prices[p] <= max_price)
        ]
        expected += [
            (str(n), rank, f"P{p:03d}") for rank, p in enumerate(matches[:4], 1)
        ]
    hits_df = search.top_k_hits(
        vectors.find_nearest_products(queries_df, products_df, 4), 4
    )
    assert sorted(values(hits_df, "search_id", "hit_rank", "product_id")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("needs", "least"),
    [(TUNING_QUERIES, 0.71), (HELD_OUT_QUERIES, 0.85)],
    ids=["tuning", "held_out"],
)
def test_intent_queries_exceed_precision_at_10_threshold(
    spark, catalogue, needs, least
):
    products_df, model = catalogue
    products_by_id = {
        row["product_id"]: row for row in products_df.toArrow().to_pylist()
    }
    requests = [
        {"request_id": n, "query_text": query.text} for n, query in enumerate(needs)
    ]
    requests_df = make_df(spark, "search_requests", requests)
    hits = values(
        semantic.semantic_search(requests_df, products_df, meanings=model),
        "request_id",
        "product_id",
    )
    assert (
        sum(needs[n].is_met_by(products_by_id[product_id]) for n, product_id in hits)
        / (10 * len(needs))
        > least
    )


def test_similar_products_exclude_self_and_mostly_share_category(catalogue):
    products_df, model = catalogue
    category_by_id = dict(values(products_df, "product_id", "category_medium"))
    with only_scalable_plans():
        matches = (
            semantic.similar_products(
                model, products_df.filter("product_id < 'P00300'"), 3
            )
            .toArrow()
            .to_pylist()
        )
    assert len(matches) == 3 * 299 and all(
        row["product_id"] != row["similar_id"] for row in matches
    )
    assert (
        np.mean(
            [
                category_by_id[row["product_id"]] == category_by_id[row["similar_id"]]
                for row in matches
            ]
        )
        > 0.85
    )


def test_embeddings_are_cached_per_catalogue_and_rare_terms_match_lexically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vectors, "MAX_TERMS", 3)
    tea_products = [
        product(f"P{n}", product_description=f"tea code{n}") for n in range(4)
    ]
    data_dir = write_tables(tmp_path / "data", product_master=tea_products)
    work_dir = tmp_path / "work"
    assert values(
        semantic_product_search(spark, data_dir, text="code2", work_dir=work_dir),
        "product_id",
    ) == ["P2"]
    assert (
        similar_products(
            spark, data_dir, product_ids=["P1"], limit=2, work_dir=work_dir
        ).count()
        == 2
    )
    [model_dir] = (work_dir / "meanings").iterdir()
    assert Workspace(spark, model_dir).table("product_vectors").revision() == 1

    write_tables(
        tmp_path / "data",
        product_master=[*tea_products, product("P9", product_description="code9")],
    )
    assert values(
        semantic_product_search(spark, data_dir, text="code9", work_dir=work_dir),
        "product_id",
    ) == ["P9"]


def test_empty_catalogue_returns_no_hits(spark, tmp_path):
    assert (
        collect_sorted(
            semantic_product_search(spark, write_tables(tmp_path), text="tea")
        )
        == []
    )
