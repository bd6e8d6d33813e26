import math
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import make_df, table, with_conflicting_columns, write
from tillroll.llm import jobs, sql
from tillroll.llm.cap_filters import FilterFamily, ProductCode, directions
from tillroll.llm.embedding_dedup import link_embeddings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors whose cosine similarity to the corresponding inputs is exactly ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = directions(
        orthogonal - vectors * np.vecdot(vectors, orthogonal)[:, None]
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    code = ProductCode.random(64, 12, (0,))
    vectors = directions(np.random.default_rng(0).standard_normal((200, 64)))
    all_directions = np.array([sum(codewords) for codewords in product(*code.words)])
    assert np.allclose(np.linalg.norm(all_directions, axis=1), 1)
    expected = sorted(zip(*np.nonzero(vectors @ all_directions.T > 0.3)))
    assert len(expected) > 500 and sorted(zip(*code.decode(vectors, 0.3))) == expected


@pytest.mark.parametrize(("dimensions", "rows"), [(3, 10), (64, 200_000), (300, 1000)])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimensions, rows
):
    rng = np.random.default_rng(7)
    family = FilterFamily.design(dimensions, rows, 0.93, 0.99)
    vectors = directions(rng.standard_normal((500, dimensions)))
    buckets = [set() for _ in range(1000)]
    all_vectors = np.vstack([vectors, rotate_vectors(rng, vectors, 0.93)])
    for code_index, code in enumerate(family.codes()):
        for row, direction in zip(*code.decode(all_vectors, family.height)):
            buckets[row].add((code_index, direction))
    assert (
        np.mean([not buckets[row].isdisjoint(buckets[row + 500]) for row in range(500)])
        > 0.97
    )
    if dimensions >= 64:
        assert (
            np.mean(
                [not buckets[row].isdisjoint(buckets[row + 1]) for row in range(499)]
            )
            < 0.01
        )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write unrelated vectors, tight and loose clusters, a chain, exact duplicates, near misses and invalid vectors."""
    rng = np.random.default_rng(3)
    base_vectors = directions(rng.standard_normal((300, 64)))
    chain = [base_vectors[2:3]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    vectors = [
        *base_vectors,
        *rotate_vectors(rng, base_vectors[[0] * 300], 0.998),
        *rotate_vectors(rng, base_vectors[[0] * 10], 0.975),
        *rotate_vectors(rng, base_vectors[[1] * 80], 0.98),
        *np.vstack(chain[1:]),
        *base_vectors[[0, 1, 3, 3, 3]],
        *base_vectors[4:6] * [[1e30], [1e-30]],
        *rotate_vectors(rng, base_vectors[10:40], 0.9299),
    ]
    rows = [(vector.tolist(), 1) for vector in vectors]
    rows += [(base_vectors[0].tolist(), label) for label in (2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [
        (vector, 1)
        for vector in [
            *invalid_vectors,
            *invalid_vectors,
            [1.0, 0.0],
            [1.0, 0.1],
            [1.0, 0.0, 0.0],
            [1.0, -0.0],
        ]
    ]
    rows_with_ids = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)) - 50, rows)
    ]
    return write(
        tmp_path_factory.mktemp("vectors"),
        embeddings=table(rows_with_ids, EMBEDDINGS_SCHEMA),
    )


def test_links_and_components_match_brute_force(spark, planted):
    expected = run_sql(sql.read_sql("embedding_duplicates"), planted)
    assert_same_table(jobs.embedding_duplicates(spark, planted).toArrow(), expected)
    assert max(expected["n_links"].to_pylist()) > 300


def test_handles_small_tiles_extra_columns_and_null_or_duplicate_ids(spark, planted):
    edge_case_df = make_df(
        spark,
        [(None, [1.0, 0.0], 1), (9000, [2.0, 5.0], 7), (9000, [2.0, 5.0], 7)],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = with_conflicting_columns(
        jobs.read(spark, planted, "embeddings").union(edge_case_df)
    )
    result_df = link_embeddings(embeddings_df, block_vectors=32)
    assert_same_table(
        result_df.filter("vec_id < 9000").toArrow(),
        run_sql(sql.read_sql("embedding_duplicates"), planted),
    )
    assert result_df.filter("vec_id IS NULL").collect() == [(None, 0, None, True)]
    assert result_df.filter("vec_id = 9000").collect() == [(9000, 1, 9000, True)] * 2


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert link_embeddings(make_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        link_embeddings(make_df(spark, [], EMBEDDINGS_SCHEMA), threshold=0.2)
