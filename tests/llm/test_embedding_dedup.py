from collections import Counter
from itertools import product

import numpy as np
import pytest

from netsieve.llm import embedding_dedup, product_codes, queries
from netsieve.llm.embedding_dedup import embedding_groups
from netsieve.llm.product_codes import CapFilters
from netsieve.small_tables import create_small_df
from tests.llm.corpus import min_reachable_ids

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def random_unit_vectors(
    rng: np.random.Generator, n_rows: int, n_dimensions: int = 64
) -> np.ndarray:
    vectors = rng.standard_normal((n_rows, n_dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = random_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_embedding_groups(spark, rows: list[tuple]) -> Counter:
    embeddings_df = create_small_df(spark, [(*row, "extra") for row in rows], SCHEMA)
    return Counter(map(tuple, embedding_groups(embeddings_df).collect()))


def test_list_decoding_matches_brute_force():
    filters = CapFilters(n_codes=1, n_blocks=3, n_subcodewords=12, filters_per_code=5)
    vectors = random_unit_vectors(np.random.default_rng(0), 50)
    subcodewords, threshold = product_codes._build_codebook(filters, 0, 64)
    codewords = np.array(
        [sum(parts) for parts in product(*subcodewords.transpose(0, 2, 1))]
    )
    dot_products = vectors @ codewords.T
    cutoffs = np.minimum(threshold, np.sort(dot_products, axis=1)[:, -5])
    expected = np.argwhere(dot_products >= cutoffs[:, None])
    assert sorted(zip(*filters.decode(vectors), strict=True)) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize("n_vectors", [0, 10**10])
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(n_vectors):
    rng = np.random.default_rng(1)
    filters = CapFilters.for_size(n_vectors)
    vectors = random_unit_vectors(rng, 3000)

    def compute_collision_rate(others: np.ndarray) -> float:
        left, right = (
            set(zip(*filters.decode(batch), strict=True)) for batch in (vectors, others)
        )
        return len({row for row, _ in left & right}) / len(vectors)

    assert compute_collision_rate(rotate_vectors(rng, vectors, 0.98)) > 0.99
    assert compute_collision_rate(random_unit_vectors(rng, 3000)) < 0.001


def test_clusters_chains_and_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 30)
    rng = np.random.default_rng(2)
    base_vectors = random_unit_vectors(rng, 40)
    cluster = rotate_vectors(rng, np.repeat(base_vectors[:1], 120, axis=0), 0.991)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    below_threshold = rotate_vectors(rng, base_vectors[2:20], 0.9799)
    matrix = np.vstack(
        [base_vectors, cluster, *chain, below_threshold, cluster[:9], cluster[:9]]
    )
    matrix = matrix.astype(np.float32).astype(np.float64)
    labels = (np.arange(len(matrix)) >= len(matrix) - 9).astype(int)
    ids = rng.permutation(len(matrix)).tolist()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = min_reachable_ids(adjacency, ids)
    expected = zip(
        ids,
        adjacency.sum(axis=1) - 1,
        component_ids,
        np.equal(ids, component_ids),
        strict=True,
    )
    rows = list(zip(ids, matrix.tolist(), labels.tolist(), strict=True))
    assert run_embedding_groups(spark, rows) == Counter(expected)


def test_query_finds_near_duplicates_with_few_redundant_comparisons(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(3)
    tiled_dfs = []
    original_in_tiles = embedding_dedup._in_tiles

    def spy_in_tiles(entries):
        tiled_dfs.append(original_in_tiles(entries))
        return tiled_dfs[0]

    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    cluster = rotate_vectors(
        rng, np.repeat(random_unit_vectors(rng, 1), 600, axis=0), 0.99999
    )
    rows = [
        (n, vector, 1, "")
        for n, vector in enumerate(
            np.vstack([cluster, random_unit_vectors(rng, 100)]).tolist()
        )
    ]
    create_small_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = sorted(queries.spherical_cap_dedup(spark, str(tmp_path)).collect())
    assert result == [
        (n, 599, 0, n == 0) if n < 600 else (n, 0, n, True) for n in range(700)
    ]
    assert sum(row.n_met for row in tiled_dfs[0].collect()) < 2 * 600 * 600 / 20


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(23, [-1.0, -2.0], 1), (None, None, None)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (None, [2, 4], 1),
    ]
    assert run_embedding_groups(spark, singletons + duplicates) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    )


def test_empty_table(spark):
    assert run_embedding_groups(spark, []) == Counter()
