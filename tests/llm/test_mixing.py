import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from netsieve.llm import mixing, queries
from netsieve.llm.frames import document_key
from netsieve.llm.mixing import Level, mix, allocate_token_budgets
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, uses_python_worker

LEAVES_SCHEMA = "path array<string>, n_tokens long"


@pytest.fixture(params=[mixing.MAX_TASK_LEAVES, 0], ids=["small_tree", "large_tree"])
def any_tree_size(request, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_TASK_LEAVES", request.param)


def compute_budgets(
    spark,
    token_counts: dict[tuple, int],
    levels: list[Level],
    total_budget: float,
    max_epochs: int,
):
    leaves_df = create_small_df(spark, token_counts.items(), LEAVES_SCHEMA)
    budget_rows = allocate_token_budgets(
        leaves_df, levels, total_budget / sum(token_counts.values()), max_epochs
    ).collect()
    return {tuple(row.path): row.budget for row in budget_rows}


def reference_budgets(
    capacities: dict[tuple, int], weights: dict, budget: float, depth: int = 0
) -> dict:
    """Allocate budgets recursively, redistributing any excess over a node's capacity to its siblings."""
    if depth == len(next(iter(capacities))):
        return dict.fromkeys(capacities, budget)
    pending_nodes, result = defaultdict(dict), {}
    for path, capacity in capacities.items():
        pending_nodes[path[depth]][path] = capacity
    while pending_nodes:
        budget_per_weight = budget / sum(weights[name] for name in pending_nodes)
        name = min(
            pending_nodes,
            key=lambda node: sum(pending_nodes[node].values()) / weights[node],
        )
        allocation = min(
            budget_per_weight * weights[name], sum(pending_nodes[name].values())
        )
        result |= reference_budgets(
            pending_nodes.pop(name), weights, allocation, depth + 1
        )
        budget -= allocation
    return result


def test_excess_budget_is_redistributed_to_siblings_first(spark, any_tree_size):
    token_counts = {("a", "x"): 10, ("a", "y"): 900, ("b", "x"): 900, ("b", "y"): 900}
    token_counts |= {("b", "off"): 900, (None, None): 20}
    levels = [Level("lang"), Level("source", {"b/x": 3, "off": 0})]
    assert compute_budgets(spark, token_counts, levels, 440, max_epochs=2) == {
        ("a", "x"): 20,
        ("a", "y"): 180,
        ("b", "x"): 150,
        ("b", "y"): 50,
        ("b", "off"): 0,
        (None, None): 40,
    }


def test_random_tree_budgets_match_reference(spark, any_tree_size):
    rng = random.Random(0)
    weights = {name: rng.choice([0.5, 1, 1, 4]) for name in "abcdef"}
    token_counts = {
        tuple(rng.choices("abcdef", k=3)): 10 ** rng.randint(1, 5) for _ in range(80)
    }
    total_budget = sum(token_counts.values())
    expected = reference_budgets(
        {path: 3 * n for path, n in token_counts.items()}, weights, total_budget
    )
    actual = compute_budgets(
        spark, token_counts, [Level("any", weights)] * 3, total_budget, max_epochs=3
    )
    assert actual == pytest.approx(expected, abs=0.51)


def test_leaves_use_full_epochs_then_a_seeded_sample(spark):
    rows = [(n, "word " * 10, "aa", "big" if n >= 20 else "small") for n in range(200)]

    def sample_documents(doc_rows: list[tuple], seed: int) -> set[tuple]:
        mixed_df = mix(
            documents(spark, doc_rows), [Level("source")], 0.5, max_epochs=3, seed=seed
        )
        assert not uses_python_worker(mixed_df)
        return {(row.source, row.epoch, row.doc_id) for row in mixed_df.collect()}

    baseline = sample_documents(rows, seed=1)
    epoch_counts = Counter(row[:2] for row in baseline)
    assert epoch_counts == {
        ("big", 0): 50,
        ("small", 0): 20,
        ("small", 1): 20,
        ("small", 2): 10,
    }
    assert (
        baseline
        == sample_documents(rows[::-1], seed=1)
        != sample_documents(rows, seed=2)
    )


def test_sampled_documents_match_sequential_reference(spark):
    rng = random.Random(2)
    weights = {"aa": 1, "bb": 3, "x": 1, "y": 2, "z": 5}
    paths = [(rng.choice(["aa", "aa", "bb"]), rng.choice("xxxyyz")) for _ in range(300)]
    docs = documents(
        spark, [(n, "w " * rng.randint(1, 40), *path) for n, path in enumerate(paths)]
    )
    hash_cols = [
        F.xxhash64(F.lit(7), F.lit(epoch), F.xxhash64(document_key()))
        for epoch in range(3)
    ]
    leaves = defaultdict(list)
    for doc_id, text, *hashes in docs.select("doc_id", "text", *hash_cols).collect():
        leaves[paths[doc_id]] += [
            (*sort_key, doc_id, len(text.split())) for sort_key in enumerate(hashes)
        ]
    capacities = {
        path: sum(row[-1] for row in candidates) for path, candidates in leaves.items()
    }

    expected = []
    for path, budget in reference_budgets(
        capacities, weights, sum(capacities.values()) / 3
    ).items():
        remaining_budget = round(budget)
        for epoch, _, doc_id, n_tokens in sorted(leaves[path]):
            if n_tokens <= 2 * remaining_budget:
                expected.append((doc_id, epoch))
            remaining_budget -= n_tokens
    mixed_df = mix(
        docs, [Level("lang", weights), Level("source", weights)], 1, 3, seed=7
    )
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_large_budget_includes_all_edge_case_rows_with_tokens(spark):
    docs = documents(spark, edge_case_rows())
    result = mix(
        docs, [Level("lang"), Level("source")], 9, 2, tokens=F.col("n_chars")
    ).collect()
    assert all(row.path == "extra" and row.n_tokens == row.n_chars for row in result)
    expected = [(*row, epoch) for row in edge_case_rows() if row[1] for epoch in (0, 1)]
    assert Counter((*row[:4], row.epoch) for row in result) == Counter(expected)


def test_empty_table(spark):
    assert mix(documents(spark, []), [Level("source")]).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Level("source", {"web": -1})


def test_query_token_shares_match_domain_weights(spark, sample_fleet):
    mixed_df = queries.hierarchical_mixing(spark, sample_fleet)
    token_counts = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: 100 * n / sum(token_counts.values())
        for domain, n in token_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1)
