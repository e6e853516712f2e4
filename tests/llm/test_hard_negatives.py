import math
import random
from itertools import count, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netsieve.llm import hard_negatives
from netsieve.llm.hard_negatives import HardNegativeMiner, encode_sort_key, unpacked_key
from netsieve.small_tables import create_small_df
from tests.support.tables import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"
CONFLICTING_COLUMNS = [
    "vector",
    "is_anchor",
    "score",
    "openings",
    "row_block",
    "key",
    "rank",
]
LONGS = st.integers(-(2**63), 2**63 - 1)
MINER = HardNegativeMiner(n_positives=3, n_negatives=4)


def reference_windows(
    candidates: list[tuple[int, int, bool]], miner: HardNegativeMiner
) -> list[tuple]:
    """Return the expected hard negatives for one anchor's (score, id, is_positive) candidates."""
    candidates = sorted(candidates, key=lambda row: (-row[0], row[1]))
    results = []
    for positive_score, positive_id, _ in [row for row in candidates if row[2]][
        : miner.n_positives
    ]:
        negatives = [
            (row_id, positive_score, score)
            for score, row_id, is_positive in candidates
            if not is_positive
            and miner.min_percent * positive_score
            <= 100 * score
            <= 100 * positive_score
        ]
        results += [
            (positive_id, rank, *row)
            for rank, row in enumerate(negatives[: miner.n_negatives], 1)
        ]
    return results


def reference_triples(rows: list[tuple], miner: HardNegativeMiner) -> list[tuple]:
    rows = [
        (vec_id, [math.floor(miner.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    return [
        (anchor_id, *result)
        for anchor_id, anchor, anchor_label in rows
        if anchor_id % 10 == 0
        for result in reference_windows(
            [
                (
                    sum(x * y for x, y in zip(anchor, vector)),
                    vec_id,
                    label == anchor_label,
                )
                for vec_id, vector, label in rows
                if vec_id != anchor_id
            ],
            miner,
        )
    ]


def run_miner(spark, rows: list[tuple], miner: HardNegativeMiner = MINER):
    vectors_df = create_small_df(spark, rows, VECTORS_SCHEMA)
    vectors_df = vectors_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
    return miner.mine(vectors_df, F.col("vec_id") % 10 == 0)


def random_rows(n_rows: int, values: list[float], n_dimensions: int = 4) -> list[tuple]:
    rng = random.Random(n_rows)
    return [
        (n, rng.choices(values, k=n_dimensions), rng.choice("aab c"))
        for n in range(-20, n_rows - 20)
    ]


@given(st.lists(st.tuples(LONGS, LONGS, LONGS), max_size=8))
def test_keys_sort_by_anchor_descending_score_and_id(pairs):
    keys = sorted(encode_sort_key(*pair) for pair in pairs)
    assert [*map(unpacked_key, keys)] == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], pair[2])
    )


@given(st.lists(st.tuples(st.integers(-3, 12), st.booleans()), max_size=40))
def test_triples_accepts_unpruned_input(rows):
    candidates = [
        (score, n, is_positive) for n, (score, is_positive) in enumerate(rows)
    ]
    pairs = sorted(
        (encode_sort_key(anchor, *row[:2]), row[2])
        for row in candidates
        for anchor in (1, 2)
    )
    expected = [
        (anchor, *row)
        for row in reference_windows(candidates, MINER)
        for anchor in (1, 2)
    ]
    assert_same_rows(MINER.triples(pairs), expected)


def test_triples_yields_lazily_within_an_anchor():
    infinite_pairs = ((encode_sort_key(1, 1000 - n, n), n == 0) for n in count())
    assert [row[3] for row in islice(MINER.triples(infinite_pairs), 4)] == [1, 2, 3, 4]


def test_score_windows_include_both_bounds_and_preceding_ties(spark):
    scores = {1: (100, "b"), 2: (100, "a"), 3: (101, "b"), 4: (80, "c"), 5: (79, "b")}
    rows = [
        (0, [1.0], "a"),
        *((n, [score + 0.5], label) for n, (score, label) in scores.items()),
    ]
    result = run_miner(spark, rows, HardNegativeMiner(scale=1))
    assert_same_rows(result, [(0, 2, 1, 1, 100, 100), (0, 2, 2, 4, 100, 80)])


@pytest.mark.parametrize("block", [2**22, 60])
def test_tied_scores_and_duplicate_vectors_match_reference(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_BLOCK", block)
    rows = random_rows(300, [-0.51, -0.25, 0.0, 0.3, 0.5, 0.55])
    rows += [(n, [0.5] * 4, "ab"[n % 3 == 0]) for n in range(1000, 1150)]
    expected = reference_triples(rows, MINER)
    assert len(expected) > 300
    assert_same_rows(run_miner(spark, rows), expected)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = random_rows(60, [2.0**21 + step / 256 for step in range(3)])
    expected = reference_triples(rows, MINER)
    assert max(row[-1] for row in expected) > 2**59
    assert_same_rows(run_miner(spark, rows), expected)


def test_handles_edge_case_rows(spark):
    valid_rows = random_rows(60, [0.1, 0.2, 0.3])
    valid_rows += [
        (100, [], "a"),
        (110, [0.0] * 4, "b"),
        (120, [0.9], "a"),
        (130, [0.2] * 999, "a"),
    ]
    valid_rows += [
        (140, [-0.3] * 4, "a"),
        (150, [0.3] * 4, "alone"),
        (2**63 - 1, [0.3] * 4, "b"),
    ]
    invalid_vectors = [
        None,
        *([0.3, 0.3, 0.3, x] for x in (None, math.nan, -math.inf, 1e300, 1e9)),
    ]
    ignored_rows = [
        (200 + 10 * n, vector, "a") for n, vector in enumerate(invalid_vectors)
    ]
    ignored_rows += [
        (300, [0.3] * 4, None),
        (None, [0.3] * 4, "a"),
        (150, [0.3] * 4, "a"),
        *valid_rows[:9],
    ]
    assert_same_rows(
        run_miner(spark, valid_rows + ignored_rows),
        reference_triples(valid_rows, MINER),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "b")], [(0, [1.0], "a")]]
)
def test_result_is_empty_without_anchors_or_candidates(spark, rows):
    result = run_miner(spark, rows)
    assert result.collect() == [] and result.columns[:3] == [
        "anchor_id",
        "positive_id",
        "rank",
    ]
