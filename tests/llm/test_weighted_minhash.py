import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsieve.llm.weighted_minhash import (
    as_hex,
    similarity,
    text_signatures,
    weighted_signatures,
)
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, random_text, uses_python_worker

TERMS_SCHEMA = "pair int, side int, term string, weight double"


@pytest.mark.parametrize(
    ("weights", "others"),
    [
        ([1, 1, 1], [3, 3, 3]),
        ([0.2, 5, 0, 40], [0.3, 1, 7, 38]),
        ([100, 1], [1, 100]),
        ([2, 0], [0, 2]),
    ],
)
def test_collision_rate_approximates_generalised_jaccard_similarity(
    spark, weights, others
):
    rows = [
        (pair, side, f"{pair}/{term}", float(weight))
        for pair in range(500)
        for side, values in enumerate([weights, others])
        for term, weight in enumerate(values)
    ]
    signatures_df = weighted_signatures(
        create_small_df(spark, rows, TERMS_SCHEMA), ["pair", "side"], 16
    )
    signatures = np.array([row.signature for row in sorted(signatures_df.collect())])
    jaccard = np.minimum(weights, others).sum() / np.maximum(weights, others).sum()
    standard_error = np.sqrt(jaccard * (1 - jaccard) / 8000)
    assert (
        abs(np.mean(signatures[::2] == signatures[1::2]) - jaccard)
        <= 4 * standard_error
    )


def test_text_signatures_are_weighted_by_term_frequency(spark):
    rng = random.Random(0)
    texts = [random_text(rng, n_words) for n_words in (1, 2, 300, 20_000)] + [
        "Ka KA\tka\nlo"
    ]
    term_counts = [
        (doc_id, 0, word, float(count))
        for doc_id, text in enumerate(texts)
        for word, count in Counter(text.lower().split()).items()
    ]
    terms_df = create_small_df(spark, term_counts, TERMS_SCHEMA).withColumn(
        "term", F.xxhash64("term")
    )
    signatures_df = text_signatures(
        documents(spark, list(enumerate(texts))), n_samples=16
    )
    assert sorted(signatures_df.collect()) == sorted(
        weighted_signatures(terms_df, ["pair"], 16).collect()
    )
    assert not uses_python_worker(signatures_df)


def test_edge_case_rows(spark):
    result = text_signatures(
        documents(spark, edge_case_rows()), ["doc_id", "text"], 16
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        {row[:2] for row in edge_case_rows()}
    )
    text_by_signature = {
        tuple(row.signature): (row.text or "").strip() for row in result
    }
    assert text_by_signature[(0,) * 16] == ""
    assert sorted(text_by_signature.values()) == sorted(
        {(row.text or "").strip() for row in result}
    )


def test_similarity_and_hex_encoding(spark):
    left = F.lit([-1, 10, 0, 7])
    right = F.lit([-1, 11, 0, 7])
    row = spark.range(1).select(similarity(left, right), as_hex(left)).first()
    assert tuple(row) == (0.75, "ffffffff0000000a0000000000000007")


def test_empty_table(spark):
    assert text_signatures(documents(spark, []), n_samples=2).collect() == []
