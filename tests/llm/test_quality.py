import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from netsieve.llm import queries, style_terms
from netsieve.llm.quality import QualityClassifier
from netsieve.llm.style_terms import term_weights
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.tables import read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def labelled_rows(first_id: int, n_rows: int) -> list[tuple[int, str]]:
    """Generate prose for odd ids and two kinds of synthetic spam for even ids."""
    rng = random.Random(first_id)
    generators = [
        lambda: "!! ".join(random_text(rng, 60).upper().split()),
        lambda: random_text(rng, 60),
        lambda: f"{random_text(rng, 3)} " * 20,
        lambda: random_text(rng, 200, "bb"),
    ]
    return [
        (doc_id, generators[doc_id % 4]())
        for doc_id in range(first_id, first_id + n_rows)
    ]


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (1, None),
        (3, 7),
        (99_999, 1),
        (1000, 0),
        (1005, 1),
    ]
    docs = documents(spark, labelled_rows(0, 120) + edge_case_rows())
    return QualityClassifier.fit(
        docs, create_small_df(spark, labels + edge_case_labels, LABELS_SCHEMA), 100, 16
    )


def test_training_example_matrix_size_is_capped(classifier):
    assert classifier.examples.shape == (100, 16)


def test_unseen_text_scores_match_brute_force_knn(spark, classifier):
    result = classifier.score(
        documents(spark, labelled_rows(500, 40)), n_neighbours=5
    ).collect()
    examples = classifier.examples.astype(float)
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    for row in result:
        (vector,) = classifier.embed(pa.array([row.text])).astype(float)
        cosines = examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(cosines)[-5:]
        weights = cosines[nearest] / (1.01 - cosines[nearest])
        assert row.score == pytest.approx(
            np.average(classifier.labels[nearest], weights=weights)
        )
        assert round(row.score) == row.doc_id % 2


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    result = classifier.score(documents(spark, edge_case_rows())).collect()
    assert len(result) == len(edge_case_rows())
    assert all(0 <= row.score <= 1 and row.key == "extra" for row in result)
    texts = {row.text or "" for row in result}
    assert len({(row.text or "", row.score) for row in result}) == len(texts)


def test_term_weights_use_full_text_and_are_independent_of_batching():
    texts = [row[1] or "" for row in edge_case_rows()]
    batch_weights = term_weights(pa.array(texts))
    assert np.array_equal(
        batch_weights, np.vstack([term_weights(pa.array([text])) for text in texts])
    )
    assert not np.array_equal(
        batch_weights[-1:], term_weights(pa.array([texts[-1] + "!"]))
    )


def test_term_weights_reflect_middle_of_text_without_spaces():
    # The second text is synthetic gibberish with the same prefix, suffix and length as the first.
    texts = ["今天的天气很好我们去公园散步", "今天的啊啊啊啊啊啊啊啊园散步"]
    sentence_weights, gibberish_weights = term_weights(pa.array(texts))
    assert np.linalg.norm(sentence_weights - gibberish_weights) > 1.5


@pytest.mark.parametrize("size", [997, 20_000])
def test_term_weights_are_independent_of_slice_size(monkeypatch, size):
    texts = pa.array([row[1] or "" for row in edge_case_rows()] + ["中" * 3000])
    expected = term_weights(texts)
    monkeypatch.setattr(style_terms, "SLICE_SIZE", size)
    assert np.array_equal(term_weights(texts), expected)


def test_knn_vote_includes_all_ties_with_kth_neighbour(spark):
    docs = documents(spark, [(n, "the same text") for n in range(4)])
    labels_df = create_small_df(
        spark, [(n, int(n == 3)) for n in range(4)], LABELS_SCHEMA
    )
    scored_df = QualityClassifier.fit(docs, labels_df).score(docs, n_neighbours=1)
    assert scored_df.first().score == pytest.approx(0.25)


def test_model_fit_on_empty_table_returns_neutral_score(spark):
    empty_model = QualityClassifier.fit(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in empty_model.score(documents(spark, [(1, "text")])).collect()
    ] == [0.5]
    assert empty_model.score(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, sample_fleet):
    result = {
        row.doc_id: row
        for row in queries.neighbour_quality(spark, sample_fleet).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in result.values()
    )
    held_out = [
        label
        for label in read_rows(sample_fleet, "labels")
        if result[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        class_rows = [
            result[label["doc_id"]] for label in held_out if label["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in class_rows]) >= 0.9
