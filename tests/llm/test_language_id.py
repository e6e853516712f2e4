import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from netsieve.llm import hash_arrays, kneser_ney, queries
from netsieve.llm.language_id import LanguageIdentifier
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, random_text
from tests.support.tables import read_rows


def language_rows(seed: int, n_rows: int, n_words: int = 80) -> list[tuple]:
    rng = random.Random(seed)
    langs = list(SYLLABLES) * n_rows
    return [
        (n, random_text(rng, n_words, langs[n]), langs[n], "s1") for n in range(n_rows)
    ]


def ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text)
    )
    return [
        padded[start : start + order].lower()
        for start in range(len(padded) - order + 1)
    ]


def reference_probability(gram: str, counts: Counter) -> float:
    if not gram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        gram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [n for observed, n in counts.items() if observed[:-1] == gram[:-1]]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[gram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        documents(spark, language_rows(0, 300) + edge_case_rows())
    )


@pytest.mark.parametrize("entries_per_shard", [10_000, 50])
def test_cross_entropy_matches_reference_kneser_ney(
    spark, monkeypatch, entries_per_shard
):
    rows = language_rows(1, 6, n_words=20)
    counts = kneser_ney.count_ngrams(documents(spark, rows), ["lang"], 3)
    models = kneser_ney.estimate_models(counts, 3, entries_per_shard)
    texts = ["Kalo, 12 MITU!", "", "schung qx даро", "x"]
    entropies, _ = models.cross_entropies(pa.array(texts))
    for lang, lang_entropies in zip(models.langs, entropies.T, strict=True):
        lang_counts = Counter(
            gram for row in rows if row[2] == lang for gram in ngrams(row[1], 3)
        )
        for text, entropy in zip(texts, lang_entropies, strict=True):
            neg_log_probs = [
                -math.log2(reference_probability(gram, lang_counts))
                for gram in ngrams(text, 3)
            ]
            assert entropy == pytest.approx(np.mean(neg_log_probs or 0))

    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 3)
    chunked_entropies = [
        models.cross_entropies(pa.array([text]))[0][0] for text in texts
    ]
    assert np.array(chunked_entropies) == pytest.approx(entropies)


def test_counts_ngrams_across_block_boundaries(spark):
    text = f"{random_text(random.Random(6), 500, 'cc')} 12 " * 500
    assert len(text.encode()) > 2 * kneser_ney.BLOCK_BYTES
    counts = kneser_ney.count_ngrams(
        documents(spark, [(1, text)]), ["lang"], 3
    ).collect()
    actual = {
        "".join(chr(code_point or 32) for code_point in row[3:0:-1]): row.n
        for row in counts
    }
    assert actual == Counter(ngrams(text, 3))


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "the same text", lang) for lang in ("zz", "mm", "nn")])
    assert LanguageIdentifier.fit(docs).identify(docs).first().lang_pred == "mm"


def test_sharded_models_match_unsharded_predictions(spark, identifier, monkeypatch):
    monkeypatch.setattr(hash_arrays, "MAX_KEPT_BYTES", 0)
    training_docs = documents(spark, language_rows(0, 300) + edge_case_rows())
    sharded = LanguageIdentifier.fit(training_docs, entries_per_shard=300)
    assert len(sharded.models.arrays.shards) > 5
    assert sharded.own_bits == pytest.approx(identifier.own_bits)
    assert sharded.foreign_bits == pytest.approx(identifier.foreign_bits)

    docs = documents(
        spark,
        [*language_rows(2, 9), (99, "the quick brown fox " * 9), *edge_case_rows()],
    )
    actual, expected = (
        model.identify(docs).orderBy("doc_id", "text").collect()
        for model in (sharded, identifier)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict())


def test_unseen_texts_are_identified_and_accepted(spark, identifier):
    rows = language_rows(2, 30) + language_rows(3, 30, n_words=3)
    for row in identifier.identify(documents(spark, rows)).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False) and row.score > 0.9


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(4)
    text = f"{random_text(rng, 5000, 'aa')} {random_text(rng, 200_000, 'bb')}"
    assert identifier.identify(documents(spark, [(1, text)])).first().lang_pred == "bb"


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark, identifier):
    rng = random.Random(5)
    noise = "".join(rng.choices("kalomitunesarip ", k=400))
    texts = [
        noise,
        "the quick brown fox jumps over the lazy dog " * 5,
        "中文的一段话" * 20,
    ]
    for row in identifier.identify(documents(spark, list(enumerate(texts)))).collect():
        assert row.rejected and row.score < 0.5 and row.lang_pred in SYLLABLES


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    result = identifier.identify(documents(spark, edge_case_rows())).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(documents(spark, []))
    assert (
        empty_model.identify(documents(spark, [(1, "text")])).first().lang_pred == "und"
    )
    assert empty_model.identify(documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, small_fleet):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(small_fleet, "documents")
    }
    result = queries.kneser_ney_languages(spark, small_fleet).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.95
    )
    assert np.mean([row.rejected for row in result]) < 0.02
