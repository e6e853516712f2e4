import random
from collections import Counter

import pytest

import corpus_pipeline
from netsieve.llm.queries import read_corpus_table
from netsieve.llm.steps import save
from tests.llm.corpus import documents, edge_case_rows, random_text

FOOTER = "kalo mitu nesa ripo"
CLEAN_DOC_IDS = range(120)
COPY, FOREIGN, ONLY_FOOTER, COPY_OF_FIRST, NEAR_COPY, SHORT = range(500, 506)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    langs = ["aa", "bb"] * len(CLEAN_DOC_IDS)
    clean = [
        (n, f"{random_text(rng, 90, langs[n])}\n{FOOTER}", langs[n], f"src{n % 12}")
        for n in CLEAN_DOC_IDS
    ]
    foreign_text = "the quick brown fox jumps over the lazy dog " * 9
    injected = [
        (COPY, clean[3][1].upper()),
        (FOREIGN, foreign_text),
        (ONLY_FOOTER, FOOTER),
    ]
    injected += [
        (COPY_OF_FIRST, clean[0][1]),
        (NEAR_COPY, f"{random_text(rng, 9)}\n{clean[2][1]}"),
    ]
    injected += [(SHORT, f"sane mika\n{FOOTER}")]
    return [*clean, *((*row, None, "src0") for row in injected), *edge_case_rows()]


@pytest.fixture(scope="module")
def after(spark, rows) -> dict[str, list]:
    """Return results by stage, running each on the previous output plus conflicting columns."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = save(stage(spark, documents(spark, rows), "unused")).collect()
        rows = [row[:4] for row in results[name]]
    return results


def test_intermediate_stages_preserve_document_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(after[name][0].asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        assert all(row.n_chars == len(row.text) for row in after[name])


def test_language_id_drops_rejected_documents(after):
    langs = {row.doc_id: row.lang for row in after["language_id"]}
    assert set(CLEAN_DOC_IDS) <= set(langs) and langs[COPY] == "bb"
    assert not {FOREIGN, 1000, 1001, 1002, 1003} & set(langs)


def test_line_dedup_keeps_boilerplate_only_in_first_document(after, rows):
    texts = {row.doc_id: row.text for row in after["line_dedup"]}
    assert texts[0] == rows[0][1] and ONLY_FOOTER not in texts
    assert all(f"{texts[n]}\n{FOOTER}" == rows[n][1] for n in CLEAN_DOC_IDS[1:])
    assert texts[COPY_OF_FIRST] == texts[0]
    assert NEAR_COPY not in texts and texts[SHORT] == "sane mika"


def test_near_dedup_keeps_one_document_per_group(after):
    id_counts = Counter(row.doc_id for row in after["simhash_near_dedup"])
    assert (
        all(id_counts[n] == 1 for n in CLEAN_DOC_IDS)
        and id_counts[1005] == 2
        and id_counts[None] == 1
    )
    assert id_counts[COPY] == id_counts[COPY_OF_FIRST] == 0
    assert len({row.text for row in after["simhash_near_dedup"]}) == id_counts.total()


def test_dedup_stages_remove_exact_duplicates_from_sample(spark, sample_fleet):
    docs = read_corpus_table(spark, sample_fleet)
    texts = dict(docs.select("doc_id", "text").collect())
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = save(stage(spark, docs, sample_fleet))
    retained_texts = [texts[row.doc_id] for row in docs.collect()]
    assert (
        0.85 * len(texts)
        < len(set(retained_texts))
        == len(retained_texts)
        < len(set(texts.values()))
        < len(texts)
    )


def test_mixing_upsamples_small_sources_and_packing_includes_every_copy(after):
    mixed_counts = Counter(row.doc_id for row in after["source_mixing"])
    assert mixed_counts[10] == 2 and set(after["source_mixing"]) <= set(
        after["simhash_near_dedup"]
    )
    assert (
        Counter(chunk.doc_id for chunk in after["packing"] if chunk.start == 0)
        == mixed_counts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_downstream_stages_handle_null_and_blank_texts(spark, name, stage):
    output_rows = {
        row[:4]
        for row in stage(spark, documents(spark, edge_case_rows()), "unused").collect()
    }
    assert output_rows and output_rows <= set(edge_case_rows())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
