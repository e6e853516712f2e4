import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from netsieve.llm import prefix_doubling, queries, suffix_dedup
from netsieve.llm.suffix_dedup import BLOCK_BYTES, remove_repeats
from tests.llm.corpus import documents, id_order, edge_case_rows, random_text
from tests.support.tables import read_rows


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    def corpus_sort_key(document: tuple) -> tuple:
        unsigned_hash = xxhash.xxh64_intdigest(document[1], 42)
        return id_order(document[0]), unsigned_hash - (unsigned_hash >> 63 << 64)

    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(encoded_docs), key=corpus_sort_key):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(text), spans, deduplicated)
    return Counter(results[doc] for doc in encoded_docs)


def run_suffix_dedup(spark, rows: list[tuple], length: int) -> Counter:
    result = remove_repeats(documents(spark, rows), length).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 3000)
    rows = [
        *(
            (doc_id, f"{random_text(rng, 30)}|{passage}|{random_text(rng, 30)}")
            for doc_id in range(40, 0, -1)
        ),
        *((doc_id, "copy " + passage[::-1]) for doc_id in range(50, 90)),
        (100, f"<{passage[:99]}>"),
        (101, f"[{passage[:100]}]"),
        (102, passage[:100]),
        (103, "a" * 20_000),
        (104, "é😀 " * 500),
        (106, long_text),
        (105, long_text[:9000] + "#" + long_text[9001:]),
        (107, "too short to count"),
        (108, "too short to count"),
        # A passage split across adjacent documents does not count as a duplicate.
        (109, passage[:60]),
        (110, passage[60:130]),
        *edge_case_rows(),
    ]
    result = run_suffix_dedup(spark, rows, 100)
    assert result == brute_force_dedup(rows, 100)
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_doc[n] for n in (1, 100, 101, 103, 108)] == [
        (),
        (),
        ((1, 101),),
        ((1, 20_000),),
        (),
    ]


@pytest.mark.parametrize("length", [8, 21])
def test_random_texts_over_two_letter_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aaab", k=rng.randrange(400)))) for n in range(60)]
    assert run_suffix_dedup(spark, rows, length) == brute_force_dedup(rows, length)


def test_duplicates_across_block_boundaries_match_brute_force(spark):
    text = random_text(random.Random(7), BLOCK_BYTES)[: 3 * BLOCK_BYTES + 100]
    starts = [BLOCK_BYTES - 1, 2 * BLOCK_BYTES - 50, 3 * BLOCK_BYTES]
    rows = [
        (2, text),
        *(
            (n, text[start : start + 100])
            for n, start in zip((0, 3, 1), starts, strict=True)
        ),
    ]
    assert run_suffix_dedup(spark, rows, 100) == brute_force_dedup(rows, 100)


def test_multi_hop_shuffle_over_many_chunks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(prefix_doubling, "MAX_RECEIVERS", 3)
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_LOT", 500)
    monkeypatch.setattr(suffix_dedup, "MAX_RECEIVERS", 3)
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=200))) for n in range(60)]
    assert run_suffix_dedup(spark, rows, 14) == brute_force_dedup(rows, 14)


@pytest.mark.parametrize("max_receivers", [3, 1024])
def test_pairs_are_shuffled_in_bounded_passes_and_match_brute_force(
    spark, monkeypatch, max_receivers
):
    monkeypatch.setattr(prefix_doubling, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(prefix_doubling, "MAX_RECEIVERS", max_receivers)
    monkeypatch.setattr(prefix_doubling, "MIN_SWEEP_PAIRS", 4000)
    n_shuffled = spark.sparkContext.accumulator(0)
    step_stats = []
    partitioner_name = prefix_doubling._deal_pairs.__name__
    original_step = prefix_doubling.Step

    def partitioner_spy(batches, **options):
        # Workers re-import the module, so this name resolves to the unpatched function there.
        for batch in getattr(prefix_doubling, partitioner_name)(batches, **options):
            n_shuffled.add(sum(batch["n_records"].to_pylist()))
            yield batch

    def step_spy(rows):
        count_before = n_shuffled.value
        step = original_step(rows)
        step_stats.append((n_shuffled.value - count_before, Path(step._folder)))
        return step

    monkeypatch.setattr(prefix_doubling, "_deal_pairs", partitioner_spy)
    monkeypatch.setattr(prefix_doubling, "Step", step_spy)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc", k=200)) for _ in range(30)]
    rows = list(enumerate([*texts, *(f"{text[:90]}#{text[91:]}" for text in texts)]))
    assert run_suffix_dedup(spark, rows, 21) == brute_force_dedup(rows, 21)
    counts, folders = zip(*step_stats, strict=True)
    assert max(counts) <= 4000 < sum(counts)
    assert [folder for folder in folders if folder.exists()] == [folders[-1]]


def test_hash_ranges_partition_distinct_unresolved_pairs_with_min_positions():
    starts = np.array([100, 1000, 2000])
    sizes = np.array([300, 4, 200])
    ranks = np.random.default_rng(0).integers(-1, 12, sizes.sum())
    chunk = prefix_doubling._Chunk(starts, sizes, ranks)
    rank_by_position = dict(zip(chunk.positions(), ranks, strict=True))
    min_positions = {}
    for position, left in rank_by_position.items():
        right = rank_by_position.get(position + 3, -1)
        if -1 not in (left, right) and right - left != 3:
            min_positions.setdefault((left, right), position)
    partitions = [
        np.stack(chunk.distinct_pairs(3, prefix_doubling._Sweep(n, 3)))
        for n in range(3)
    ]
    assert sorted(np.hstack(partitions).T.tolist()) == [
        [pos, *pair] for pair, pos in min_positions.items()
    ]
    assert max(partition.shape[1] for partition in partitions) < len(min_positions) / 2


def test_task_count_depends_on_input_size_not_default_parallelism(spark, monkeypatch):
    n_tasks = 4 * spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(prefix_doubling, "CHUNK_BYTES", 8)
    monkeypatch.setattr(prefix_doubling, "CHUNKS_PER_TASK", 2)
    captured_routes = []

    def capture_routes(chunks, offset, *routes):
        captured_routes.extend(routes)
        return chunks

    monkeypatch.setattr(prefix_doubling, "_doubled", capture_routes)
    columns = ["id AS affinity", "binary('8 bytes.') AS text", "id * 100 AS position"]
    prefix_doubling.find_repeated_starts(
        spark.range(2 * n_tasks).selectExpr(*columns), 8
    )
    assert [route.n_tasks for route in captured_routes] == [n_tasks, n_tasks]


def test_pairs_remain_distinct_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        prefix_doubling, "_hashed", lambda left, right: np.zeros_like(left)
    )
    left = np.array([2, 1, 2, 2, 1, 2])
    right = np.array([5, 5, 6, 5, 5, 6])
    assert prefix_doubling._first_occurrence_indices(left, right).tolist() == [
        0,
        1,
        2,
        0,
        1,
        2,
    ]


def test_only_pairs_with_non_adjacent_first_occurrences_are_sorted():
    # Suffixes at positions 100-105. The first four duplicate 10-13; the last two duplicate 50-51.
    starts = np.array([100])
    sizes = np.array([6])
    ranks = np.array([10, 11, 12, 13, 50, 51])
    pairs = prefix_doubling._Chunk(starts, sizes, ranks).pairs(offset=2)
    assert (pairs.ranks[:2].tolist(), pairs.open.tolist()) == ([10, 11], [2, 3])
    seed_pairs = prefix_doubling._Chunk(starts, sizes, ranks, is_seed=True).pairs(
        offset=2
    )
    assert seed_pairs.open.tolist() == [0, 1, 2, 3]


def test_spliced_texts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 150) for _ in range(4)]
    while len(texts) < 80:
        sources = [(text, rng.randrange(len(text))) for text in rng.choices(texts, k=6)]
        texts.append(
            "".join(
                text[start : start + rng.randrange(20, 250)] for text, start in sources
            )
        )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert run_suffix_dedup(spark, rows, 100) == brute_force_dedup(rows, 100)


def test_empty_table(spark):
    assert run_suffix_dedup(spark, [], 14) == Counter()


def test_query_matches_brute_force(spark, small_fleet):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(small_fleet, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(rows, 100)
    ]
    assert sorted(queries.suffix_array_dedup(spark, small_fleet).collect()) == sorted(
        expected
    )
