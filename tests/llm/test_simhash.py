import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from netsieve.llm import queries, simhash
from netsieve.llm.components import component_roots, spanning_links
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, min_reachable_ids, edge_case_rows, random_text
from tests.support.tables import read_rows


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints: list[int], radius: int) -> np.ndarray:
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_reachable_ids(hamming_adjacency_matrix(fingerprints, 2), ids),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    text, rows = random_text(rng, 1500), []
    for i in range(40):
        text = f"{text} {random_text(rng, 3)}"
        rows += [(100 - i, text), (200 + i, random_text(rng, i)), (300 + i, "A  b")]
    return [*rows, (400, "a\x0bB"), (401, "É b"), (402, "é b"), *edge_case_rows()]


def test_groups_match_brute_force(spark, corpus):
    result = simhash.simhash_groups(documents(spark, corpus)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in result
    ]
    assert Counter(actual) == Counter(brute_force_groups(corpus))


@pytest.mark.parametrize("n_bytes", [1, 7, 1000])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, corpus, n_bytes):
    monkeypatch.setattr(simhash, "SLICE_BYTES", n_bytes)
    for _, text, *_ in corpus[:15] + corpus[-16:-1]:
        assert simhash.fingerprint(
            (text or "").encode(), 3
        ) % 2**64 == reference_fingerprint(text)


def test_deduplication_keeps_exactly_one_row_per_group(spark, corpus):
    docs_df = documents(spark, corpus)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    _, fingerprints, min_ids = zip(*brute_force_groups(corpus), strict=True)
    groups = min_reachable_ids(
        hamming_adjacency_matrix(fingerprints, 2), list(range(len(corpus)))
    )
    expected = dict(zip(groups, min_ids, strict=True)).values()
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize(("radius", "typical_tile"), [(2, 1000), (2, 0.01), (3, 0.5)])
def test_tile_pruning_preserves_connected_components(
    spark, monkeypatch, radius, typical_tile
):
    monkeypatch.setattr(simhash, "MIN_TYPICAL_TILE", typical_tile)
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)
    rng, unsigned = random.Random(radius), set()
    for fingerprint in [
        0,
        2**64 - 1,
        2**32 - 1,
        *(rng.getrandbits(64) for _ in range(40)),
    ]:
        for _ in range(10):
            unsigned.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    fingerprints = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    edges_df = simhash.link_similar_fingerprints(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), radius
    )
    roots = dict(zip(*spanning_links(*np.array(edges_df.collect()).T), strict=True))
    expected = min_reachable_ids(
        hamming_adjacency_matrix(fingerprints, radius), fingerprints
    )
    assert [
        roots.get(fingerprint, fingerprint) for fingerprint in fingerprints
    ] == expected


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 400)),
        (7, 7),
    ]
    roots = dict(
        component_roots(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [999, *range(101, 400)], 100
    )


def test_empty_table(spark):
    assert simhash.simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_fleet):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(small_fleet, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_groups(rows)
    ]
    assert sorted(queries.simhash_dedup(spark, small_fleet).collect()) == sorted(
        expected
    )
