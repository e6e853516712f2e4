import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from netsieve.llm import queries
from netsieve.llm.packing import build_padded_sequences
from netsieve.llm.sum_of_squares import pack_whole_pieces, assign_sequences
from netsieve.llm.tokens import token_pieces
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows
from tests.support.tables import read_rows

PIECES_SCHEMA = "doc_id long, length long, rank string, piece_key string, offset string"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_placements(
    lengths: list[int], max_length: int, eager: bool
) -> list[tuple[int, int]]:
    """Place each piece by brute force, recomputing the sum of squares for every candidate."""
    gaps, placements = {}, []
    for piece_index, length in enumerate(lengths):

        def score_placement(sequence_id: int) -> tuple[int, int]:
            remaining = gaps.get(sequence_id, max_length) - length
            gap_counts = Counter(
                gap for gap in {**gaps, sequence_id: remaining}.values() if gap
            )
            return sum(count**2 for count in gap_counts.values()), remaining

        candidates = [
            sequence_id for sequence_id in reversed(gaps) if gaps[sequence_id] >= length
        ]
        if not candidates or (eager and len(gaps) * max_length < sum(lengths)):
            candidates.append(piece_index)
        sequence_id = min(candidates, key=score_placement)
        gap = gaps.pop(sequence_id, max_length)
        gaps[sequence_id] = gap - length
        placements.append((sequence_id, max_length - gap))
    return placements


def reference_pieces(rows: list[tuple], max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(vocabulary())
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -max_length)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end].tobytes()),
            ] += 1
    return pieces


def sequence_sizes(packed: list, max_length: int) -> list[int]:
    sizes = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= max_length
    return list(sizes.values())


@given(st.lists(st.integers(1, 12), max_size=50), st.booleans())
def test_each_placement_minimises_sum_of_squares(lengths, eager):
    assert list(assign_sequences(lengths, 12, eager)) == reference_placements(
        lengths, 12, eager
    )


def test_prefers_frequent_gap_size_over_best_fit():
    # The remaining capacities are 3, 4, 4 and 4. Best fit would put the last piece in sequence 0.
    assert list(assign_sequences([7, 6, 6, 6, 2], 10))[-1] == (3, 6)


def test_packing_has_bounded_overhead_per_group_and_ignores_row_order(spark):
    rng = random.Random(0)
    rows = [
        (n, min(int(rng.expovariate(1 / 30)) + 1, 128), "x", None, "x")
        for n in range(3000)
    ]
    rows += [(None, 50, "x", None, "x")] * 1500

    def pack_rows(input_rows: list[tuple], n_partitions: int) -> list:
        pieces_df = create_small_df(spark, input_rows, PIECES_SCHEMA).repartition(
            n_partitions
        )
        return pack_whole_pieces(pieces_df, 128, pieces_per_group=900).collect()

    result = pack_rows(rows, 2)
    assert Counter(row[:4] for row in result) == Counter(row[:4] for row in rows)
    sizes = sequence_sizes(result, 128)
    assert len(sizes) <= sum(sizes) / 128 + 2 * 5
    assert Counter(pack_rows(rows[::-1], 5)) == Counter(result)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_whole_pieces(create_small_df(spark, [(3,), (length,)], "length long"), 8)


def test_empty_table(spark):
    packed_df = pack_whole_pieces(create_small_df(spark, [], "length long"), 8)
    assert packed_df.collect() == [] and packed_df.columns == [
        "length",
        "sequence_id",
        "offset",
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {1: "ka lo " * 40, 2: "mi", 3: "", 4: "tu ne sa " * 3}
    docs_df = documents(spark, [*texts.items()])
    pieces_df = token_pieces(docs_df, vocabulary(), 32, remainder_first=True)
    pieces_by_doc = defaultdict(dict)
    for sequence in build_padded_sequences(
        pack_whole_pieces(pieces_df, 32), 32
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    decode = Tokenizer.from_file(vocabulary()).decode
    tokens_by_doc = {
        doc_id: sum((pieces[start] for start in sorted(pieces)), [])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()} == texts


def test_query_handles_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_rows(), (1, " a" * 2047), (2, " a" * 2048), (3, " a" * 4095)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.sum_of_squares_packing(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in packed) == reference_pieces(rows, 2048)
    sequence_sizes(packed, 2048)


def test_query_sequence_count_is_near_lower_bound(spark, sample_fleet):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_fleet, "documents")
    ]
    packed = queries.sum_of_squares_packing(spark, sample_fleet).collect()
    assert Counter(row[:5] for row in packed) == reference_pieces(rows, 2048)
    sizes = sequence_sizes(packed, 2048)
    assert len(sizes) <= sum(sizes) / 2048 + 3
