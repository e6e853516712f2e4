"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netsieve.llm import conversation_trie
from netsieve.llm.conversation_trie import (
    collect_turn_digests,
    collect_turns,
    build_prefix_trie,
    build_trie_from_digests,
    with_end_digests,
)
from netsieve.llm.range_minimum import SparseTable
from netsieve.operators import skew
from netsieve.small_tables import create_small_df
from tests.llm.plain_trie import reference_trie_nodes
from tests.support.tables import assert_same_rows

CHATS_SCHEMA = "conv_id long, messages array<struct<role: string, text: string>>"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "rank turns sizes block depth prefix path digests place is_tied _id".split()
)
HELLO = ("user", "hello")
HI = ("assistant", "hï")
BYE = ("user", "bye")


def build_trie(spark, chats: list[tuple]):
    chats_df = create_small_df(spark, chats, CHATS_SCHEMA)
    return build_prefix_trie(
        chats_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def build_trie_nodes(spark, chats: list[tuple]):
    return with_end_digests(build_trie(spark, chats)).drop("first_rank")


def random_chats(n_chats: int) -> list[tuple]:
    """Generate conversations that branch early and often, a third of them exact duplicates."""
    rng = random.Random(n_chats)
    ids = rng.sample(range(-50, 1000), n_chats)
    turns = [HELLO, HELLO, HELLO, HI, BYE, ("user", "")]
    return [
        (
            conv_id,
            rng.choices(turns, k=rng.randint(0, 6)) if n % 3 else [HELLO, HI, BYE],
        )
        for n, conv_id in enumerate(ids)
    ]


@given(st.lists(st.integers(-1, 4), max_size=20), st.integers(0, 4))
def test_sparse_table_matches_brute_force(values, threshold):
    table = SparseTable(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    spans = [
        (a, b)
        for a in positions
        for b in positions[a:]
        if min(values[a:b], default=9) >= threshold
    ]
    right = dict(spans)
    left = {end: start for start, end in reversed(spans)}
    thresholds = np.full(len(positions), threshold)
    assert dict(enumerate(table.reach_right(positions, thresholds))) == right
    assert dict(enumerate(table.reach_left(positions, thresholds))) == left
    starts, ends = np.triu_indices(len(positions), 1)
    assert table.minimum(starts, ends).tolist() == [
        min(values[a:b]) for a, b in zip(starts, ends)
    ]


def test_trie_matches_worked_example(spark):
    chats = [
        (10, [HELLO, HI]),
        (9, [HELLO, HI]),
        (3, [HELLO, BYE]),
        (5, [HELLO]),
        (4, [BYE]),
    ]
    assert_same_rows(
        build_trie(spark, chats).nodes.drop("first_rank"),
        [
            (3, 0, None, 5, 2, 3, 3 * 5 + 3),
            (3, 1, 3, 4, 2, 2, 3 * 5 + 3),
            (9, 2, 3, 2, 0, 1, 3),
            (3, 2, 3, 1, 0, 1, 0),
            (4, 1, 3, 1, 0, 1, 0),
        ],
    )


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_trie_is_independent_of_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "CONVERSATIONS_PER_BLOCK", block)
    monkeypatch.setattr(conversation_trie, "MIN_BLOCK", block)
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", block)
    chats = random_chats(150)
    assert_same_rows(build_trie_nodes(spark, chats), reference_trie_nodes(chats))


@pytest.mark.parametrize("n_turns", [1, 10])
def test_trie_is_independent_of_turns_per_block(spark, monkeypatch, n_turns):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_BLOCK", n_turns)
    chats = [*random_chats(150), (2000, [HELLO] * 500), (2001, [HELLO] * 400 + [BYE])]
    assert_same_rows(build_trie_nodes(spark, chats), reference_trie_nodes(chats))


def test_node_rank_range_matches_its_members(spark):
    chats = dict(random_chats(90))
    trie = build_trie(spark, [*chats.items()])
    ranked_ids = [row.conv_id for row in trie.members.orderBy("rank").collect()]
    for node in trie.nodes.collect():
        prefix = chats[node.conv_id][: node.depth]
        members = {
            conv_id
            for conv_id, messages in chats.items()
            if messages[: node.depth] == prefix
        }
        assert set(ranked_ids[node.first_rank :][: node.n_convs]) == members


def test_handles_edge_case_conversations(spark):
    non_null = [
        (1, [("ab", "c")]),
        (2, [("a", "bc")]),
        (3, [HELLO] * 300),
        (4, [*[HELLO] * 299, ("user", "😀" * 500_000)]),
        (5, [HI]),
        (5, [HI]),
        (2**63 - 1, [HI]),
    ]
    with_nulls = [(6, None), (7, [None, (None, "x")]), (8, [("", None)]), (None, [BYE])]
    nulls_filled = [(6, []), (7, [("", ""), ("", "x")]), (8, [("", "")])]
    assert_same_rows(
        build_trie_nodes(spark, non_null + with_nulls),
        reference_trie_nodes(non_null + nulls_filled),
    )


@pytest.mark.parametrize("chats", [[], [(7, [])], [(n, []) for n in range(40)]])
def test_handles_input_without_turns(spark, chats):
    assert_same_rows(build_trie_nodes(spark, chats), reference_trie_nodes(chats))


def test_turns_are_ordered_with_nulls_first_and_ties_by_content(spark):
    rows = [
        (1, 2, *HELLO),
        (1, 2, *BYE),
        (1, 10, *HI),
        (1, 10, *HI),
        (1, None, None, None),
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA)
    chats_df = collect_turns(turns_df.withColumn("messages", F.lit("extra")))
    assert_same_rows(chats_df, [(1, [("", ""), BYE, HELLO, HI, HI])])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_collect_turn_digests_preserves_tie_break_order(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(0)
    messages = [HELLO, HELLO, HI, BYE, (None, "x"), ("user", None)]
    rows = [
        (rng.randrange(60), rng.choice([None, -1, 0, 1, 10]), *rng.choice(messages))
        for _ in range(240)
    ]
    chats = {conv_id: [] for conv_id, *_ in rows}
    sortable_turns = (
        (n is not None, n or 0, role or "", text or "", key)
        for key, n, role, text in rows
    )
    for *_, role, text, conv_id in sorted(sortable_turns):
        chats[conv_id].append((role, text))
    turns_df = create_small_df(spark, [*rows, (None, 0, *HI)], TURNS_SCHEMA)
    digests_df = collect_turn_digests(
        turns_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )
    nodes_df = with_end_digests(build_trie_from_digests(digests_df)).drop("first_rank")
    assert_same_rows(nodes_df, reference_trie_nodes([*chats.items()]))


def test_conversation_text_can_exceed_row_size_limit(spark):
    n_turns, n_bytes = 2100, 2**20
    text = F.repeat(F.format_string("%08d", "id"), n_bytes // 8)
    turns_df = spark.range(n_turns).select(F.lit(7), "id", F.lit("user"), text)
    (chat,) = collect_turn_digests(
        turns_df.toDF("conv_id", "turn", "role", "text")
    ).collect()
    assert len({turn.digest for turn in chat.digests}) == n_turns
    assert sum(turn.size for turn in chat.digests) == n_turns * n_bytes > 2**31


def test_empty_turns_table_produces_no_nodes(spark):
    assert (
        build_trie_from_digests(
            collect_turn_digests(create_small_df(spark, [], TURNS_SCHEMA))
        ).nodes.collect()
        == []
    )
