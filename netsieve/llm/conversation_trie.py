"""Build a conversation prefix trie to measure the savings from training on shared prefixes once.

Conversations are sorted by their turn digests, so those sharing a prefix form one interval. The
interval extends while the longest common prefix (LCP) of adjacent rows is at least the prefix
length. A range-minimum sparse table over the LCP array lets both bounds be found by binary search,
independently for each prefix and without a stack. Subtree statistics are then computed as
differences of cumulative sums.

The sorted rows are split into bounded-size blocks, even within a hot prefix or a group of
duplicates. An interval that crosses a block boundary produces fragments, which are aggregated by
prefix. Turns are compared by SHA-256 truncated to 128 bits, so the trie does not need the text.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    text_bytes,
)
from netsieve.llm.frames import numbered, salted_join, shuffle_partitions
from netsieve.llm.range_minimum import SparseTable
from netsieve.llm.steps import Step, save
from netsieve.operators.skew import join_stored_lookup
from netsieve.session import ship_package

# Per-block limits. The turn limit is exclusive and does not count the block's last conversation.
CONVERSATIONS_PER_BLOCK = 2**15
TURNS_PER_BLOCK = 2**20
MIN_BLOCK = 16
IDS_PER_CHUNK = 2**12

_DIGEST_BYTES = 16
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_INTERVALS = (
    "conv_id long, depth long, parent_conv_id long, first_rank long, n_convs long,"
    " n_children long, n_leaves long, saved_bytes long, prefix binary, parent_prefix binary"
)
_DIGESTS = pa.schema(
    [("first_rank", pa.int64()), ("depth", pa.int64()), ("sha256", pa.string())]
)


class Trie(NamedTuple):
    """Trie ``nodes`` and their conversations, ranked so that each subtree is contiguous.

    A node is identified by its ``depth`` and the minimum ``conv_id`` of its members.
    ``parent_conv_id`` identifies its parent and is null for the root. A node has ``n_convs``
    members, ``n_children`` children and ``n_leaves`` leaves in its subtree, itself included.
    ``saved_bytes`` is the text saved by deduplicating the subtree: the size of each node's last
    turn, counted once for every member after the first.

    ``members`` holds each conversation's ``conv_id``, ``depth``, ``rank`` and a ``path`` digest
    shared by exact duplicates. A node's members are the ``n_convs`` ranks from its ``first_rank``.
    """

    nodes: DataFrame
    members: DataFrame


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ``messages`` array per conversation.

    Null turn numbers sort first, and a null role or text becomes an empty string. Ties on turn
    number are broken by role and text. Duplicate rows are kept as separate turns.
    """
    message = _fill_message_nulls(F.struct("role", "text")).alias("message")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", message)))
    return turns.groupBy("conv_id").agg(sorted_turns["message"].alias("messages"))


def collect_turn_digests(turns: DataFrame) -> DataFrame:
    """Like ``collect_turns``, but return ``digests``: each turn's ``digest`` and text ``size``.

    Text is hashed before the shuffle, so a conversation's row size is independent of text length.
    It is carried along only as a tie-breaker when different turns share a turn number.
    """
    turn_key = F.struct("conv_id", "turn")
    message = F.col("message")
    keyed = turns.select(
        turn_key.alias("place"),
        _fill_message_nulls(F.struct("role", "text")).alias("message"),
    )
    is_tied = F.min(F.xxhash64(message)) != F.max(F.xxhash64(message))
    ties = save(keyed.groupBy("place").agg(is_tied.alias("is_tied")).filter("is_tied"))
    tie_break = F.when(F.col("is_tied"), message).alias("tie_break")
    entry = F.struct(
        "place.turn", tie_break, _digest_message(message).alias("digested")
    )
    return (
        join_stored_lookup(keyed, ties, ["place"], "left")
        .groupBy("place.conv_id")
        .agg(F.sort_array(F.collect_list(entry))["digested"].alias("digests"))
    )


def build_prefix_trie(conversations: DataFrame) -> Trie:
    """Build a trie from rows of ``conv_id`` and ``messages``, an array of ``role`` and ``text``.

    Each distinct message prefix is a node, and the root is the empty prefix. A null array, message,
    role or text is treated as empty. Rows with a null id are dropped, and rows with duplicate ids
    count as separate members. Empty input produces no nodes, not even a root.
    """
    digests = F.transform(
        "messages", lambda message: _digest_message(_fill_message_nulls(message))
    )
    return build_trie_from_digests(
        conversations.select("conv_id", digests.alias("digests"))
    )


def build_trie_from_digests(conversations: DataFrame) -> Trie:
    """Like ``build_prefix_trie``, for ``conv_id`` and ``digests`` from ``collect_turn_digests``."""
    ship_package(conversations.sparkSession)
    paths = Step(_build_digest_paths(conversations))
    n_convs = paths.rows.count()
    ranked = numbered(paths.rows, ["turns", "conv_id"], "rank")
    paths.discard()

    rows_per_task = -(-n_convs // shuffle_partitions(conversations))
    blocks = _assign_blocks(
        ranked, max(min(rows_per_task, CONVERSATIONS_PER_BLOCK), MIN_BLOCK), n_convs
    )
    intervals = save(
        blocks.groupBy("range", "block").applyInArrow(_prefix_intervals, _INTERVALS)
    )
    members = ranked.select(
        "conv_id",
        F.size("sizes").cast("long").alias("depth"),
        "rank",
        _digest(F.col("turns")).alias("path"),
    )
    return Trie(_merge_fragments(intervals), members)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations ending at each node.

    The hash input is their decimal ids, sorted ascending and comma-separated. SHA-256 cannot be
    parallelised, so the ids of a large duplicate group are concatenated in chunks that a single
    task hashes incrementally.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        trie.members.groupBy(
            "path", "depth", F.expr(f"rank div {IDS_PER_CHUNK}").alias("chunk")
        )
        .agg(F.min("rank").alias("rank"), ids.alias("ids"))
        .repartition("path")
        .sortWithinPartitions("rank")
        .mapInArrow(_hash_chunks, "first_rank long, depth long, sha256 string")
    )
    return (
        trie.nodes.join(digests.hint("merge"), ["first_rank", "depth"], "left")
        .withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
        .select(*trie.nodes.columns, "ends_sha256")
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for _, path_chunks in groupby(chunks, itemgetter("path")):
            first = next(path_chunks)
            sha = hashlib.sha256(first["ids"].encode())
            for chunk in path_chunks:
                sha.update(f",{chunk['ids']}".encode())
            yield {
                "first_rank": first["rank"],
                "depth": first["depth"],
                "sha256": sha.hexdigest(),
            }

    for records in batched(iter_digests(), IDS_PER_CHUNK):
        yield pa.RecordBatch.from_pylist(list(records), _DIGESTS)


def _digest(content: Column) -> Column:
    return F.unhex(F.left(F.sha2(content, 256), F.lit(2 * _DIGEST_BYTES)))


def _fill_message_nulls(message: Column) -> Column:
    """Replace a null ``role`` or ``text`` with an empty string."""
    return F.struct(
        *(F.coalesce(message[name], F.lit("")).alias(name) for name in ("role", "text"))
    )


def _digest_message(message: Column) -> Column:
    role, text = message["role"], message["text"]
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(
        _digest(content).alias("digest"), F.octet_length(text).alias("size")
    )


def _build_digest_paths(conversations: DataFrame) -> DataFrame:
    """Return each conversation's concatenated digests as ``turns``, with their text ``sizes``."""
    digests = F.coalesce("digests", F.array())
    hex_digests = F.transform(digests, lambda turn: F.hex(turn["digest"]))
    return conversations.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(hex_digests, "")).alias("turns"),
        digests["size"].alias("sizes"),
    )


def _assign_blocks(ranked: DataFrame, size: int, n_convs: int) -> DataFrame:
    """Assign each row a ``range`` and ``block``, replicating boundary rows to adjacent blocks.

    Ranks are split into equal-size ranges, and each range into blocks by cumulative turn count.
    This keeps a few very long conversations from shrinking the blocks of all the others.
    """
    range_ids = [F.expr(f"(rank + {offset}) div {size}") for offset in (-1, 0, 1)]
    window = Window.partitionBy("range").orderBy("rank")
    n_turns = F.size("sizes")
    turns_before = F.sum(n_turns).over(window) - n_turns
    primary_block = F.when(
        F.col("range") == range_ids[1], F.floor(turns_before / TURNS_PER_BLOCK)
    )
    target_blocks = F.array(
        F.lag("home").over(window), "home", F.lead("home").over(window)
    )
    return (
        ranked.withColumn("range", F.explode(F.array_distinct(F.array(*range_ids))))
        .filter(F.col("range").between(0, (n_convs - 1) // size))
        .repartition(shuffle_partitions(ranked), "range")
        .withColumn("home", primary_block)
        .withColumn("nearby", target_blocks)
        .withColumn("block", F.explode(F.array_compact(F.array_distinct("nearby"))))
        .withColumn("is_own", F.col("block").eqNullSafe(F.col("home")))
        .drop("home", "nearby")
    )


def _lcp_array(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP lengths of adjacent conversations, padded with -1 at both ends."""
    depths = np.diff(offsets)
    lcp = np.minimum(depths[:-1], depths[1:])
    pair = segment_ids(sizes_to_offsets(lcp))
    turn = concat_ranges(np.zeros_like(lcp), lcp)
    is_mismatch = (
        digests[offsets[pair] + turn] != digests[offsets[pair + 1] + turn]
    ).any(axis=1)
    np.minimum.at(lcp, pair[is_mismatch], turn[is_mismatch])
    return np.concatenate([[-1], lcp, [-1]])


def _prefix_intervals(block: pa.Table) -> pa.Table:
    """Compute each prefix's interval within a block. Only fragments get a ``prefix`` digest."""
    block = block.sort_by("rank").combine_chunks()
    data, byte_offsets = text_bytes(block["turns"].chunk(0))
    digests = data.reshape(-1, _DIGEST_BYTES)
    offsets = byte_offsets // _DIGEST_BYTES
    cum_bytes = sizes_to_offsets(pc.list_flatten(block["sizes"]).to_numpy())
    owned_rows = np.flatnonzero(block["is_own"].to_numpy())
    lcp = _lcp_array(digests, offsets)[owned_rows[0] : owned_rows[-1] + 2]
    first_turn = offsets[owned_rows]
    n_turns = np.diff(offsets)[owned_rows]

    def count_prefix_bytes(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (
            cum_bytes[first_turn[row] + np.maximum(depth, 0)]
            - cum_bytes[first_turn[row]]
        )

    # Each conversation emits a node for every prefix not shared with the block's previous row.
    min_depth = np.concatenate([[0], lcp[1:-1] + 1])
    node_offsets = sizes_to_offsets(n_turns + 1 - min_depth)
    row = segment_ids(node_offsets)
    depth = concat_ranges(min_depth, np.diff(node_offsets))

    lcp_table = SparseTable(lcp[1:-1])

    def find_bounds(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lcp_table.reach_left(row, depth), lcp_table.reach_right(row, depth) + 1

    parent_depth = np.maximum(depth - 1, 0)
    (start, end), (parent_start, parent_end) = find_bounds(depth), find_bounds(
        parent_depth
    )
    parent = node_offsets[parent_start] + parent_depth - min_depth[parent_start]
    id_table = SparseTable(block["conv_id"].to_numpy()[owned_rows])

    # Count each leaf at its last duplicate. Every member after the first saves the bytes it shares
    # with the previous row, excluding ancestor turns, which are outside the node's subtree.
    is_continued = lcp[start] >= depth
    is_root = depth == 0
    cum_leaves = sizes_to_offsets(lcp[1:] < n_turns)
    cum_shared = sizes_to_offsets(
        count_prefix_bytes(np.arange(len(owned_rows)), lcp[:-1])
    )
    dup_start = start + ~is_continued
    saved_bytes = (
        cum_shared[end]
        - cum_shared[dup_start]
        - (end - dup_start) * count_prefix_bytes(row, parent_depth)
    )

    prefixes = np.full(len(row), None, object)
    for node in np.flatnonzero(is_continued | (lcp[end] >= depth)):
        last_turn = first_turn[row[node]] + depth[node] - 1
        hash_input = (
            b""
            if is_root[node]
            else prefixes[parent[node]] + digests[last_turn].tobytes()
        )
        prefixes[node] = hashlib.sha256(hash_input).digest()[:_DIGEST_BYTES]

    return pa.table(
        {
            "conv_id": id_table.minimum(start, end),
            "depth": depth,
            "parent_conv_id": pa.array(
                id_table.minimum(parent_start, parent_end), mask=is_root
            ),
            "first_rank": block["rank"].to_numpy()[owned_rows][start],
            "n_convs": end - start,
            "n_children": np.bincount(
                parent[~is_continued & ~is_root], minlength=len(row)
            ),
            "n_leaves": cum_leaves[end] - cum_leaves[start],
            "saved_bytes": saved_bytes,
            "prefix": pa.array(prefixes, pa.binary()),
            "parent_prefix": pa.array(prefixes[parent], pa.binary(), mask=is_root),
        }
    )


def _merge_fragments(intervals: DataFrame) -> DataFrame:
    """Aggregate fragments by prefix and propagate the minimum ``conv_id`` to their children."""
    merged = save(
        intervals.filter(F.isnotnull("prefix"))
        .groupBy("prefix", "parent_prefix", "depth")
        .agg(
            *(F.min(name).alias(name) for name in ("conv_id", "first_rank")),
            *(F.sum(name).alias(name) for name in _SUMS),
        )
    )
    nodes = intervals.filter(F.isnull("prefix")).unionByName(
        merged, allowMissingColumns=True
    )
    parents = merged.select(
        F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id")
    )
    children = nodes.filter(F.isnotnull("parent_prefix")).drop("parent_conv_id")
    return (
        nodes.filter(F.isnull("parent_prefix"))
        .unionByName(
            salted_join(children, parents, "parent_prefix", spread_by="first_rank")
        )
        .select("conv_id", "depth", "parent_conv_id", *_SUMS, "first_rank")
    )
