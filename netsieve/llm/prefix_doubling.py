"""Distributed prefix doubling to find suffixes that share a prefix with an earlier suffix.

This is the naming phase of suffix-array construction (Manber and Myers, 1993), stopped at a given
length. A suffix's initial rank is its first seven bytes. Each pass pairs that rank with the rank of
the suffix a growing offset later, sorts all pairs across the cluster, and assigns equal pairs the
same new rank: their minimum position. Suffixes with a unique pair are excluded from later passes.

Ranks are stored in chunks of whole passages, so offset lookups stay within a chunk. Chunks
deduplicate pairs before the shuffle, so a frequent pair costs one record per chunk, not per
position. Pairs whose ranks differ by exactly the offset skip the shuffle: their halves first occur
adjacently, so the left rank is the minimum position. This covers nearly all pairs in long repeats.

Shuffled pairs are many times larger than their text. Large passes are therefore split into sweeps,
each covering one hash range, and only the rank updates of a completed sweep are retained.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.llm.batches import (
    uint64_windows,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
    text_bytes,
)
from netsieve.llm.parcels import PARCEL_SCHEMA, Route
from netsieve.llm.steps import Step
from netsieve.session import ship_package

CHUNK_BYTES = 2**19
CHUNKS_PER_TASK = 64
# Approximate maximum number of pairs per hash bucket. Each bucket is sorted as a whole.
BUCKET_PAIRS = 2_000_000
# Approximate maximum fan-out of a chunk or bucket.
MAX_RECEIVERS = 1024
# Lower bound on the per-sweep pair limit, since smaller sweeps are not worth the job overhead.
MIN_SWEEP_PAIRS = 2**25

_SEED_BYTES = 7
_UNIQUE = -1
_SWEEP_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_LAYOUT = "chunk long, starts array<long>, sizes array<long>, n_open long"
_SEEDS = f"{_LAYOUT}, text binary, seed_bytes long"
_CHUNKS = f"{_LAYOUT}, ranks binary"


class _RankPairs(NamedTuple):
    """A chunk's next ``ranks`` where known, and the pairs of its unresolved (``open``) suffixes."""

    ranks: np.ndarray
    open: np.ndarray
    left: np.ndarray
    right: np.ndarray


class _Sweep(NamedTuple):
    """One of ``n_sweeps`` equal-width hash ranges. Equal pairs always fall in the same range."""

    number: int = 0
    n_sweeps: int = 1

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.n_sweeps == 1:
            return np.ones(len(left), bool)
        # Every sweep hashes all pairs, so use a cheap hash and compute it in place.
        hashes = left.view(np.uint64) * _SWEEP_FACTOR
        hashes += right.view(np.uint64)
        hashes *= _SWEEP_FACTOR
        hashes //= np.uint64(2**64 // self.n_sweeps + 1)
        return hashes == self.number


class _Chunk(NamedTuple):
    """Ranks of the first ``sizes[i]`` suffixes of each passage, in ascending order of ``starts``.

    In a seed chunk, ranks are the suffixes' leading bytes. After the first pass they are positions.
    """

    starts: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    is_seed: bool = False

    @classmethod
    def all_in(cls, rows: pa.RecordBatch | pa.Table) -> Iterator["_Chunk"]:
        """Deserialize one chunk per row. Before the first pass, rows hold text instead of ranks."""
        for row in rows.to_struct_array():
            starts = row["starts"].values.to_numpy()
            sizes = row["sizes"].values.to_numpy()
            if is_seed := "text" in row:
                width = row["seed_bytes"].as_py()
                words = uint64_windows(
                    np.frombuffer(row["text"].as_buffer(), np.uint8)
                ).view(np.int64)
                ranks = (words & (256**width - 1))[
                    _mask_excluding_tails(sizes + width - 1, width - 1)
                ]
            else:
                deltas = pa.decompress(
                    row["ranks"].as_buffer(), 8 * int(sizes.sum()), "zstd"
                )
                ranks = np.frombuffer(deltas, np.int64).cumsum()
            yield cls(starts, sizes, ranks, is_seed)

    def as_table(self, next_offset: int) -> pa.Table:
        """Serialize the chunk. Ranks in repeated text are consecutive, so deltas compress well."""
        compressed = pa.compress(np.diff(self.ranks, prepend=0), "zstd", asbytes=True)
        n_open = np.count_nonzero(self.is_open(next_offset))
        columns = [self.starts[:1], [self.starts], [self.sizes], [n_open], [compressed]]
        return pa.table(columns, names=["chunk", "starts", "sizes", "n_open", "ranks"])

    def positions(self, n_trimmed: int = 0) -> np.ndarray:
        return concat_ranges(self.starts, self.sizes - n_trimmed)

    def reaches(self, offset: int) -> np.ndarray:
        """Flag suffixes with another ``offset`` later in their passage; omit the last ``offset``."""
        return _mask_excluding_tails(self.sizes, offset)[:-offset]

    def is_open(self, offset: int) -> np.ndarray:
        """Narrow the ``reaches`` mask to suffixes whose pair is neither unique nor resolved."""
        if self.is_seed:
            return self.reaches(offset)
        is_shared = self.ranks != _UNIQUE
        is_nonadjacent = self.ranks[offset:] - self.ranks[:-offset] != offset
        return (
            self.reaches(offset)
            & is_shared[:-offset]
            & is_shared[offset:]
            & is_nonadjacent
        )

    def pairs(self, offset: int) -> _RankPairs:
        """Pair each suffix's rank with the rank ``offset`` positions later in the same passage."""
        in_bounds = self.reaches(offset)
        is_open = self.is_open(offset)
        left = self.ranks[:-offset]
        right = self.ranks[offset:]
        ranks = left[in_bounds]
        ranks[(is_open | (right == _UNIQUE))[in_bounds]] = _UNIQUE
        return _RankPairs(
            ranks, np.flatnonzero(is_open[in_bounds]), left[is_open], right[is_open]
        )

    def distinct_pairs(self, offset: int, sweep: _Sweep) -> tuple[np.ndarray, ...]:
        """Return the minimum position and both ranks of each distinct open pair in ``sweep``."""
        left = self.ranks[:-offset]
        right = self.ranks[offset:]
        indices = np.flatnonzero(self.is_open(offset) & sweep.holds(left, right))
        first_indices = _first_occurrence_indices(left[indices], right[indices])
        indices = indices.compress(first_indices == np.arange(len(indices)))
        bounds = sizes_to_offsets(self.sizes)
        shifts = np.repeat(
            self.starts - bounds[:-1], np.diff(indices.searchsorted(bounds))
        )
        return indices + shifts, left[indices], right[indices]


def find_repeated_starts(
    passages: DataFrame, length: int, sweep_pairs: int | None = None
) -> DataFrame:
    """Return runs of ``n`` positions from ``position`` whose ``length`` bytes also occur earlier.

    Each passage has a ``text`` of at least ``length`` bytes and the ``position`` of its first byte.
    Position ranges of different passages must not overlap or be adjacent. Passages with the same
    ``affinity`` are co-located, which shrinks the shuffle if they are similar but never changes
    the result.

    At most about ``sweep_pairs`` pairs are shuffled at a time, by default a whole pass. Lower
    values use less disk but take longer.
    """
    ship_package(spark := passages.sparkSession)
    n_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = n_bytes // CHUNK_BYTES + 1
    n_cores = spark.sparkContext.defaultParallelism
    sweep_pairs = max(n_bytes if sweep_pairs is None else sweep_pairs, MIN_SWEEP_PAIRS)
    n_buckets = max(
        min(n_chunks, 4 * n_cores), min(n_bytes, sweep_pairs) // BUCKET_PAIRS
    )
    n_tasks = max(min(n_chunks, 4 * n_cores), n_chunks // CHUNKS_PER_TASK)
    bucket_route = Route(4, n_buckets, MAX_RECEIVERS, n_tasks)
    chunk_route = Route(2, n_chunks, MAX_RECEIVERS, n_tasks)
    prefix_length = min(_SEED_BYTES, length - 1)
    sort_keys = ["affinity", "position"]
    clustered = passages.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chunks = Step(
        clustered.mapInArrow(
            partial(_build_initial_chunks, n_bytes=prefix_length), _SEEDS
        )
    )
    while prefix_length < length:
        offset = min(prefix_length, length - prefix_length)
        previous, n_open = chunks, n_bytes
        if n_open > sweep_pairs:
            n_open = chunks.rows.agg(F.sum("n_open")).first()[0]
        if (n_sweeps := -(-n_open // sweep_pairs)) > 1:
            chunks = _double_by_hash_range(
                chunks.rows, offset, n_sweeps, bucket_route, chunk_route
            )
        else:
            chunks = Step(_doubled(chunks.rows, offset, bucket_route, chunk_route))
        previous.discard()
        prefix_length += offset
    return chunks.rows.mapInArrow(_extract_repeated_runs, "position long, n long")


def _doubled(
    chunks: DataFrame, offset: int, bucket_route: Route, chunk_route: Route
) -> DataFrame:
    chunks = _repartition_chunks(chunks, chunk_route)
    updates = _compute_rank_updates(chunks, offset, _Sweep(), bucket_route, chunk_route)
    return _apply_rank_updates(chunks, offset, updates, chunk_route)


def _double_by_hash_range(
    chunks: DataFrame,
    offset: int,
    n_sweeps: int,
    bucket_route: Route,
    chunk_route: Route,
) -> Step:
    """Run a pass as one step per sweep, freeing each sweep's shuffle data before the next."""

    def compact_updates(updates: pa.Table) -> pa.Table:
        position, distance = chunk_route.unpack(updates)
        order = np.argsort(position)
        chunk_id = updates["receiver"][0].as_py()
        fields = [position[order], distance[order]]
        return chunk_route.direct().pack(np.full(len(order), chunk_id), fields)

    chunks = _repartition_chunks(chunks, chunk_route)
    sweeps = []
    for i in range(n_sweeps):
        updates = _compute_rank_updates(
            chunks, offset, _Sweep(i, n_sweeps), bucket_route, chunk_route
        )
        sweeps.append(
            Step(
                chunk_route.delivered(updates).applyInArrow(
                    compact_updates, PARCEL_SCHEMA
                )
            )
        )
    updates = reduce(DataFrame.union, (sweep.rows for sweep in sweeps))
    reranked = Step(_apply_rank_updates(chunks, offset, updates, chunk_route.direct()))
    for sweep in sweeps:
        sweep.discard()
    return reranked


def _repartition_chunks(chunks: DataFrame, route: Route) -> DataFrame:
    """Set the partition count explicitly, since stored chunks are tiny but costly to process."""
    return chunks.repartition(route.n_tasks, "chunk")


def _compute_rank_updates(
    chunks: DataFrame,
    offset: int,
    sweep: _Sweep,
    bucket_route: Route,
    chunk_route: Route,
) -> DataFrame:
    def rank_bucket(bucket: pa.Table) -> pa.Table:
        return chunk_route.pack(*_rank_duplicate_pairs(*bucket_route.unpack(bucket)))

    partition_pairs = partial(
        _deal_pairs, offset=offset, sweep=sweep, route=bucket_route
    )
    return bucket_route.delivered(
        chunks.mapInArrow(partition_pairs, PARCEL_SCHEMA)
    ).applyInArrow(rank_bucket, PARCEL_SCHEMA)


def _apply_rank_updates(
    chunks: DataFrame, offset: int, updates: DataFrame, route: Route
) -> DataFrame:
    def rerank(chunk_table: pa.Table, parcels: pa.Table) -> pa.Table:
        chunk = _rerank_chunk(
            *_Chunk.all_in(chunk_table), offset, *route.unpack(parcels)
        )
        return chunk.as_table(2 * offset)

    return (
        chunks.groupBy("chunk")
        .cogroup(route.delivered(updates))
        .applyInArrow(rerank, _CHUNKS)
    )


def _build_initial_chunks(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, CHUNK_BYTES):
        ordered = block.sort_by("position")
        starts, (data, offsets) = ordered["position"].to_numpy(), text_bytes(
            ordered["text"]
        )
        sizes = np.diff(offsets) - n_bytes + 1
        row = [starts[0], starts, sizes, sizes.sum(), data.tobytes(), n_bytes]
        names = ["chunk", "starts", "sizes", "n_open", "text", "seed_bytes"]
        yield pa.record_batch([[value] for value in row], names=names)


def _deal_pairs(
    batches: Iterator[pa.RecordBatch], offset: int, sweep: _Sweep, route: Route
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each chunk's distinct pairs in ``sweep``, with their minimum positions."""
    for batch in batches:
        for chunk in _Chunk.all_in(batch):
            position, left, right = chunk.distinct_pairs(offset, sweep)
            bucket = _hashed(left, right).view(np.int64) % route.n_destinations
            chunk_ids = np.full(len(position), chunk.starts[0])
            records = [
                position,
                _to_relative_ranks(left, position),
                _to_relative_ranks(right, position),
                chunk_ids,
            ]
            yield from route.pack(bucket, records).to_batches()


def _rank_duplicate_pairs(
    position: np.ndarray, left: np.ndarray, right: np.ndarray, chunk_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each duplicate pair's source chunk, position and distance to its first occurrence."""
    group_ids = _first_occurrence_indices(
        _to_absolute_ranks(left, position), _to_absolute_ranks(right, position)
    )
    duplicates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    min_position = position.copy()
    group_ids = group_ids[duplicates]
    position = position[duplicates]
    np.minimum.at(min_position, group_ids, position)
    return chunk_ids[duplicates], [position, position - min_position[group_ids]]


def _rerank_chunk(
    chunk: _Chunk, offset: int, update_positions: np.ndarray, distance: np.ndarray
) -> _Chunk:
    ranks, open_indices, left, right = chunk.pairs(offset)
    first_indices = open_indices[_first_occurrence_indices(left, right)]
    is_duplicate = first_indices != open_indices
    duplicates = open_indices[is_duplicate]
    originals = first_indices[is_duplicate]
    ranks[originals] = chunk.positions(offset)[originals]
    passage_indices = np.searchsorted(chunk.starts, update_positions, "right") - 1
    shift = sizes_to_offsets(chunk.sizes - offset)[:-1] - chunk.starts
    ranks[update_positions + shift[passage_indices]] = update_positions - distance
    ranks[duplicates] = ranks[originals]
    return _Chunk(chunk.starts, chunk.sizes - offset, ranks)


def _extract_repeated_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _Chunk.all_in(batch):
            positions = chunk.positions()
            repeated = positions[(chunk.ranks != _UNIQUE) & (chunk.ranks < positions)]
            starts = np.flatnonzero(np.diff(repeated, prepend=-2) != 1)
            sizes = np.diff(starts, append=len(repeated))
            yield pa.record_batch({"position": repeated[starts], "n": sizes})


def _mask_excluding_tails(sizes: np.ndarray, tail_length: int) -> np.ndarray:
    """Build a mask over runs of the given sizes that excludes the last ``tail_length`` of each."""
    head_sizes = np.maximum(sizes - tail_length, 0)
    counts = np.stack([head_sizes, sizes - head_sizes], axis=1).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), counts)


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left.view(np.uint64)) + right.view(np.uint64))


def _first_occurrence_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of each pair's first occurrence.

    Sorting by hash is much faster than by both ranks, which is only needed for hash collisions.
    Collisions are detected in text order, where adjacent pairs have adjacent first occurrences.
    """
    if not len(left):
        return np.arange(0)
    index_mask = (1 << len(left).bit_length()) - 1
    keys = _hashed(left, right).view(np.int64)
    keys &= ~index_mask
    keys |= np.arange(len(left))
    keys.sort()
    order = keys & index_mask
    is_new_hash = (keys[1:] ^ keys[:-1]).view(np.uint64) > index_mask
    run_bounds = np.flatnonzero(np.concatenate([[True], is_new_hash, [True]]))
    first = np.empty(len(left), np.min_scalar_type(index_mask))
    first[order] = np.repeat(
        order[run_bounds[:-1]].astype(first.dtype), np.diff(run_bounds)
    )
    first = first.astype(np.int64)

    collisions = np.flatnonzero((left[first] != left) | (right[first] != right))
    pairs = np.stack([left[collisions], right[collisions]], axis=1)
    _, unique_indices, inverse = np.unique(
        pairs, axis=0, return_index=True, return_inverse=True
    )
    first[collisions] = collisions[unique_indices[inverse.ravel()]]
    return first


def _to_relative_ranks(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode ranks at or just after their position (the common case) as small negative numbers."""
    distance = ranks - positions
    return np.where((distance >= 0) & (distance < CHUNK_BYTES), ~distance, ranks)


def _to_absolute_ranks(relative: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(relative < 0, positions + ~relative, relative)
