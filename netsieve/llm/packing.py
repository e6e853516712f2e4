"""Shortest-pack-first packing of token pieces into sequences (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence
length and not on the corpus. Each piece is then assigned to a slot in the plan by its rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.llm.frames import numbered, unpack_row, pack_row
from netsieve.llm.steps import Step
from netsieve.small_tables import create_small_df

_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, first_sequence long, first_offset long,"
    " repeats long"
)


class Pattern(NamedTuple):
    """``count`` sequences of ``used`` tokens, each made of the same runs of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs if they fit, or else to new packs.

    A length splits at most one pattern and creates at most two, so there are at most three patterns
    for each distinct length.
    """
    patterns: list[Pattern] = []
    empty = Pattern(0, (), 0)
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_pending, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_pending -= n_assigned
        per_pack = max_length // length
        n_filled, remainder = divmod(n_pending, per_pack)
        if n_filled:
            heapq.heappush(patterns, empty.extended(length, per_pack, n_filled))
        if remainder:
            heapq.heappush(patterns, empty.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add each piece's ``sequence_id``, contiguous from 0, and its ``offset`` in that sequence.

    ``pieces`` must have a ``length`` from 1 to ``max_length``; any other raises ``ValueError``. The
    input is evaluated once, and its other columns, which may contain nulls, are preserved. Pieces of
    equal length are ranked by a content hash, which shuffles the corpus deterministically. Duplicate
    pieces each get their own position.
    """
    rows = pieces.select(pack_row(pieces), F.col("length").cast("long"))
    materialized = Step(
        rows.withColumn("draw", F.xxhash64(F.col("row").cast("string")))
    )
    length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(materialized.rows.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    ranked = numbered(materialized.rows, ["length", "draw"], "rank")
    materialized.discard()

    # A pattern has fewer than sqrt(2 * max_length) runs, which bounds the size of the slot table.
    slots = _iter_slots(shortest_pack_first(histogram, max_length))
    assigned = (
        ranked.join(
            F.broadcast(create_small_df(pieces.sparkSession, slots, _SLOT_SCHEMA)),
            "length",
        )
        .filter(
            (F.col("first_rank") <= F.col("rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div repeats")
        )
        .withColumn(
            "offset", F.expr("first_offset + (rank - first_rank) % repeats * length")
        )
    )
    return unpack_row(assigned, "sequence_id", "offset")


def build_padded_sequences(
    packed: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, padded to ``max_length``.

    ``pieces`` lists the offset, length, document and start of each part, for an attention mask.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
            F.rpad(
                token_ids, 4 * max_length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, with the rank range of the pieces that fill it."""
    runs, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append((length, sequence, offset, repeats, pattern.count))
            offset += length * repeats
        sequence += pattern.count
    rank = 0
    for length, sequence, offset, repeats, count in sorted(runs):
        yield length, rank, rank + repeats * count, sequence, offset, repeats
        rank += repeats * count
