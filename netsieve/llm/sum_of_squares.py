"""Sum-of-squares bin packing of whole pieces into training sequences (Csirik et al., 2006).

The gap of an open sequence is its remaining capacity in tokens. Each piece is placed to minimise
the sum, over all gap sizes, of the squared number of open sequences with that gap. This keeps gaps
of every size available, so most sequences are closed by an exact fit.

The algorithm is sequential. To parallelise it, pieces are sorted by length and assigned round-robin
to groups of bounded size, each with the length distribution of the whole corpus. Packing groups
independently costs about one extra sequence per group. Only lengths, not piece contents, are
shuffled to the groups.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.llm.frames import numbered, shuffle_partitions, unpack_row, pack_row
from netsieve.llm.steps import save
from netsieve.session import ship_package

PIECES_PER_GROUP = 8192

_PLACEMENT_SCHEMA = "piece_key long, sequence_id long, offset long"
_NO_SEQUENCE = np.iinfo(np.int64).max


def assign_sequences(
    lengths: Sequence[int], max_length: int, eager: bool = True
) -> Iterator[tuple[int, int]]:
    """Yield (index of its sequence's first piece, offset in the sequence) for each piece.

    If ``eager``, opening a new sequence is considered alongside the open ones until the sequence
    count reaches the lower bound set by the total token count. Otherwise, and after that point, a
    sequence is opened only when a piece fits in no open one. Ties are broken by tightest fit.
    """
    gap_counts = np.zeros(max_length, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    min_new_sequences = -(-sum(lengths) // max_length)
    for piece_idx, length in enumerate(lengths):
        gap = _best_gap(gap_counts, length, may_open=eager and min_new_sequences > 0)
        if gap == max_length:
            sequence_id = piece_idx
            min_new_sequences -= 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        yield sequence_id, max_length - gap


def assign_fewest_sequences(lengths: Sequence[int], max_length: int) -> np.ndarray:
    """Return the eager or non-eager ``assign_sequences`` result, whichever has fewer sequences."""
    packings = (
        np.array(list(assign_sequences(lengths, max_length, eager)))
        for eager in (True, False)
    )
    return min(packings, key=lambda placements: np.count_nonzero(placements[:, 1] == 0))


def _best_gap(gap_counts: np.ndarray, length: int, may_open: bool) -> int:
    """Return the gap that minimises the sum of squares, or ``max_length`` for a new sequence."""
    max_length = len(gap_counts)
    if length == max_length:
        return max_length
    # Incrementing a count n adds 2n + 1 and decrementing it adds 1 - 2n. A closed sequence adds 0.
    source_counts = gap_counts[length:]
    target_counts = gap_counts[:-length]
    deltas = np.where(
        source_counts > 0, 2 * (target_counts - source_counts) + 2, _NO_SEQUENCE
    )
    deltas[0] -= source_counts[0] > 0
    best_idx = int(deltas.argmin())
    if source_counts[best_idx] == 0 or (
        may_open and 2 * gap_counts[-length] + 1 < deltas[best_idx]
    ):
        return max_length
    return best_idx + length


def pack_whole_pieces(
    pieces: DataFrame, max_length: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Every ``length`` in ``pieces`` must be from 1 to ``max_length``, or ``ValueError`` is raised.
    The input is evaluated once, and its other columns, which may contain nulls, are preserved.
    Pieces of equal length are ordered by content hash, so the result is independent of row order.
    Duplicate pieces are placed separately. Sequence ids are not consecutive.
    """
    ship_package(pieces.sparkSession)
    keyed = save(
        pieces.select(pack_row(pieces), F.col("length").cast("long")).withColumns(
            {
                "draw": F.xxhash64(F.col("row").cast("string")),
                "piece_key": F.monotonically_increasing_id(),
            }
        )
    )
    is_valid_length = F.col("length").between(1, max_length)
    n_pieces, n_valid = keyed.agg(F.count("*"), F.count_if(is_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {max_length}"
        )
    n_groups = max(-(-n_pieces // pieces_per_group), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        first_idx, offsets = assign_fewest_sequences(
            group["length"].to_pylist(), max_length
        ).T
        columns = [group["piece_key"], group["rank"].take(first_idx), offsets]
        return pa.table(columns, names=["piece_key", "sequence_id", "offset"])

    longest_first = [F.desc("length"), "draw", "piece_key"]
    placements = (
        numbered(keyed.drop("row"), longest_first, "rank")
        .select(
            (F.col("rank") % n_groups).alias("group"), "rank", "length", "piece_key"
        )
        .repartition(shuffle_partitions(pieces), "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    return unpack_row(
        keyed.join(placements.hint("merge"), "piece_key"), "sequence_id", "offset"
    )
