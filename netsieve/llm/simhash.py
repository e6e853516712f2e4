"""Near-duplicate detection with SimHash and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, as is
the sum of the popcount differences of their bit segments. Fingerprints are therefore bucketed into
cells by per-segment popcount, cells are split into tiles, and only tiles whose popcounts are within
the radius are compared. Larger corpora use more segments, which keeps tiles small without affecting
the result.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.llm.components import component_roots, spanning_links
from netsieve.llm.frames import (
    document_key,
    salted_join,
    text_or_empty,
    unpack_row,
    pack_row,
)
from netsieve.llm.steps import save
from netsieve.operators.skew import latest
from netsieve.session import ship_package

HASH_SEED = 42
# Target number of fingerprints per tile within a popcount cell.
TILE_ROWS = 1024
# Below this typical tile size, joining tiles costs more than comparing them.
MIN_TYPICAL_TILE = 64
# Approximate chunk size, in bytes, for splitting a text into words.
SLICE_BYTES = 2**20

_WORD_END = re.compile(rb"\s|\Z")
_MAX_NEIGHBOUR_CELLS = 1000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all
    its ids are null. Null and blank texts get fingerprint zero, which is matched like any other.
    Duplicate rows each get the same result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    nodes = save(_assign_component_roots(fingerprints, radius))
    component_ids = nodes.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    labels = salted_join(nodes, component_ids, "root", spread_by="fingerprint").drop(
        "root", "key"
    )
    grouped = salted_join(fingerprints, labels, "fingerprint", spread_by="key")
    return grouped.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` group, preserving all columns.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash
    of the row's content.
    """
    nodes = _assign_component_roots(_compute_fingerprints(docs, shingle_words), radius)
    min_keys = nodes.groupBy("root").agg(F.min("key").alias("key"))
    # Match the stored key type exactly so that the texts are shuffled only once.
    key = document_key().cast(min_keys.schema["key"].dataType)
    rows = docs.select(key.alias("key"), pack_row(docs))
    rows = rows.withColumn(
        "tie", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return unpack_row(
        latest(rows, ["key"], ["tie"], ["row"]).join(min_keys, "key", "left_semi")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only A-Z is lower-cased, and words are split only on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    byte_counts, n_hashes = 0, 0
    for shingles in _shingles(text, shingle_words):
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, "<u8")
        bin_indices = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        byte_counts += np.bincount(bin_indices.ravel(), minlength=2048)
        n_hashes += len(hashes)
    if not n_hashes:
        return 0
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * bit_counts > n_hashes, bitorder="little").view("<i8")[0])


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the text's shingles chunk by chunk, carrying trailing words into the next chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WORD_END.search(text, start + SLICE_BYTES).start()
        words += text[start:end].lower().split()
        if (n_shingles := len(words) - shingle_words + 1) > 0:
            yield zip(*(words[i:] for i in range(shingle_words)), strict=False)
            words, is_short = words[n_shingles:], False
        start = end
    if is_short and words:
        yield [words]


def link_similar_fingerprints(nodes: DataFrame, radius: int) -> DataFrame:
    """Return edges (a, b) connecting all distinct ``fingerprint`` values within ``radius`` bits."""
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be 0 to 64")
    ship_package(nodes.sparkSession)
    widths = _part_widths(nodes.count(), radius)
    cells = nodes.select(
        "fingerprint", _popcount_cell(F.col("fingerprint"), widths).alias("cell")
    )
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles")
    )
    tiles = save(
        salted_join(cells, tile_counts, "cell", spread_by="fingerprint")
        .groupBy("cell", F.pmod(F.hash("fingerprint"), F.col("n_tiles")).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probe_tiles = tiles.select(
        F.col("tile").alias("visiting_tile"),
        F.col("members").alias("visitors"),
        F.explode(F.lit(_forward_cell_offsets(widths, radius))).alias("move"),
        "cell",
    ).withColumn("cell", F.col("cell") + F.col("move"))
    is_canonical_pair = (F.col("move") > 0) | (F.col("visiting_tile") <= F.col("tile"))
    tile_pairs = (
        probe_tiles.join(tile_counts, "cell")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .filter(is_canonical_pair)
        .join(tiles, ["cell", "tile"])
    )
    compare = partial(_compare_tiles, radius=radius)
    return tile_pairs.select("visitors", "members").mapInArrow(
        compare, "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and checkpoint each document's ``key`` and ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    return save(docs.select(document_key().alias("key"), fingerprint_col))


def _assign_component_roots(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and component ``root``."""
    nodes = save(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")))
    roots = component_roots(link_similar_fingerprints(nodes, radius))
    joined = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _part_widths(n_fingerprints: int, radius: int) -> list[int]:
    """Split 64 bits into as many segments as the tile size and neighbour cell limits allow."""
    best_widths = [64]
    for n_segments in range(2, 17):
        widths = [(64 + i) // n_segments for i in range(n_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        n_cells = sum(
            2**k * math.comb(n_segments, k) * math.comb(radius, k) for k in range(17)
        )
        if (
            n_fingerprints * collision_prob < MIN_TYPICAL_TILE
            or n_cells > _MAX_NEIGHBOUR_CELLS
        ):
            break
        best_widths = widths
    return best_widths


def _popcount_cell(bits: Column, widths: list[int]) -> Column:
    """Encode the per-segment popcounts as a mixed-radix cell id."""
    cell, bit_offset = F.lit(0).cast("long"), 0
    for width in widths:
        segment = F.shiftrightunsigned(F.shiftleft(bits, bit_offset), 64 - width)
        cell = cell * (width + 1) + F.bit_count(segment)
        bit_offset = bit_offset + width
    return cell


def _forward_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable within ``radius`` bit flips."""
    reachable = {(0, 0)}
    for width in widths:
        reachable = {
            (offset * (width + 1) + delta, flips + abs(delta))
            for offset, flips in reachable
            for delta in range(flips - radius, radius - flips + 1)
        }
    return sorted({offset for offset, _ in reachable if offset >= 0})


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(
            batch["visitors"], batch["members"], strict=True
        ):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            if len(rows):
                edges.append(np.stack(spanning_links(left[rows], right[columns])))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])
