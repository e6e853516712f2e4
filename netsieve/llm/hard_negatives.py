"""Mine hard negatives for contrastive training: rows of other labels scoring just below a positive.

Anchors and rows are partitioned into blocks, and each block pair is scored by matrix
multiplication. Each score is encoded in a composite key of anchor, descending score and row id, and
a single secondary-sort shuffle streams each anchor's keys in that order. Each positive defines a
score window, which is filled by the negatives that follow it. The iterator buffers only a few ids,
never an anchor's full ranking.

Shuffling every score would need space for all pairs. Instead, a first pass finds the top positive
scores that bound the windows, and each block then emits only its local top-k candidates. This
pruning is lossless, and a block emits only a few keys per anchor regardless of ties.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from netsieve.llm.frames import shuffle_partitions
from netsieve.llm.steps import Step, save
from netsieve.operators.skew import latest
from netsieve.session import ship_package

# Target number of vector components per block. A task holds one anchor block and one row block.
COMPONENTS_PER_BLOCK = 2**22
SCORES_PER_PRODUCT = 2**21

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62
_LARGEST_EXACT_DOUBLE = 2**53

# Three longs, offset to unsigned and encoded big-endian so that bytewise order is numeric order.
_KEY = struct.Struct(">3Q")
_SHIFT = 2**63
_ANCHOR_BYTES = 8

_OPENINGS = pa.schema([("vec_id", pa.int64()), ("score", pa.int64())])
_PAIRS = pa.schema([("key", pa.binary()), ("is_positive", pa.bool_())])
_TRIPLES = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long,"
    " negative_score long"
)


def encode_sort_key(anchor_id: int, score: int, row_id: int) -> bytes:
    """Encode a key that sorts by anchor, then by descending score, then by row id."""
    return _KEY.pack(anchor_id + _SHIFT, _SHIFT - 1 - score, row_id + _SHIFT)


def unpacked_key(key: bytes) -> tuple[int, int, int]:
    anchor_id, score, row_id = _KEY.unpack(key)
    return anchor_id - _SHIFT, _SHIFT - 1 - score, row_id - _SHIFT


def _anchor_partition_hash(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_BYTES])


class _AnchorScores(NamedTuple):
    """One anchor's scores against a block of rows, sorted by ``ids``."""

    anchor: dict
    ids: np.ndarray
    scores: np.ndarray
    is_negative: np.ndarray

    def first(self, among: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` indices by score from ``among``, which must be ascending."""
        if len(among) > count:
            scores = self.scores[among]
            among = among[scores >= np.partition(scores, -count)[-count]]
        return among[np.argsort(-self.scores[among], kind="stable")[:count]]

    def positives(self, count: int) -> np.ndarray:
        is_positive = ~self.is_negative & (self.ids != self.anchor["vec_id"])
        return self.first(np.flatnonzero(is_positive), count)


@dataclass
class _ScoreWindow:
    """The range from ``lowest`` up to a positive's score, with a count of the negatives found."""

    positive_id: int
    score: int
    lowest: int
    n_found: int = 0

    def take(self, negative_id: int, score: int) -> tuple[int, ...]:
        self.n_found += 1
        return self.positive_id, self.n_found, negative_id, self.score, score


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds, for each of an anchor's top positives, the top negatives that score no higher.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its exact integer
    inner product with the anchor. Rows are ranked by descending score, then ascending id. An
    anchor's positives are the top ``n_positives`` other rows with the same label. Each is paired
    with the top ``n_negatives`` rows of other labels that score from ``min_percent`` to 100 percent
    of its score, so a positive that scores below zero gets no negatives.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or self.min_percent > 100
        ):
            raise ValueError(
                "counts and scale must be positive, and min_percent at most 100"
            )

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Return (anchor, positive, negative) triples with the negative's rank and both scores.

        ``vectors`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` is a predicate on
        it. A row is dropped if any of the three is null, if a component is null or non-finite, or
        if its norm is so large that its scores could overflow a long. Rows are deduplicated by id,
        keeping the greatest label and then vector. Shorter vectors are zero-padded. The result is
        empty if there are no anchors, positives or negatives.
        """
        spark = vectors.sparkSession
        ship_package(spark)
        quantised = Step(self._quantised(vectors, is_anchor))
        cross_join = _BlockCrossJoin(quantised.rows)
        anchors = quantised.rows.where("is_anchor")
        positive_scores = _top_k_scores(
            cross_join.scan(anchors, self._openings, _OPENINGS), self.n_positives
        )
        scored_anchors = Step(anchors.join(positive_scores.hint("merge"), "vec_id"))
        triples = (
            cross_join.scan(scored_anchors.rows, self._contenders, _PAIRS)
            .rdd.map(lambda pair: (bytes(pair[0]), pair[1]))
            .repartitionAndSortWithinPartitions(
                shuffle_partitions(vectors), _anchor_partition_hash
            )
            .mapPartitions(self.triples)
        )
        result = save(spark.createDataFrame(triples, _TRIPLES, verifySchema=False))
        quantised.discard()
        scored_anchors.discard()
        return result

    def triples(self, pairs: Iterable[tuple[bytes, bool]]) -> Iterator[tuple[int, ...]]:
        """Yield result rows from sorted pairs of key and whether the row has the anchor's label."""
        rows = ((*unpacked_key(key), is_positive) for key, is_positive in pairs)
        for anchor_id, ranked_rows in groupby(rows, itemgetter(0)):
            yield from (
                (anchor_id, *match) for match in self._fill_windows(ranked_rows)
            )

    def _fill_windows(self, ranked_rows: Iterable[tuple]) -> Iterator[tuple[int, ...]]:
        windows: list[_ScoreWindow] = []
        for score, tied_rows in groupby(ranked_rows, itemgetter(1)):
            # Buffer tied negatives: they may sort before a positive but still fall in its window.
            tied_negatives: list[int] = []
            for _, _, row_id, is_positive in tied_rows:
                if is_positive and len(windows) < self.n_positives:
                    windows.append(_ScoreWindow(row_id, score, self._lowest(score)))
                    candidates = [
                        (windows[-1], negative_id) for negative_id in tied_negatives
                    ]
                elif not is_positive and len(tied_negatives) < self.n_negatives:
                    tied_negatives.append(row_id)
                    candidates = [(window, row_id) for window in windows]
                else:
                    continue
                for window, negative_id in candidates:
                    if window.lowest <= score and window.n_found < self.n_negatives:
                        yield window.take(negative_id, score)

    def _lowest(self, positive_score: int) -> int:
        return -(-self.min_percent * positive_score // 100)

    def _quantised(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        scaled = F.transform("embedding", lambda x: x.cast("double") * self.scale)
        # The norm filter also drops nulls (the sum is null) and NaNs (Spark orders NaN highest).
        squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        quantised = vectors.where(squared_norm < _MAX_SQUARED_NORM).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            "label",
            F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
        value_cols = ["label", "vector", "is_anchor"]
        return latest(quantised.dropna(), ["vec_id"], value_cols, value_cols)

    def _openings(self, block: _AnchorScores) -> Iterator[tuple[int, int]]:
        for score in block.scores[block.positives(self.n_positives)].tolist():
            yield block.anchor["vec_id"], score

    def _contenders(self, block: _AnchorScores) -> Iterator[tuple[bytes, bool]]:
        """Yield sort keys for the block's local top-k rows, which other blocks may outrank."""
        top_scores = block.anchor["openings"]
        scores = block.scores
        positives = block.positives(self.n_positives)
        indices = set(positives[scores[positives] >= min(top_scores)].tolist())
        negatives = np.flatnonzero(
            block.is_negative & (scores >= min(map(self._lowest, top_scores)))
        )
        for upper in set(top_scores):
            in_window = negatives[
                (self._lowest(upper) <= scores[negatives])
                & (scores[negatives] <= upper)
            ]
            indices.update(block.first(in_window, self.n_negatives).tolist())
        for index in indices:
            key = encode_sort_key(
                block.anchor["vec_id"], int(scores[index]), int(block.ids[index])
            )
            yield key, not block.is_negative[index]


def _top_k_scores(scores: DataFrame, count: int) -> DataFrame:
    """Collect each anchor's top ``count`` scores as ``openings``.

    Each task shuffles at most ``count`` scores per anchor.
    """
    row_number = F.expr("row_number() OVER (PARTITION BY vec_id ORDER BY score DESC)")
    top_scores = scores.withColumn("place", row_number).where(F.col("place") <= count)
    return top_scores.groupBy("vec_id").agg(F.collect_list("score").alias("openings"))


class _BlockCrossJoin:
    """Cross joins anchor blocks with row blocks.

    Blocks are hash-partitioned by id, so frequent labels and duplicate vectors do not cause skew.
    """

    def __init__(self, df: DataFrame):
        self._rows = df.drop("is_anchor")
        agg_exprs = F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        n_rows, n_anchors, max_dim = df.agg(*agg_exprs).first()
        block_size = max(COMPONENTS_PER_BLOCK // (max_dim or 1), 1)
        self._n_anchor_blocks = max(-(-n_anchors // block_size), 1)
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        self._n_row_blocks = max(
            -(-n_rows // block_size), -(-n_cores // self._n_anchor_blocks)
        )

    def scan(
        self,
        anchors: DataFrame,
        selector: Callable[[_AnchorScores], Iterable[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``selector`` to each anchor's scores in each row block and return its output."""

        def scan_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            selected = (
                row
                for scores in _score_anchors(anchor_block, row_block)
                for row in selector(scores)
            )
            return pa.Table.from_struct_array(_struct_array(selected, schema))

        n_blocks = {
            "anchor_block": self._n_anchor_blocks,
            "row_block": self._n_row_blocks,
        }

        def group_by_tile(df: DataFrame, block_col: str, other_col: str):
            return (
                df.withColumn(
                    block_col,
                    F.pmod(F.xxhash64("vec_id"), n_blocks[block_col]).cast("int"),
                )
                .withColumn(
                    other_col,
                    F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1))),
                )
                .repartition(shuffle_partitions(df), *n_blocks)
                .groupBy(*n_blocks)
            )

        # Re-alias the columns to avoid an ambiguous cogroup when both sides come from one table.
        rows = self._rows.toDF(*self._rows.columns)
        left = group_by_tile(anchors, "anchor_block", "row_block")
        right = group_by_tile(rows, "row_block", "anchor_block")
        return left.cogroup(right).applyInArrow(scan_tile, from_arrow_schema(schema))


def _score_anchors(anchors: pa.Table, rows: pa.Table) -> Iterator[_AnchorScores]:
    if not (len(anchors) and len(rows)):
        return
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    labels = pc.unique(rows["label"])
    anchor_labels, row_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (anchors, rows)
    )
    anchor_matrix, row_matrix = _to_matrices(anchors["vector"], rows["vector"])
    batch_size = max(SCORES_PER_PRODUCT // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        records = anchors[batch].drop_columns("vector").to_pylist()
        products = (anchor_matrix[batch] @ row_matrix.T).astype(np.int64)
        for anchor, label, scores in zip(
            records, anchor_labels[batch], products, strict=True
        ):
            yield _AnchorScores(anchor, ids, scores, row_labels != label)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two vector columns to equal-width matrices, as float64 if products stay exact."""
    width = min(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    matrices, product_bound = [], width
    for column in columns:
        matrix = np.zeros((len(column), width), np.int64)
        if width:
            has_value = (
                np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]
            )
            matrix[has_value] = pc.list_flatten(
                pc.list_slice(column, 0, width)
            ).to_numpy()
        product_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    is_exact = product_bound <= _LARGEST_EXACT_DOUBLE
    return [matrix.astype(np.float64) for matrix in matrices] if is_exact else matrices


def _struct_array(rows: Iterable[tuple], schema: pa.Schema) -> pa.ChunkedArray:
    """Convert tuples to an Arrow struct array in batches to limit the Python objects in memory."""
    struct_type = pa.struct(schema)
    chunks = [pa.array(batch, struct_type) for batch in batched(rows, 2**16)]
    return pa.chunked_array(chunks or [[]], struct_type)
