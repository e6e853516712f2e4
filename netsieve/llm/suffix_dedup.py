"""Exact deduplication of long byte substrings using suffix ranks (based on Lee et al., 2022).

Ranking every suffix would shuffle dozens of times the corpus size, even though most suffixes are
not duplicates. Two lossless prefilters therefore reduce the input to prefix doubling. First,
identical texts are deduplicated. Then each window of the target length gets an anchor (minimizer):
the minimum hash of its shorter substrings. Identical windows have the same anchor, so a window
whose anchor occurs only once is unique.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.batches import (
    distinct,
    uint64_windows,
    mix64,
    split_text_batches,
    text_bytes,
)
from netsieve.llm.frames import document_key, numbered, text_or_empty
from netsieve.llm.parcels import PARCEL_SCHEMA, Route
from netsieve.llm.prefix_doubling import MAX_RECEIVERS, find_repeated_starts
from netsieve.llm.steps import Step, save
from netsieve.session import ship_package

MIN_LENGTH = 8
BLOCK_BYTES = 2**17
# Approximate maximum number of windows per passage, regardless of the duplicate's length.
PASSAGE_WINDOWS = 4096
# Target number of window runs per outgoing batch and per shuffle bucket.
RUNS_PER_LOT = 2**18
BUCKETS_PER_TASK = 16
# Each prefix doubling shuffle handles one pair per this many bytes of distinct text. This keeps
# shuffle size close to the size of the texts, regardless of the duplication rate.
BYTES_PER_SWEPT_PAIR = 12

# Content-defined chunking: one in this many anchors starts a passage, so copies split the same way.
_ANCHORS_PER_PASSAGE = 32
_RUNS = "anchor long, text_id long, start int, n_windows int"
_PASSAGES = "text_id long, start int, affinity long, text binary"
_RESULT = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Substrings are matched against the original input, may overlap, and never cross
    documents. Each output row has the ``doc_id``, the UTF-8 size ``n_bytes``, the maximal removed
    ``spans`` (start, exclusive end) and the ``kept`` bytes, which may split a multi-byte character.

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each gets its result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    ship_package(docs.sparkSession)
    rows = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    unique_texts = Step(
        _deduplicate_texts(rows.filter(F.octet_length("text") >= length))
    )
    keys = save(unique_texts.rows.select("text_id", "key"))
    corpus_bytes = unique_texts.rows.agg(F.sum("n_bytes")).first()[0] or 0
    passages = _find_candidate_passages(unique_texts.rows, keys, corpus_bytes, length)
    unique_texts.discard()

    stride = 2 * (PASSAGE_WINDOWS + length)
    positioned = passages.select(
        "affinity", "text", (F.col("number") * stride).alias("position")
    )
    start = F.col("start") + F.col("position") % stride
    duplicate_ranges = (
        find_repeated_starts(positioned, length, corpus_bytes // BYTES_PER_SWEPT_PAIR)
        .withColumn("number", F.expr(f"position div {stride}"))
        .join(passages.select("number", "text_id", "start"), "number")
        .groupBy("text_id")
        .agg(
            F.collect_list(F.array(start, start + F.col("n") + length - 1)).alias(
                "covered"
            )
        )
    )
    n_bytes = F.octet_length("text").cast("long")
    is_duplicate_text = F.isnull("text_id") & (n_bytes >= length)
    full_range = F.array(F.array(F.lit(0).cast("long"), n_bytes))
    return (
        rows.join(keys.join(duplicate_ranges, "text_id", "left"), "key", "left")
        .select(
            "key.doc_id",
            n_bytes.alias("n_bytes"),
            F.when(is_duplicate_text, full_range)
            .otherwise(F.sort_array("covered"))
            .alias("covered"),
            "text",
        )
        .mapInArrow(_remove_covered_ranges, _RESULT)
    )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Keep the earliest row per text and add a ``text_id``. Tasks also deduplicate map-side."""
    dedup_window = Window.partitionBy(F.unhex(F.sha2("text", 256))).orderBy("key")
    return (
        df.withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select("key", "text", F.monotonically_increasing_id().alias("text_id"))
        .withColumn("n_bytes", F.octet_length("text"))
    )


def _find_candidate_passages(
    unique_texts: DataFrame, keys: DataFrame, n_bytes: int, length: int
) -> DataFrame:
    """Return passages of possibly duplicated windows, each with a ``number`` in corpus order."""
    texts = unique_texts.select("text_id", "text")
    candidate_runs = Step(
        _find_candidate_runs(unique_texts, n_bytes, length)
        .groupBy("text_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "n_windows", "anchor"))).alias(
                "runs"
            )
        )
    )
    merge_runs = partial(_merge_runs_into_passages, length=length)
    passages = Step(
        texts.join(candidate_runs.rows, "text_id").mapInArrow(merge_runs, _PASSAGES)
    )
    candidate_runs.discard()
    passage_starts = passages.rows.select("text_id", "start").join(keys, "text_id")
    passage_numbers = numbered(passage_starts, ["key", "start"], "number").drop("key")
    numbered_passages = save(passages.rows.join(passage_numbers, ["text_id", "start"]))
    passages.discard()
    return numbered_passages


def _find_candidate_runs(
    unique_texts: DataFrame, n_bytes: int, length: int
) -> DataFrame:
    """Return the runs that share an anchor with another run. A run may be returned twice."""
    # Expect about three runs each time a window slides across all its possible anchor positions.
    n_buckets = 3 * n_bytes // (length - _anchor_width(length) + 3) // RUNS_PER_LOT + 1
    n_cores = unique_texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_buckets, 4 * n_cores), n_buckets // BUCKETS_PER_TASK)
    route = Route(4, n_buckets, MAX_RECEIVERS, n_tasks)

    def select_duplicate_runs(bucket: pa.Table) -> pa.Table:
        _, (anchor, text_id, start, n_windows) = _first_and_duplicate_runs(
            route.unpack(bucket)
        )
        columns = [anchor, text_id, start.astype(np.int32), n_windows.astype(np.int32)]
        return pa.table(columns, names=["anchor", "text_id", "start", "n_windows"])

    partition_runs = partial(_partition_runs, length=length, route=route)
    packed_runs = unique_texts.select("text_id", "text").mapInArrow(
        partition_runs, PARCEL_SCHEMA
    )
    return route.delivered(packed_runs).applyInArrow(select_duplicate_runs, _RUNS)


def _partition_runs(
    batches: Iterator[pa.RecordBatch], length: int, route: Route
) -> Iterator[pa.RecordBatch]:
    """Route each batch's first run per anchor to that anchor's bucket.

    Runs that share an anchor within a batch go to a per-batch bucket to avoid hot-key skew.
    """
    for run_batch in _batch_runs(_anchored_runs(batches, length)):
        first_runs, duplicate_runs = _first_and_duplicate_runs(run_batch)
        _, text_id, start, _ = run_batch[:, 0]
        batch_bucket = np.full(duplicate_runs.shape[1], ~(text_id + start))
        yield from route.pack(
            first_runs[0] % route.n_destinations, list(first_runs)
        ).to_batches()
        yield from route.pack(batch_bucket, list(duplicate_runs)).to_batches()


def _batch_runs(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_runs = [], 0
    for runs in blocks:
        buffer.append(runs)
        n_runs += runs.shape[1]
        if n_runs >= RUNS_PER_LOT:
            yield np.hstack(buffer)
            buffer, n_runs = [], 0
    if n_runs:
        yield np.hstack(buffer)


def _first_and_duplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first run per anchor, and all runs whose anchor occurs more than once."""
    first_idx, inverse = distinct(runs[0])
    return runs.take(first_idx, axis=1), runs.compress(
        np.bincount(inverse)[inverse] > 1, axis=1
    )


def _anchor_width(length: int) -> int:
    return max(2 * length // 5, MIN_LENGTH)


def _anchored_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield each block's runs of consecutive windows that share an anchor, as ``_RUNS`` fields."""
    for text_ids, data, offsets, base_offset in _overlapping_blocks(batches, length):
        hashes = _sliding_hashes(data, _anchor_width(length))
        anchors = _sliding_minima(hashes, len(hashes) - (len(data) - length))
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        # End each run at its anchor's position so that no run contains two identical windows.
        is_boundary[1:] |= anchors == hashes[: len(anchors)]
        window_ends = offsets[1:] - length + 1
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_idx = np.flatnonzero(boundaries[:-1] < window_ends[row_idx])
        starts = boundaries[valid_idx]
        row_idx = row_idx[valid_idx]
        anchor = anchors[starts].view(np.int64)
        n_windows = np.diff(boundaries)[valid_idx]
        yield np.stack(
            [
                anchor,
                text_ids[row_idx],
                base_offset + starts - offsets[row_idx],
                n_windows,
            ]
        )


def _overlapping_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple]:
    """Yield blocks as (text ids, bytes, text offsets, base offset within a split text).

    A long text is split into blocks that overlap so that each window falls in exactly one.
    """
    for block in split_text_batches(batches, BLOCK_BYTES):
        text_ids, (data, offsets) = block["text_id"].to_numpy(), text_bytes(
            block["text"]
        )
        for base_offset in range(0, len(data) - length + 1, BLOCK_BYTES):
            chunk = data[base_offset : base_offset + BLOCK_BYTES + length - 1]
            yield text_ids, chunk, np.minimum(offsets, len(chunk)), base_offset


def _sliding_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes, span = mix64(uint64_windows(data)[:-7]), 8
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] + np.uint64(span)) + hashes[step:]
        span = span + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _merge_runs_into_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs into passages.

    ``affinity`` is a passage's minimum anchor, which similar passages tend to share.
    """
    for batch in batches:
        row_idx = batch["runs"].value_parent_indices().to_numpy()
        start, n_windows, anchor = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        end = start + n_windows
        is_passage_start = anchor % _ANCHORS_PER_PASSAGE == 0
        is_passage_start[:1] = True
        is_passage_start[1:] |= (np.diff(row_idx) != 0) | (start[1:] != end[:-1])
        is_passage_start[1:] |= np.diff(start // PASSAGE_WINDOWS) != 0
        first_idx = np.flatnonzero(is_passage_start)
        data, offsets = text_bytes(batch["text"])
        base = offsets[row_idx[first_idx]]
        ends = base + np.maximum.reduceat(end, first_idx) + length - 1
        bounds = zip((base + start[first_idx]).tolist(), ends.tolist(), strict=True)
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(row_idx[first_idx]),
                "start": start[first_idx],
                "affinity": np.minimum.reduceat(anchor, first_idx),
                "text": pa.array(
                    [data[low:high].tobytes() for low, high in bounds], pa.binary()
                ),
            }
        )


def _remove_covered_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted, overlapping ``covered`` ranges and keep the bytes outside them."""
    for block in split_text_batches(batches, 32 * BLOCK_BYTES):
        all_spans, deduped_texts = [], []
        for row in block.select(["text", "covered"]).to_pylist():
            text = row["text"]
            spans = []
            kept_chunks = []
            cursor = 0
            for start, end in row["covered"] or ():
                if not spans or start > cursor:
                    kept_chunks.append(text[cursor:start])
                    spans.append({"start": start})
                cursor = spans[-1]["end"] = max(cursor, end)
            all_spans.append(spans)
            deduped_texts.append(b"".join([*kept_chunks, text[cursor:]]))
        yield (
            block.select(["doc_id", "n_bytes"])
            .append_column("spans", pa.array(all_spans, _SPANS))
            .append_column("kept", pa.array(deduped_texts, pa.binary()))
        )
