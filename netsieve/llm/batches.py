"""Numpy views of Arrow batches, for the work that operators do inside a task."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a task hand its freed memory back when it ends, since its worker process lives on."""

    @wraps(task)
    def run(*args, **kwargs) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` of each is at most ``max_bytes`` long, or is one text."""
    for batch in batches:
        yield from (
            batch[part] for part in _batch_slices(batch["text"], max_bytes, max_rows)
        )


@releasing_memory
def text_slices(
    batches: Iterable[pa.Array], max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.Array]:
    """The same as ``text_blocks`` for batches that are only texts."""
    for texts in batches:
        yield from (texts[part] for part in _batch_slices(texts, max_bytes, max_rows))


def _batch_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    ends = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    first = 0
    while first < len(texts):
        fitting = np.searchsorted(ends, ends[first] + max_bytes, "right") - 1 - first
        n_rows = int(np.clip(fitting, 1, max_rows))
        yield slice(first, first + n_rows)
        first += n_rows


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the n + 1 offsets between them. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """At each byte, it and the next seven as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values[offsets[i]:offsets[i + 1]]`` for each i, without copying them."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The n + 1 boundaries of runs with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element between the offsets, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of each range from ``starts[i]`` with ``sizes[i]`` members, in a row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """The sum along the first axis of each run between the offsets; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers, as a step of a hash."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    product ^= product >> np.uint64(29)
    return product


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the distinct values first occur, in ascending order, and which of them each one is."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    # Codes are handed out in order of appearance, so a new value raises their running maximum.
    return (
        np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=np.int32(-1))),
        codes,
    )
