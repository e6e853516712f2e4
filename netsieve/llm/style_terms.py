"""Hashed term frequency features that capture both the content and the style of a text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from netsieve.llm.batches import (
    uint64_windows,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    text_bytes,
)

# Chunk size, in bytes or words, for counting terms.
SLICE_SIZE = 2**18

_WORD_BITS = 10
_GRAM_BITS = 9
_N_LENGTHS = 32
_N_DISTANCES = 16
_PHRASE_WORDS = (1, 4)
_GRAM_BYTES = 4
_FAMILY_SIZES = (*[2**_GRAM_BITS] * 2, 2**_WORD_BITS, _N_LENGTHS, *[_N_DISTANCES] * 2)
# A phrase last seen at least this many words ago counts as new.
_MAX_DISTANCE = 2 ** (_N_DISTANCES - 1)

N_TERMS = sum(_FAMILY_SIZES)


def _build_byte_shape_table() -> np.ndarray:
    """Build the lookup table from byte to character class.

    UTF-8 lead bytes are kept because they indicate the script. Continuation bytes count as letters.
    """
    shapes = np.arange(256, dtype=np.uint32)
    shapes[ord("a") : ord("z") + 1] = shapes[0x80:0xC0] = ord("a")
    shapes[ord("A") : ord("Z") + 1] = ord("A")
    shapes[ord("0") : ord("9") + 1] = ord("0")
    return shapes


_SHAPE_OF_BYTE = _build_byte_shape_table()


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's ``N_TERMS`` relative term frequencies.

    There are six feature families, each normalised to weight one: byte 4-grams (which also work for
    text without spaces), character class trigrams, whole words, word lengths, word recurrence
    distances and phrase recurrence distances.
    """
    data, offsets = text_bytes(texts)
    # Pad each text with spaces so that words and n-grams do not cross text boundaries.
    padding = _GRAM_BYTES - 1
    data = np.insert(data, np.repeat(offsets[1:], padding), ord(" "))
    offsets = offsets + padding * np.arange(len(offsets))
    counts = [np.zeros((len(texts), size), np.int64) for size in _FAMILY_SIZES]

    def add_counts(
        families: list[np.ndarray], text_ids: np.ndarray, *all_terms: np.ndarray
    ) -> None:
        for family, terms in zip(families, all_terms, strict=True):
            bins = text_ids * family.shape[1] + terms[
                len(terms) - len(text_ids) :
            ].astype(np.int64)
            family += np.bincount(bins, minlength=family.size).reshape(family.shape)

    for chunk, text_ids in _overlapping_slices(offsets, padding):
        ngrams = _byte_ngram_terms(data[chunk].astype(np.uint32), _GRAM_BYTES)
        add_counts(
            counts[:2],
            text_ids,
            ngrams,
            _byte_ngram_terms(_SHAPE_OF_BYTE.take(data[chunk]), 3),
        )

    boundaries = np.flatnonzero(np.diff(data > ord(" "), prepend=False))
    word_offsets = np.searchsorted(boundaries[::2], offsets)
    windows = uint64_windows(data)
    for chunk, text_ids in _overlapping_slices(
        word_offsets, _MAX_DISTANCE + max(_PHRASE_WORDS)
    ):
        starts = boundaries[::2][chunk]
        ends = boundaries[1::2][chunk]
        word_hashes = _word_hashes(windows, starts, ends - starts)
        word_text_ids = segment_ids(word_offsets.clip(chunk.start, chunk.stop))
        add_counts(
            counts[2:],
            text_ids,
            word_hashes >> np.uint64(64 - _WORD_BITS),
            np.minimum(ends - starts, _N_LENGTHS) - 1,
            *(
                _recurrence_terms(word_hashes, word_text_ids, n_words)
                for n_words in _PHRASE_WORDS
            ),
        )
    return np.sqrt(
        np.hstack([tf / np.maximum(tf.sum(axis=1, keepdims=True), 1) for tf in counts])
    )


def _overlapping_slices(
    offsets: np.ndarray, overlap: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices with ``overlap`` elements of lookback, and the text ids of the new elements."""
    for start in range(0, offsets[-1], SLICE_SIZE):
        end = start + SLICE_SIZE
        yield slice(max(start - overlap, 0), end), segment_ids(offsets.clip(start, end))


def _word_hashes(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each word in 8-byte chunks."""
    n_chunks = -(-lengths // 8)
    chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    chunks = (
        windows[np.repeat(starts, n_chunks) + chunk_offsets]
        << excess_bits
        >> excess_bits
    )
    chunk_hashes = mix64(mix64(chunks) + remaining_bytes.view(np.uint64))
    return mix64(np.add.reduceat(chunk_hashes, sizes_to_offsets(n_chunks)[:-1]))


def _byte_ngram_terms(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the byte n-gram ending at each position, left-padding the input with spaces."""
    ngrams = values.copy()
    for lag in range(1, width):
        ngrams[:lag] |= ord(" ") << 8 * lag
        ngrams[lag:] |= values[:-lag] << 8 * lag
    return ngrams * np.uint32(0x9E3779B1) >> (32 - _GRAM_BITS)


def _recurrence_terms(
    word_hashes: np.ndarray, text_ids: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the recurrence distance bucket of the phrase ending at each word.

    The bucket is the bit length of the distance to the previous occurrence, or 0 for a new phrase.
    """
    n_phrases = max(len(word_hashes) - n_words + 1, 0)
    starts = np.flatnonzero(text_ids[:n_phrases] == text_ids[n_words - 1 :])
    phrase_hashes = word_hashes[starts]
    for i in range(1, n_words):
        phrase_hashes = mix64(phrase_hashes) + word_hashes[starts + i]
    packed = np.sort(
        phrase_hashes >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    )
    sorted_hashes = packed >> np.uint64(32)
    positions = packed.astype(np.uint32).astype(np.int64)
    distance = np.diff(positions)
    is_near = (np.diff(text_ids[positions]) == 0) & (distance < _MAX_DISTANCE)
    is_repeat = is_near & (np.diff(sorted_hashes) == 0)
    terms = np.zeros(len(word_hashes), np.int64)
    terms[positions[1:][is_repeat] + n_words - 1] = np.frexp(distance[is_repeat])[1]
    return terms
