"""Tokenise documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from netsieve.llm.batches import (
    binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    releasing_memory,
    split_text_batches,
    text_bytes,
)
from netsieve.llm.frames import valid_text
from netsieve.session import ship_package
from netsieve.sources.filesystem import FileSystem

BLOCK_BYTES = 5 * 2**20
# A task clears its word cache when the cached token ids exceed this size.
MAX_CACHE_BYTES = 24 * 2**20

_WORDS_PER_CALL = 2048
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Whether a UTF-8 character starting with this byte is guaranteed not to be whitespace.
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_ASCII_NON_LETTER = (np.arange(256) < 0x80) & ~_IS_ASCII_LETTER
# A run of Latin, Greek, Cyrillic or Han letters, which is one pre-token in every Unicode version.
_ONLY_LETTERS = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ一-龥]+$"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int = 0,
    remainder_first: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of ``max_length`` tokens.

    The remainder becomes the document's last piece, or its first if ``remainder_first`` is set.

    Each piece has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a
    ``length`` and its ``ids`` encoded as little-endian uint32. A null or empty text produces only
    ``end_id``. Rows are processed independently, so duplicate rows produce duplicate pieces.

    ``tokenizer_file``, in the JSON format of the tokenizers library, is read once and broadcast.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    spark = docs.sparkSession
    ship_package(spark)
    definition = FileSystem(spark, tokenizer_file).read_text(tokenizer_file)
    tokenize_partition = partial(
        _tokenize_and_split,
        definition=spark.sparkContext.broadcast(definition),
        max_length=max_length,
        end_id=end_id,
        remainder_first=remainder_first,
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


@releasing_memory
def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_length: int,
    end_id: int,
    remainder_first: bool,
) -> Iterator[pa.RecordBatch]:
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_cache = _has_independent_words(tokenizer)
    encode = (
        _CachedWordEncoder(tokenizer)
        if use_cache
        else partial(_encode_texts, tokenizer)
    )
    for block in split_text_batches(batches, BLOCK_BYTES):
        ids, offsets = encode(block["text"])
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // max_length)
        doc_idx = segment_ids(sizes_to_offsets(n_pieces))
        split_offsets = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
        if remainder_first:
            split_offsets -= -doc_tokens[doc_idx] % max_length
        start = np.maximum(split_offsets, 0)
        length = np.minimum(split_offsets + max_length, doc_tokens[doc_idx]) - start
        ids_with_eos = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(ids_with_eos, sizes_to_offsets(length)),
            }
        )


def _has_independent_words(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover every input byte and never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not any(
            token.single_word or token.content.isalpha() for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate(ids), sizes_to_offsets(
        np.array([len(token_ids) for token_ids in ids])
    )


def _character_of_byte() -> np.ndarray:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to 256 and up."""
    byte_values = np.arange(256)
    is_visible = np.isin(
        byte_values, list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(is_visible, byte_values, 255 + np.cumsum(~is_visible)).astype("<u2")


def _lookup_byte_flags(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute ``lookup_table[data]`` without upcasting every byte to an index type."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class _CachedWordEncoder:
    """Equivalent to ``_encode_texts``, but several times faster by caching each word's ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # In a byte-level vocabulary, each character of a token represents one byte.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        self._follows_space = _IS_VISIBLE.copy()
        self._follows_letter = _IS_ASCII_NON_LETTER.copy()
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = list(token.content.encode())
            sizes[token_id] = len(content)
            self._follows_space[content[0]] = self._follows_letter[content] = False
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())
        self._character_of_byte = _character_of_byte()
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _lookup_byte_flags(
            data[1:], self._follows_space
        )
        is_letter = _lookup_byte_flags(data[:-1], _IS_ASCII_LETTER)
        is_boundary[1:-1] |= is_letter & _lookup_byte_flags(
            data[1:], self._follows_letter
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, binary_array(data, boundaries)]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(words.dictionary[n_cached:])]
        )
        self._words = words.dictionary
        ids = self._ids.take(words.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(
            words.cast(pa.string()), _ONLY_LETTERS
        ).to_numpy(False)
        alpha_idx = np.flatnonzero(matches)
        other_idx = np.flatnonzero(~matches)
        ids = [
            self._encode_letters(words.take(alpha_idx)),
            self._encode_any(words.take(other_idx)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([alpha_idx, other_idx]))
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words directly with the model, bypassing the pre-tokenizer."""
        data, offsets = text_bytes(words)
        byte_level_text = str(self._character_of_byte.take(data), "utf-16-le")
        pre_tokens = (
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        )
        tokens = chain.from_iterable(map(self._tokenizer.model.tokenize, pre_tokens))
        return self._by_word(np.array([token.id for token in tokens], np.uint32), words)

    def _encode_any(self, words: pa.Array) -> pa.Array:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = batched(words.cast(pa.string()).to_numpy(False), _WORDS_PER_CALL)
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), np.uint32
        )
        return self._by_word(ids, words)

    def _by_word(self, ids: np.ndarray, words: pa.Array) -> pa.Array:
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), text_bytes(words)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
