"""Character language models with interpolated Kneser-Ney smoothing.

A text is encoded as its lowercased letters, with one boundary symbol after each run of letters.
Spark counts and smooths the n-grams of all texts. The models are stored as sorted hash arrays of
arbitrary size, in which tasks look up the n-grams of their texts.
"""

import codecs
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.batches import (
    distinct,
    mix64,
    releasing_memory,
    segment_sums,
    split_text_batches,
    text_bytes,
)
from netsieve.llm.hash_arrays import ENTRIES_PER_SHARD, HashArrays
from netsieve.llm.steps import Step
from netsieve.session import ship_package
from netsieve.small_tables import collect_small_table

BLOCK_BYTES = 2**20
DISCOUNT = 0.75

_BOUNDARY = 0
# The lowest order is interpolated with a uniform distribution over this many symbols.
_ALPHABET_SIZE = 2**16
# A task merges its buffered counts above this many rows, and flushes them if over half remain.
_PENDING_COUNTS = 1_000_000
# Up to this many languages are scored at the full block size. With more, the block size shrinks.
_LANGS_PER_BLOCK = 8


@dataclass(frozen=True)
class LanguageModels:
    """Character n-gram models, stored as one table in ``arrays`` per language in ``langs``.

    A table holds each n-gram's discounted probability and the sum of those for each context. A
    context's remaining probability mass is the backoff weight for the next shorter context.
    """

    langs: list[str]
    order: int
    arrays: HashArrays

    @property
    def block_bytes(self) -> int:
        """Bytes of text scored at a time, scaled so memory does not grow with the language count."""
        return BLOCK_BYTES * _LANGS_PER_BLOCK // max(len(self.langs), _LANGS_PER_BLOCK)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text and model, and symbol counts by text (0 if no letters)."""
        bits = np.zeros((len(texts), len(self.langs)))
        n_symbols = np.zeros(len(texts), np.int64)
        for lagged, offsets in _iter_lagged_symbols(
            texts, self.order, self.block_bytes
        ):
            first_indices, inverse = distinct(_hashed(lagged, len(lagged[0])))
            probabilities = self._probabilities(
                [column[first_indices] for column in lagged]
            )
            for column, surprisal in enumerate(-np.log2(probabilities)):
                bits[:, column] += segment_sums(
                    surprisal.take(inverse), offsets, np.float64
                )
            n_symbols += np.diff(offsets)
        return bits / np.maximum(n_symbols, 1)[:, None], n_symbols

    def _probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        hashes = np.array(
            [_entry_hashes(ngrams[:size]) for size in range(1, self.order + 1)]
        )
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        values = self.arrays.look_up(unique_hashes)
        probabilities = 1 / _ALPHABET_SIZE
        for ngram, context in inverse.reshape(hashes.shape):
            probabilities = values[:, ngram] + (1 - values[:, context]) * probabilities
        return probabilities


def count_ngrams(texts: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Count n-grams by ``keys`` into ``n``. Column c0 is a symbol, c1 its predecessor and so on."""
    ship_package(texts.sparkSession)
    symbols = _symbol_columns(order)
    schema = texts.select(*keys, *(F.lit(0).alias(name) for name in symbols)).schema
    count_fn = partial(_count_partition, keys=list(keys), order=order)
    counts = texts.select(*keys, "text").mapInArrow(
        count_fn, schema.add("n", "long").toNullable()
    )
    return counts.groupBy(*keys, *symbols).agg(F.sum("n").alias("n"))


def estimate_models(
    counts: DataFrame, order: int, entries_per_shard: int = ENTRIES_PER_SHARD
) -> LanguageModels:
    """Estimate one model per ``lang`` from materialized counts, without pruning any n-grams."""
    langs = sorted(
        lang
        for (lang,) in collect_small_table(
            counts.select("lang").distinct(), "languages"
        )
    )
    symbols = _symbol_columns(order)
    counts = counts.groupBy("lang", *symbols).agg(F.sum("n").alias("n"))
    levels = []
    for size in range(order, 0, -1):
        # A context has at most one row for each symbol of the alphabet.
        context_total = F.sum("n").over(Window.partitionBy("lang", *symbols[1:size]))
        discounted = (F.col("n") - DISCOUNT) / context_total
        levels.append(
            counts.withColumns({"size": F.lit(size), "discounted": discounted})
        )
        counts = counts.groupBy("lang", *symbols[: size - 1]).agg(
            F.count("*").alias("n")
        )
    table = (
        F.array_position(F.lit(langs).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    entries = Step(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), levels)
        .select(table.alias("table"), "size", "discounted", *symbols)
        .mapInArrow(_hash_entries, "hash long, table int, value double")
        .groupBy("hash", "table")
        .agg(F.sum("value").alias("value"))
    )
    arrays = HashArrays.store(entries.rows, len(langs), entries_per_shard)
    entries.discard()
    return LanguageModels(langs, order, arrays)


def _hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram's discounted probability under both its own hash and its context hash."""
    for batch in batches:
        for size in batch["size"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["size"], size))
            ngrams = [
                rows[name].to_numpy().astype(np.uint32)
                for name in _symbol_columns(size)
            ]
            for hashes in _entry_hashes(ngrams):
                columns = [hashes, rows["table"], rows["discounted"]]
                yield pa.record_batch(columns, names=["hash", "table", "value"])


def _entry_hashes(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Hash n-grams and their contexts, inverting context hashes to differ from shorter n-grams."""
    hashes = _hashed(ngrams, len(ngrams[0]))
    context_hashes = ~_hashed(ngrams[1:], len(ngrams[0]))
    return [hashes.view(np.int64), context_hashes.view(np.int64)]


def _symbol_columns(order: int) -> list[str]:
    return [f"c{lag}" for lag in range(order)]


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as one flat symbol array and the offsets that delimit each text."""
    code_points = np.frombuffer(
        str(text_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    ends = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy())
    symbols = np.insert(_build_symbol_table().take(code_points), ends, _BOUNDARY)
    keep_mask = symbols != _BOUNDARY
    keep_mask[1:] |= symbols[:-1] != _BOUNDARY
    offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    return symbols[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _lagged_symbols(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the symbols at lags 0 to ``order - 1``, left-padding each text with boundaries."""
    starts = offsets[offsets < len(symbols)]
    columns = [symbols]
    for _ in range(1, order):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][starts] = _BOUNDARY
    return columns


def _iter_lagged_symbols(
    texts: pa.Array, order: int, max_bytes: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield a block's ``_lagged_symbols`` and offsets. A single oversized text is chunked."""
    data, _ = text_bytes(texts)
    if len(texts) > 1 or len(data) <= max_bytes:
        symbols, offsets = _encode_symbols(texts)
        yield _lagged_symbols(symbols, offsets, order), offsets
        return
    chunks = (
        data[start : start + max_bytes].tobytes()
        for start in range(0, len(data), max_bytes)
    )
    symbols = np.full(order, _BOUNDARY, np.uint32)
    for chunk in chain(codecs.iterdecode(chunks, "utf-8"), " "):
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        symbols = np.concatenate(
            [symbols[-order:], _build_symbol_table().take(code_points)]
        )
        is_repeated = (symbols[order:] == _BOUNDARY) & (
            symbols[order - 1 : -1] == _BOUNDARY
        )
        symbols = np.delete(symbols, order + np.flatnonzero(is_repeated))
        lagged = [symbols[order - lag : len(symbols) - lag] for lag in range(order)]
        yield lagged, np.array([0, len(symbols) - order])


def _hashed(columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    hashes = np.full(n_rows, 1, np.uint64)
    for column in columns:
        hashes += column
        hashes = mix64(hashes)
    return hashes


@releasing_memory
def _count_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str], order: int
) -> Iterator[pa.RecordBatch]:
    names = [*keys, *_symbol_columns(order)]

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(names, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    pending: list[pa.Table] = []
    block_counts = (
        _count_block(block, keys, lagged, offsets)
        for block in split_text_batches(batches, BLOCK_BYTES)
        for lagged, offsets in _iter_lagged_symbols(block["text"], order, BLOCK_BYTES)
    )
    for columns in block_counts:
        pending.append(pa.table(columns, names=[*names, "n"]))
        if sum(map(len, pending)) > _PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) > _PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _count_block(
    block: pa.RecordBatch,
    keys: list[str],
    lagged: list[np.ndarray],
    offsets: np.ndarray,
) -> list:
    first_row_by_key: dict[tuple, int] = {}
    key_rows = [
        first_row_by_key.setdefault(tuple(key.values()), row)
        for row, key in enumerate(block.select(keys).to_pylist())
    ]
    symbol_key_rows = np.repeat(np.array(key_rows, np.uint32), np.diff(offsets))
    first_indices, inverse = distinct(
        _hashed([symbol_key_rows, *lagged], len(symbol_key_rows))
    )
    return [
        *block.select(keys).take(symbol_key_rows[first_indices]).columns,
        *(column[first_indices].astype(np.int32) for column in lagged),
        np.bincount(inverse),
    ]
