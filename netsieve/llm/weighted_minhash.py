"""Weighted MinHash signatures using consistent weighted sampling (Ioffe, 2010).

The probability that two signatures match at a given position equals the generalised Jaccard
similarity of their term weights: the sum of the minimum weights over the sum of the maximum ones.

Only built-in DataFrame functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions.arrays import let

N_SAMPLES = 64

# Pruning cutoff: the minimum draw exceeds _REACH / total weight as rarely as a 32-bit collision.
_REACH = 32 * math.log(2)


def text_signatures(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each text's ``keys`` and the ``signature`` of its lower-cased word counts.

    Null, empty and blank texts get an all-zero signature. Duplicate rows collapse to one, while
    different texts with the same key each produce a row. Only signatures are shuffled, and there is
    no shuffle if ``docs`` is already partitioned by a subset of the keys.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    terms = let(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), _term_counts
    )
    aliases = [f"key{i}" for i in range(len(keys))]
    keyed_texts = docs.select(
        *(F.col(key).alias(alias) for key, alias in zip(keys, aliases, strict=True)),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    weights = keyed_texts.select(*aliases, "text_hash", F.inline_outer(terms))
    signatures = weighted_signatures(
        weights, [*aliases, "text_hash"], n_samples, seed, F.col("total")
    )
    return signatures.drop("text_hash").toDF(*keys, "signature")


def weighted_signatures(
    terms: DataFrame,
    keys: Sequence[str],
    n_samples: int = N_SAMPLES,
    seed: int = 0,
    total_weight: Column | None = None,
) -> DataFrame:
    """Compute a ``signature`` per key from ``term`` and real ``weight`` rows, 32 bits per sample.

    Each term should appear once per key. Null and non-positive weights are ignored, and a key with
    no valid weights gets an all-zero signature. Passing the ``total_weight`` of each row's key
    prunes draws that are too large to be the minimum, which is several times faster.
    """
    weight = F.col("weight").cast("double")
    cutoff = (
        F.lit(math.inf)
        if total_weight is None
        else F.try_divide(_REACH * weight, total_weight)
    )
    prepared = terms.select(
        *keys,
        F.xxhash64("term", F.lit(seed)).alias("_term"),
        F.log(F.when(weight < math.inf, weight)).alias("_log_weight"),
        cutoff.alias("_reach"),
    )
    # A draw is a continuous function of its term and level, so the minimum draw identifies both.
    draws = [
        F.min(F.expr(_exponential_sample_sql(i))).alias(f"_draw{i}")
        for i in range(n_samples)
    ]
    min_draws = F.array(*(f"_draw{i}" for i in range(n_samples)))
    signature = F.transform(
        min_draws, lambda draw: F.nvl2(draw, F.hash(draw), F.lit(0))
    )
    return (
        prepared.groupBy(*keys).agg(*draws).select(*keys, signature.alias("signature"))
    )


def similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching positions, an unbiased Jaccard estimate from 0 to 1."""
    matches = F.zip_with(signature, other, lambda left, right: left == right)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(signature)


def as_hex(signature: Column) -> Column:
    """Format a signature as a lower-case hex string with eight digits per sample."""
    unsigned = F.transform(
        signature, lambda sample: sample.cast("long").bitwiseAND(2**32 - 1)
    )
    return F.lower(
        F.array_join(F.transform(unsigned, lambda n: F.lpad(F.hex(n), 8, "0")), "")
    )


def _term_counts(ordered: Column) -> Column:
    """Run-length encode a sorted array as ``term``, count (``weight``) and ``total`` count."""
    boundaries = F.filter(
        F.sequence(F.lit(0), F.array_size(ordered)),
        lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)),
    )

    def encode_runs(offsets: Column) -> Column:
        return F.transform(
            F.slice(offsets, 2, F.array_size(offsets)),
            lambda end, run_idx: F.struct(
                ordered[end - 1].alias("term"),
                (end - offsets[run_idx]).alias("weight"),
                F.array_size(ordered).alias("total"),
            ),
        )

    return let(boundaries, encode_runs)


def _exponential_sample_sql(sample_idx: int) -> str:
    """Build the SQL for a term's draw in one sample: an exponential with its weight as the rate.

    Each gamma variate is the negative log of a product of two uniform variates. Those products also
    give a lower bound on the draw, so the logarithms are skipped for terms beyond the ``_reach``
    cutoff.
    """

    def uniform_sql(stream: int, first_bit: int, n_bits: int) -> str:
        bits = f"shiftright(xxhash64(_term ^ {2 * sample_idx + stream}), {first_bit})"
        return f"((({bits} & {2**n_bits - 1}) + 0.5D) * {2.0**-n_bits!r}D)"

    step_product = f"({uniform_sql(0, 0, 21)} * {uniform_sql(0, 21, 21)})"
    scale_product = f"({uniform_sql(1, 0, 32)} * {uniform_sql(1, 32, 32)})"
    step = f"(-ln{step_product})"
    scale = f"(-ln{scale_product})"
    phase = uniform_sql(0, 42, 21)
    level = f"if(_log_weight = 0, 0, floor(_log_weight / {step} + {phase}))"
    within_cutoff = (
        f"{step_product} * 2 * (1 - {scale_product}) <= _reach * (1 + {scale_product})"
    )
    return f"if({within_cutoff}, {scale} * exp({step} * ({phase} - 1 - {level})), NULL)"
