"""Language identification by the character model with the lowest cross-entropy on a text.

Rejection is calibrated on held-out texts. The original texts give a language's in-language
cross-entropy under its model. The reversed texts approximate that of foreign text in the same
alphabet. A text that is closer to the foreign baseline than to the in-language one is rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.llm import kneser_ney
from netsieve.llm.batches import text_slices
from netsieve.llm.frames import unpack_row, valid_text, pack_row
from netsieve.llm.hash_arrays import ENTRIES_PER_SHARD
from netsieve.llm.kneser_ney import LanguageModels
from netsieve.llm.steps import Step
from netsieve.session import ship_package

UNDETERMINED = "und"
# One in this many labelled texts is held out to calibrate rejection.
CALIBRATION_FOLDS = 16

# A text is scored as if this many typical symbols were added, so that short texts are not rejected
# for a single rare word.
_REJECTION_PRIOR = 24
# Minimum gap in bits per symbol between in-language and foreign text for a model to reject anything.
_MIN_GAP_BITS = 0.5
_SCORE_STEEPNESS = 10.0
# A held-out text with fewer characters than this is weighted in proportion to its length.
_FULL_WEIGHT_CHARS = 500
_PREDICTION_SCHEMA = (
    "lang_pred string, cross_entropy double, score double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model per language, with its baseline bits per symbol on in-language and foreign text."""

    models: LanguageModels
    own_bits: np.ndarray
    foreign_bits: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, entries_per_shard: int = ENTRIES_PER_SHARD
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of every document whose ``lang`` is not null.

        ``entries_per_shard`` bounds how much of the models a task loads at once, and does not affect
        predictions. Texts without letters are ignored, and duplicate rows count once per
        occurrence. A language with little held-out text is calibrated close to the global mean; if
        no language has any, no text containing a letter is rejected.
        """
        if order < 1:
            raise ValueError("the order must be positive")
        labelled = docs.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"),
            valid_text().alias("text"),
            (F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0).alias("held_back"),
        )
        counts = Step(kneser_ney.count_ngrams(labelled, ["lang", "held_back"], order))
        models = kneser_ney.estimate_models(counts.rows, order, entries_per_shard)
        train_counts = counts.rows.filter(~F.col("held_back"))
        train_models = kneser_ney.estimate_models(
            train_counts, order, entries_per_shard
        )
        counts.discard()
        return cls(
            models,
            *_calibrate(models.langs, train_models, labelled.filter("held_back"))
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``cross_entropy`` in bits per symbol, ``score`` and ``rejected``.

        The score, from 0 to 1, is the probability of that language among the trained ones, times
        the calibrated probability that the text is in any trained language. A rejected text still
        reports its closest language, and ties are broken by name. A text that is null or has no
        letters, and any text if no language was trained, is 'und' with score 0 and is rejected.
        """
        ship_package(docs.sparkSession)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._judge, text_slices(batches, self.models.block_bytes))

        rows = docs.select(pack_row(docs), valid_text().alias("text"))
        # Wrap the UDF in a generator so that a filter on its result does not evaluate it again.
        predictions = rows.select("row", F.inline(F.array(predict("text"))))
        return unpack_row(predictions, *predictions.columns[1:])

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        if not self.models.langs:
            return _build_predictions(
                [UNDETERMINED] * len(texts), *np.zeros((2, len(texts))), True
            )
        bits, n_symbols = self.models.cross_entropies(texts)
        return _classify(
            self.models.langs, self.own_bits, self.foreign_bits, bits, n_symbols
        )


def _classify(
    langs: list[str],
    own_bits: np.ndarray,
    foreign_bits: np.ndarray,
    bits: np.ndarray,
    n_symbols: np.ndarray,
) -> pa.StructArray:
    best = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2((min_bits[:, None] - bits) * n_symbols[:, None]).sum(axis=1)
    gap = (foreign_bits - own_bits)[best]
    excess = (min_bits - own_bits[best]) * n_symbols / (n_symbols + _REJECTION_PRIOR)
    rejection_score = excess / np.where(gap >= _MIN_GAP_BITS, gap, np.inf)
    known_lang_prob = (1 + np.tanh(_SCORE_STEEPNESS * (0.5 - rejection_score) / 2)) / 2
    has_letter = n_symbols > 0
    return _build_predictions(
        np.where(has_letter, np.array(langs, object)[best], UNDETERMINED),
        min_bits,
        posterior * known_lang_prob * has_letter,
        (rejection_score > 0.5) | ~has_letter,
    )


def _build_predictions(
    langs: Sequence[str],
    bits: np.ndarray,
    scores: np.ndarray,
    rejected: np.ndarray | bool,
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), bits, scores, np.full(len(bits), rejected)],
        ["lang_pred", "cross_entropy", "score", "rejected"],
    )


def _with_cross_entropy(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``bits``, the per-symbol cross-entropy of each ``text`` under each model."""

    @F.arrow_udf("array<double>")
    def compute_cross_entropies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches, models.block_bytes):
            bits, _ = models.cross_entropies(texts)
            yield pa.array(bits.tolist(), pa.list_(pa.float64()))

    return texts.withColumn("bits", compute_cross_entropies("text"))


def _calibrate(
    langs: list[str], models: LanguageModels, held_out: DataFrame
) -> np.ndarray:
    """Return the mean bits per symbol of each language's held-out texts, original and reversed.

    Each language's mean is smoothed by counting the global mean as one additional text.
    """
    if not models.langs:
        return np.zeros((2, len(langs)))
    weight = F.least(F.length("text") / _FULL_WEIGHT_CHARS, F.lit(1.0))
    model_index = F.array_position(F.lit(models.langs), F.col("lang")).cast("int")
    # Score both directions in one UDF call, which needs only one worker process per task.
    directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "direction", "text"
    )
    usable = held_out.filter(
        F.col("lang").isin(models.langs) & F.col("text").rlike(r"\p{L}")
    )
    weighted_sums = (
        _with_cross_entropy(usable.select("lang", directions), models)
        .groupBy("lang", "direction")
        .agg(F.sum(weight * F.element_at("bits", model_index)), F.sum(weight))
    )
    totals = np.zeros((3, len(langs)))
    for lang, direction, *sums in weighted_sums.collect():
        totals[[direction, 2], langs.index(lang)] = sums
    global_mean = totals[:2].sum(axis=1, keepdims=True) / (totals[2].sum() or 1)
    # Round to remove floating-point differences caused by summation order.
    return ((totals[:2] + global_mean) / (totals[2] + 1)).round(6)
