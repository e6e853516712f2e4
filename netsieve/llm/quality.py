"""Text quality scoring with a k-nearest-neighbour classifier in a latent semantic space."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.llm.batches import binary_array, text_bytes, text_slices
from netsieve.llm.frames import text_or_empty, unpack_row, pack_row
from netsieve.llm.style_terms import N_TERMS, term_weights
from netsieve.session import ship_package

BLOCK_BYTES = 2**19
BLOCK_ROWS = 256

# Unit vectors are scaled by this factor and rounded to integers. Their dot products are then exact
# in single precision, so a text's score does not depend on how the input is batched.
_QUANTIZATION_SCALE = 4000
_POWER_ITERATIONS = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: a latent projection of term weights and the embedded, labelled examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        n_dimensions: int = 64,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

        At most ``max_examples`` documents are sampled by a seeded hash of their ids. This bounds
        the data collected (4 KB each) and broadcast. Labels other than 0 and 1, null ids and
        labels without a matching document are ignored. Multiple labels for one id are averaged.
        """
        ship_package(docs.sparkSession)
        doc_labels = (
            labels.filter(F.col("quality").cast("double").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(F.col("quality").cast("double")).alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        sample_key = F.xxhash64("doc_id", F.lit(seed))
        sampled_labels = F.broadcast(
            doc_labels.orderBy(sample_key, "doc_id").limit(max_examples)
        )
        sample = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min(_packed_weights("text")).alias("weights"))
            .toArrow()
            .sort_by("doc_id")
        )
        packed, _ = text_bytes(sample["weights"].combine_chunks())
        weights = packed.view(np.float16).reshape(-1, N_TERMS).astype(np.float32)
        projection = _latent_projection(weights, n_dimensions, seed)
        return cls(
            projection, _quantize(weights @ projection), sample["label"].to_numpy()
        )

    def score(self, docs: DataFrame, n_neighbours: int = 15) -> DataFrame:
        """Add ``score``: the mean label of the nearest examples, weighted by cosine similarity.

        Weights grow as the inverse of the cosine distance. All examples tied with the k-th
        neighbour are included. Null text is scored as an empty string. A text with no similar
        example gets the mean of all labels, or 0.5 if there are no examples.
        """
        if n_neighbours < 1:
            raise ValueError("at least one neighbour must vote")
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches, BLOCK_BYTES, BLOCK_ROWS):
                yield pa.array(broadcast_model.value._vote(texts, n_neighbours))

        scored = docs.select(
            pack_row(docs), score_texts(text_or_empty()).alias("score")
        )
        return unpack_row(scored, "score")

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's normalised, quantized embedding in the latent space."""
        return _quantize(term_weights(texts) @ self.projection)

    def _vote(self, texts: pa.Array, n_neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.embed(texts)
        cosines = (
            vectors @ self.examples.T / _l2_norms(self.examples).T / _l2_norms(vectors)
        )
        kth = -min(n_neighbours, len(self.labels))
        is_neighbour = cosines >= np.partition(cosines, kth, axis=1)[:, kth, None]
        text_indices, example_indices = np.divmod(
            np.flatnonzero(is_neighbour), len(self.labels)
        )
        similarity = (
            cosines[text_indices, example_indices].astype(np.float64).clip(0, 1)
        )
        weight = similarity / (1.01 - similarity)
        totals = np.bincount(text_indices, weight, len(texts))
        votes = np.bincount(
            text_indices, weight * self.labels[example_indices], len(texts)
        )
        return np.divide(
            votes, totals, np.full(len(texts), self.labels.mean()), where=totals > 0
        )


def _packed_weights(text_col: str) -> Column:
    @F.arrow_udf("binary")
    def pack_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches, BLOCK_BYTES, BLOCK_ROWS):
            weights = term_weights(texts).astype(np.float16).ravel()
            yield binary_array(weights, N_TERMS * np.arange(len(texts) + 1))

    return pack_weights(text_col)


def _latent_projection(weights: np.ndarray, n_dimensions: int, seed: int) -> np.ndarray:
    """Return one matrix that applies IDF weighting followed by a randomised truncated SVD."""
    doc_freq = np.count_nonzero(weights, axis=0)
    idf = np.log((1 + len(weights)) / (1 + doc_freq), dtype=np.float32) + 1
    tfidf = weights * idf
    tfidf /= _l2_norms(tfidf)
    basis = np.random.default_rng(seed).standard_normal(
        (N_TERMS, 2 * n_dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    reduced = tfidf @ basis
    components = np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, ::-1]
    return idf[:, None] * (basis @ components[:, : min(n_dimensions, len(weights))])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors / _l2_norms(vectors) * _QUANTIZATION_SCALE).astype(
        np.float32
    )
