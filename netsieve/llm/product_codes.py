"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. Each
direction concatenates one random subcodeword from each of a few orthogonal blocks. The inner
product is then a sum over blocks, so matching filters can be listed without an exhaustive search.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Low-dimensional vectors are embedded in blocks this wide to keep the subcodewords well separated.
_MIN_BLOCK_DIMENSIONS = 16


@dataclass(frozen=True)
class CapFilters:
    """``n_codes`` independent codes, each with ``n_subcodewords ** n_blocks`` filters.

    The threshold is chosen so that a random vector passes ``filters_per_code`` filters per code on
    average. The count varies widely, so the threshold is lowered for any vector that would pass
    fewer, until it reaches that count. Matches are never truncated.
    """

    n_codes: int = 4
    n_blocks: int = 3
    n_subcodewords: int = 256
    filters_per_code: int = 6
    seed: int = 0

    def __post_init__(self):
        sizes = (self.n_codes, self.n_blocks, self.filters_per_code)
        if min(sizes) < 1 or self.n_subcodewords < self.filters_per_code:
            raise ValueError(
                "sizes must be positive, with at least a subcodeword for each filter"
            )
        if self.n_codes * self.n_subcodewords**self.n_blocks >= 2**63:
            raise ValueError("too many filters to number")

    @classmethod
    def for_size(cls, n_vectors: int) -> "CapFilters":
        """Size the codes so unrelated vectors rarely collide, with enough codes to maintain recall.

        Two vectors with a cosine similarity of 0.98 then share a filter with over 99% probability.
        """
        n_blocks = min(
            max(math.ceil(math.log(64 * n_vectors + 1, cls.n_subcodewords)), 3), 7
        )
        return cls(n_codes=n_blocks + 1, n_blocks=n_blocks)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching (row, filter) pairs for the unit vectors, ordered by row."""
        rows, filters = [], []
        for code_index in range(self.n_codes):
            subcodewords, threshold = _build_codebook(
                self, code_index, unit_vectors.shape[1]
            )
            row, codeword = self._list_decode(unit_vectors @ subcodewords, threshold)
            rows.append(row)
            filters.append(codeword * self.n_codes + code_index)
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(rows)[order], np.concatenate(filters)[order]

    def _list_decode(
        self, scores: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """List codewords whose summed ``scores`` (block, row, subcodeword) reach the threshold."""
        n_rows, k = scores.shape[1], self.filters_per_code
        top_k_sums = np.zeros((n_rows, 1))
        for block in np.partition(scores, -k, axis=2)[:, :, -k:]:
            sums = (top_k_sums[:, :, None] + block[:, None, :]).reshape(n_rows, -1)
            top_k_sums = np.partition(sums, -k, axis=1)[:, -k:]
        cutoffs = np.minimum(threshold, top_k_sums.min(axis=1)) - 1e-12

        # Extend codewords block by block, pruning prefixes that can no longer reach the cutoff.
        max_scores = scores.max(axis=2)
        row = np.arange(n_rows)
        codeword = np.zeros(n_rows, np.int64)
        slack = max_scores.sum(axis=0) - cutoffs
        for score_gaps in max_scores[:, :, None] - scores:
            prefix, subcodeword = np.nonzero(score_gaps[row] <= slack[:, None])
            row = row[prefix]
            codeword = codeword[prefix] * self.n_subcodewords + subcodeword
            slack = slack[prefix] - score_gaps[row, subcodeword]
        return row, codeword


@lru_cache(maxsize=64)
def _build_codebook(
    filters: CapFilters, number: int, n_dimensions: int
) -> tuple[np.ndarray, float]:
    """Return one code's subcodewords, shaped (block, dimension, subcodeword), and its threshold."""
    rng = np.random.default_rng([filters.seed, number, n_dimensions])
    width = max(-(-n_dimensions // filters.n_blocks), _MIN_BLOCK_DIMENSIONS)
    n_axes = width * filters.n_blocks
    rotation = np.linalg.qr(rng.standard_normal((n_axes, n_dimensions))).Q
    subcodewords = rng.standard_normal(
        (filters.n_blocks, width, filters.n_subcodewords)
    )
    subcodewords /= np.linalg.norm(subcodewords, axis=1, keepdims=True) * np.sqrt(
        filters.n_blocks
    )
    blocks = rotation.reshape(filters.n_blocks, width, n_dimensions).transpose(0, 2, 1)

    thresholds = np.linspace(1, -1, 20_001)
    cap_areas = np.cumsum((1 - thresholds**2) ** ((n_axes - 3) / 2))
    pass_rate = filters.filters_per_code / filters.n_subcodewords**filters.n_blocks
    return (
        blocks @ subcodewords,
        thresholds[np.searchsorted(cap_areas, pass_rate * cap_areas[-1])],
    )
