"""Shingle sets, b-bit MinHash signatures, and a multi-index hashing scheme for those signatures.

Two signatures match at a position with a probability of at least their sets' Jaccard similarity, so
similar sets have a small Hamming distance. If that distance is below ``m * (e + 1)``, by the
pigeonhole principle one of ``m`` chunks has at most ``e`` mismatches. Masking every combination of
``e`` positions in every chunk therefore gives any two such signatures at least one common key. See
Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.llm.batches import as_bytes, iter_slices, split_words

SIGNATURE_LENGTH = 128
MAX_CHUNK_ERRORS = 1
# Probability that a pair exactly at the similarity threshold falls outside the Hamming radius.
# It drops steeply at higher similarities.
MISS_PROBABILITY = 1e-6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    Only ASCII letters are lower-cased. A text with fewer than ``n_words`` words yields one shingle,
    and a text with no words yields none.
    """
    shingle_sets = []
    for batch in iter_slices(texts):
        words = split_words(pc.ascii_lower(batch))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64
        )
        word_hashes = vocab_hashes[words.codes]
        shingle_sets += [
            _hash_shingles(word_hashes[start:stop], n_words)
            for start, stop in pairwise(words.bounds)
        ]
    return shingle_sets


def _hash_shingles(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    width = min(n_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for i in range(width):
        hashes = (hashes + word_hashes[i : i + len(hashes)]) * _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


@dataclass(frozen=True)
class Scheme:
    """Signature layout: ``n_chunks`` longs, each packing ``chunk_length`` b-bit MinHash values."""

    n_chunks: int
    chunk_length: int
    chunk_errors: int
    radius: int

    @classmethod
    def for_threshold(
        cls,
        threshold: float,
        signature_length: int = SIGNATURE_LENGTH,
        chunk_errors: int = MAX_CHUNK_ERRORS,
        miss_probability: float = MISS_PROBABILITY,
    ) -> "Scheme":
        """Return the scheme with the longest (most selective) chunks that still cover the radius."""
        for chunk_length in range(8, chunk_errors, -1):
            n_chunks = signature_length // chunk_length
            radius = _compute_hamming_radius(
                n_chunks * chunk_length, threshold, miss_probability
            )
            if radius < n_chunks * (chunk_errors + 1):
                return cls(n_chunks, chunk_length, chunk_errors, radius)
        raise ValueError(
            f"{signature_length} positions are too few for a threshold of {threshold}"
        )

    @property
    def bits(self) -> int:
        return min(16, 63 // self.chunk_length)

    def masks(self) -> list[int]:
        """Return bitmasks that each clear one combination of ``chunk_errors`` positions in a chunk."""
        position_masks = [
            (2**self.bits - 1) << i * self.bits for i in range(self.chunk_length)
        ]
        return [
            sum(position_masks) - sum(cleared)
            for cleared in combinations(position_masks, self.chunk_errors)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, with one row of packed chunks per shingle set."""
        n_positions = self.n_chunks * self.chunk_length
        multipliers = np.array(
            [xxhash.xxh32_intdigest(b"", i) | 1 for i in range(n_positions)], "u4"
        )
        min_hashes = np.full((len(shingle_sets), n_positions), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None]
                    * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        symbols = (min_hashes * _HASH_MULTIPLIER >> 64 - self.bits).astype(np.int64)
        return (
            symbols.reshape(-1, self.n_chunks, self.chunk_length) << self._shifts()
        ).sum(axis=2)

    def symbols(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack each signature into a row of b-bit values."""
        unpacked = signatures.reshape(-1, 1) >> self._shifts() & 2**self.bits - 1
        return unpacked.astype(np.uint16).reshape(-1, self.n_chunks * self.chunk_length)

    def distance(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance, in b-bit positions, between two signature columns."""
        high_bit_mask = sum(1 << int(shift) + self.bits - 1 for shift in self._shifts())
        low_bits_mask = 2 ** (self.chunk_length * self.bits) - 1 - high_bit_mask

        def count_mismatches(left_chunk: Column, right_chunk: Column) -> Column:
            # The addition carries into a position's high bit if any of its lower bits differ.
            diff_bits = left_chunk.bitwiseXOR(right_chunk)
            carry_bits = diff_bits.bitwiseAND(low_bits_mask) + low_bits_mask
            return F.bit_count(
                carry_bits.bitwiseOR(diff_bits).bitwiseAND(high_bit_mask)
            )

        return F.aggregate(
            F.zip_with(left_col, right_col, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_length) * self.bits


def _compute_hamming_radius(
    n_positions: int, threshold: float, miss_probability: float
) -> int:
    """Return the smallest radius whose binomial tail probability is at most ``miss_probability``."""
    tail_probability = 0.0
    for n_mismatches in range(n_positions, 0, -1):
        probability = (1 - threshold) ** n_mismatches * threshold ** (
            n_positions - n_mismatches
        )
        tail_probability += math.comb(n_positions, n_mismatches) * probability
        if tail_probability > miss_probability:
            return n_mismatches
    return 0
