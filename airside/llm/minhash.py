"""Shingle sets and tensored MinHash keys."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, posexplode, xxhash64

from airside.llm.words import WHITESPACE, extend_hash, apply_text_udf, split_words

BITMAP_WORDS = 8


@dataclass(frozen=True)
class TensoredMinHash:
    """LSH banding that computes ``halves`` half-band signatures and uses each pair as the key of one hash table.

    The defaults give 276 tables with 8-minhash keys from only 96 minhashes, where independent bands would need 2,208
    (Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", 2006).

    Text is split on whitespace, with ASCII letters lowercased. Its shingle set holds a 64-bit hash of each distinct
    n-gram of ``shingle_words`` words. A shorter text has a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    halves: int = 24
    hashes_per_half: int = 4
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the false negative rate at this Jaccard similarity: the chance that fewer than two halves match."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** self.halves + self.halves * p_match * (1 - p_match) ** (
            self.halves - 1
        )

    def sketch(self) -> Column:
        """Compute each text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and half-band keys (``halves``)."""

        def compute(texts: pa.Array) -> tuple:
            sets = self._sets(texts)
            sizes = np.array([len(shingles) for shingles in sets])
            halves = self._half_keys(np.concatenate(sets), sizes)
            offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * self.halves
            return (
                sizes,
                list(map(xxhash.xxh3_128_digest, sets)),
                pa.ListArray.from_arrays(offsets, halves.ravel()),
            )

        return apply_text_udf(
            compute, "n_shingles long, fingerprint binary, halves array<long>"
        )

    def shingle_set(self) -> Column:
        """Compute each text's ``shingles``, ``fingerprint`` and parity ``bitmap``, where each shingle flips one bit."""

        def compute(texts: pa.Array) -> tuple:
            sets = self._sets(texts)
            return (
                sets,
                list(map(xxhash.xxh3_128_digest, sets)),
                list(map(_parity_bitmap, sets)),
            )

        return apply_text_udf(
            compute, "shingles array<long>, fingerprint binary, bitmap array<long>"
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE, fold_case=True)
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields a full shingle.
        padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.ids)) + width * words.owners()] = words.hashes()
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = extend_hash(hashes, padded[shift : shift - width])

        starts = words.bounds[:-1] + width * np.arange(len(texts))
        counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
        return [
            _distinct(hashes[start : start + count].view(np.int64))
            for start, count in zip(starts, counts)
        ]

    def _half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of half-band keys per non-empty set. Each key is seeded with the index of its half."""
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = shingles.astype(np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.halves, self.hashes_per_half, 2)
        )
        keys = np.tile(np.arange(self.halves, dtype=np.uint64), (len(starts), 1))
        for half, permutations in enumerate(coefficients.astype(np.uint32)):
            for multiplier, offset in permutations:
                minhashes = np.minimum.reduceat(
                    values * (multiplier | np.uint32(1)) + offset, starts
                )
                keys[:, half] = extend_hash(keys[:, half], minhashes)
        return keys.view(np.int64)


def explode_lsh_buckets(df: DataFrame) -> DataFrame:
    """Explode the ``halves`` array into one row per pair of keys, replacing it with the pair's hash, ``bucket``."""
    other_cols = [name for name in df.columns if name != "halves"]
    return (
        df.select("*", posexplode("halves").alias("at", "one"))
        .select(
            *other_cols, "one", explode(F.slice("halves", 1, col("at"))).alias("other")
        )
        .select(
            *other_cols,
            xxhash64(least("one", "other"), greatest("one", "other")).alias("bucket")
        )
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
