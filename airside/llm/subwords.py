"""Hashed word and character n-gram features for a text classifier that averages their embeddings."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    concatenated_ranges,
    extend_hash,
    split_words,
)


@dataclass(frozen=True)
class Subwords:
    """Feature extractor that hashes each word and its character n-grams, using spaces as word boundary markers.

    With ``word_order``, each word also emits its bigram with the previous word, plus two signals that averaging would
    otherwise lose: the log2 bucket of the text's word count, and whether the bigram occurred earlier in the text.
    """

    char_ngrams: tuple[int, ...]
    fold_case: bool
    word_order: bool
    buckets: int = 1 << 18

    def averages(
        self, texts: pa.Array, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean feature embedding (zero if it has no words) and its word count.

        ``embeddings`` has one column per feature. Character n-grams are summed once per distinct word.
        """
        words = self._split(texts)
        ngrams, ngram_word_ids = self._of_spellings(words.vocabulary)
        token_features = self._of_occurrences(words)
        text_indices = words.owners()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(
                ngram_word_ids, values[ngrams], len(words.vocabulary)
            )[words.ids]
            return np.bincount(
                text_indices, word_sums + values[token_features].sum(axis=0), len(texts)
            )

        feature_counts = np.maximum(sum_per_text(np.ones(self.buckets, np.float32)), 1)
        return (
            np.column_stack(
                [sum_per_text(values) / feature_counts for values in embeddings]
            ),
            words.counts(),
        )

    def bags(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct features and their relative frequencies."""
        words = self._split(texts)
        ngrams, ngram_word_ids = self._of_spellings(words.vocabulary)
        ngrams = ngrams[np.argsort(ngram_word_ids, kind="stable")]
        sizes = np.bincount(ngram_word_ids)
        offsets = np.cumsum(sizes) - sizes
        token_features = self._of_occurrences(words)
        bags = []
        for start, end in zip(words.bounds, words.bounds[1:]):
            ids = words.ids[start:end]
            features = np.append(
                ngrams[concatenated_ranges(offsets[ids], sizes[ids])],
                token_features[:, start:end],
            )
            distinct, counts = np.unique(features.astype(np.int32), return_counts=True)
            bags.append((distinct, (counts / len(features)).astype(np.float32)))
        return bags

    def _split(self, texts: pa.Array) -> TokenizedTexts:
        return split_words(
            pc.utf8_lower(texts) if self.fold_case else texts,
            WHITESPACE,
            fold_case=False,
        )

    def _of_spellings(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary's character n-gram features and the word id of each."""
        joined_words = b" ".join(
            [b"", *vocabulary.to_numpy(zero_copy_only=False), b""]
        ).decode(errors="replace")
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
        char_word_ids = np.cumsum(code_points == ord(" ")) - 1
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        features = []
        word_ids = []
        for length in range(1, max(self.char_ngrams) + 1):
            hashes = extend_hash(hashes[:-1], code_points[length - 1 :])
            if length in self.char_ngrams:
                first_ids = char_word_ids[: len(hashes)]
                inner_ids = char_word_ids[max(length - 2, 0) :][: len(hashes)]
                within_word = (first_ids == inner_ids) & (first_ids < len(vocabulary))
                features.append(hashes[within_word])
                word_ids.append(first_ids[within_word])
        return self._bucket(np.concatenate(features)), np.concatenate(word_ids)

    def _of_occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return token-level features, with one row per feature type and one column per token."""
        hashes = words.hashes()
        text_indices = words.owners()
        if not self.word_order:
            return self._bucket(hashes[None])
        previous = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
        bigrams = extend_hash(previous, hashes)
        is_repeat = pd.Index(
            extend_hash(bigrams, text_indices.astype(np.uint64))
        ).duplicated()
        length_bucket = (
            2 + np.log2(np.maximum(words.counts(), 1)).astype(np.uint64)[text_indices]
        )
        return self._bucket(
            np.stack([hashes, bigrams, is_repeat.astype(np.uint64), length_bucket])
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).view(np.int64)
