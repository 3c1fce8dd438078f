"""Tokenize texts into arrays of word ids, for operators that process Arrow batches inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

# Processing this much text takes tens of megabytes of intermediate arrays.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Flattened word ids for a batch of texts. The words of text ``i`` are ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word ids, hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]


def split_words(texts: pa.Array, separators: bytes, fold_case: bool) -> TokenizedTexts:
    """Split texts on runs of ASCII ``separators``. Null texts have no words; ``fold_case`` lowercases ASCII only."""
    texts = texts.fill_null("")
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts) if fold_case else texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(code not in separators for code in range(256))),
        bool,
    )
    after_boundary = np.concatenate([[True], ~is_word_byte])
    after_boundary[offsets] = True
    is_word_start = is_word_byte & after_boundary[:-1]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), bounds, encoded.dictionary
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free string array, and each string's offset followed by the total."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hash of each sequence after appending one value."""
    mixed = (hashes * _ODD_MULTIPLIER + values) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def apply_text_udf(
    compute: Callable[[pa.Array], Sequence], fields: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF that returns a struct of ``fields``.

    ``compute`` takes a batch of texts and returns one array per field. Each call receives at most ``slice_bytes`` of
    text, or a single oversized text, so task memory is independent of both batch size and partition size.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute_struct(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_struct(text_slice)
                for text_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters, which would run it twice.
    return process_batch.asNondeterministic()(col("text").cast("string"))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end
