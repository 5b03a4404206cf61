"""Tokenise Arrow batches of text into words, and encode or hash their n-grams.

All operations are vectorised over flat arrays to avoid creating a Python object per word.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from rooftop_analytics.llm.rows import sanitise_text

# Regex character classes that define word characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
LETTERS = r"[\p{L}\p{M}]"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_CHUNK = 2**20
_HASH_BASE = 0x9E3779B97F4A7C15


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several copies of each batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _BYTES_PER_CHUNK)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch on row boundaries into chunks of about 1 MB, as kernels use far more memory than their input."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_PER_CHUNK
    chunk_offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(chunk_offsets))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply a kernel to a text column. The kernel receives complete, non-null texts and returns one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in iter_chunks(texts)])

    set_default_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(sanitise_text(text_col))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, stored as flat arrays."""

    vocabulary: pa.Array
    ids: np.ndarray  # Vocabulary index of each word.
    byte_spans: (
        np.ndarray
    )  # Two rows: start and end byte offsets of each word in the concatenated texts.
    offsets: (
        np.ndarray
    )  # Text i contains the words in the range [offsets[i], offsets[i + 1]).

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def lowercased(self) -> "Words":
        encoded = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return replace(
            self,
            vocabulary=encoded.dictionary,
            ids=encoded.indices.to_numpy()[self.ids],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        data, byte_offsets = utf8_bytes(self.vocabulary)
        return SpanHashes(data).between(byte_offsets[:-1], byte_offsets[1:])[self.ids]

    def windows(
        self, n: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each n-gram. With ``keep_short``, a shorter text is one n-gram."""
        n_windows = np.maximum(self.counts - n + 1, int(keep_short))
        text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = concat_ranges(self.offsets[:-1], n_windows)
        return (
            text_indices,
            starts,
            np.minimum(starts + n, self.offsets[1:][text_indices]),
        )

    def number_runs(
        self, starts: np.ndarray, ends: np.ndarray, within: np.ndarray | None = None
    ) -> np.ndarray:
        """Assign ids to n-grams. Two share an id if and only if their words and ``within`` values are equal."""
        radix = len(self.vocabulary) + 1
        max_length = int((ends - starts).max(initial=0))
        digits = np.concatenate([self.ids + 1, np.zeros(max_length, np.int32)])
        ngram_ids = np.zeros(len(starts), np.int64) if within is None else within
        for position in range(max_length):
            if (int(ngram_ids.max()) + 1) * radix >= 2**63:
                ngram_ids = _dictionary_encode(ngram_ids)
            ngram_ids = ngram_ids * radix + digits[position:][starts] * (
                starts + position < ends
            )
        return _dictionary_encode(ngram_ids)


def split_words(texts: pa.Array, char_class: str = NON_SPACE) -> Words:
    """Tokenise each text into maximal sequences of characters matching ``char_class``."""
    data, byte_offsets = utf8_bytes(texts)
    in_word = _in_char_class(data, char_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = _strings_from_buffers(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.stack([starts, ends]),
        np.searchsorted(starts, byte_offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


class SpanHashes:
    """Polynomial rolling hash over a sequence of integers. Hashes any span in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + 1) * powers, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, which diffuses any input difference across all 64 bits."""
    values = values.astype(np.uint64, copy=False) + _HASH_BASE
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct element-wise pairs of two integer arrays with values in [0, 2**31)."""
    pairs = np.sort(first.astype(np.int64) << 32 | second.astype(np.int64))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _in_char_class(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a mask of the bytes whose character is in ``char_class``, testing each distinct character only once."""
    multibyte_indices = np.flatnonzero(data >= 0x80)
    multibyte_offsets = np.append(
        np.flatnonzero(data[multibyte_indices] >= 0xC0), len(multibyte_indices)
    )
    multibyte = _strings_from_buffers(
        data[multibyte_indices], multibyte_offsets
    ).dictionary_encode()
    alphabet = pa.concat_arrays(
        [
            _strings_from_buffers(np.arange(0x80, dtype=np.uint8), np.arange(0x81)),
            multibyte.dictionary,
        ]
    )
    is_member = np.asarray(pc.match_substring_regex(alphabet, char_class))
    mask = np.frombuffer(
        bytearray(data).translate(is_member[:0x80].tobytes() + bytes(0x80)), bool
    )
    mask[multibyte_indices] = np.repeat(
        is_member[0x80:][multibyte.indices.to_numpy()], np.diff(multibyte_offsets)
    )
    return mask


def _strings_from_buffers(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
