"""Vectorised 64-bit word hashing for Arrow text batches, without a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = ord(" ")
SLICE_BYTES = 2**20

_BYTES = [bytes([value]) for value in range(256)]
_LOWERCASE_AND_SPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TO_SPACE_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Byte length of a UTF-8 character, indexed by lead byte. Space maps to 0 to stop at word ends.
_UTF8_CHAR_LENGTHS = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]) * (
    np.arange(256) != SPACE
)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1][self.counts > 0]] = 0
        return lagged


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-bounded slices of texts."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_kernel, return_type)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts (null as empty), exceeding ``max_bytes`` by at most one text."""
    texts = texts.cast(pa.string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(texts)]):
        yield texts[start:end]


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a slice's concatenated UTF-8 bytes and the offsets of its text boundaries."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = utf8_bytes(_pad_with_spaces(texts))
    return _split_words(
        np.frombuffer(data.translate(_LOWERCASE_AND_SPACE_TABLE), np.uint8), offsets
    )


def normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as whitespace."""
    return _split_words(*normalised_bytes(texts))


def stemmed_words(texts: pa.Array, stem_length: int) -> tuple[Words, np.ndarray]:
    """Return ``normalised_words`` and a hash of each word's first ``stem_length`` characters."""
    data, offsets = normalised_bytes(texts)
    starts, _ = _find_word_bounds(data)
    byte_lengths = np.zeros_like(starts)
    for _ in range(stem_length):
        byte_lengths += _UTF8_CHAR_LENGTHS[data[starts + byte_lengths]]
    return _split_words(data, offsets), _hash_words(data, starts, byte_lengths)


def normalised_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase, space-padded UTF-8 with punctuation as spaces, and the text offsets."""
    data, offsets = utf8_bytes(_pad_with_spaces(pc.utf8_lower(texts)))
    data = np.frombuffer(
        bytearray(data.translate(_PUNCTUATION_TO_SPACE_TABLE)), np.uint8
    )
    # U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F: non-ASCII spaces, quotes and dashes.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = SPACE
    return data, offsets


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that diffuses each input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def find_sorted_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``table``, or -1 if it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts, "", " ")


def _find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each word."""
    edges = np.flatnonzero(np.diff(data != SPACE)) + 1
    return edges[::2], edges[1::2] - edges[::2]


def _split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    starts, lengths = _find_word_bounds(data)
    return Words(
        _hash_words(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash whole words, eight bytes at a time."""
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = mix64(blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_words] - 1) // 8
    indices = np.repeat(long_words, num_tail_blocks)
    offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail = (
        blocks[starts[indices] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[indices] - offsets, 8)]
    )
    np.add.at(hashes, indices, mix64(mix64(tail) + offsets.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))
