"""Tokenize and hash the texts of an Arrow batch without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alluvia.llm.frames import WHITE_SPACE

WHITESPACE_BYTES = WHITE_SPACE.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Intermediate arrays are tens of times the size of the text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` each. Texts are never split, even if longer."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_chunks(texts, chunk_bytes)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every complete n-gram of ``ngram_size`` consecutive words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def concat_utf8(texts: pa.Array) -> bytes:
    """Concatenate the texts as UTF-8, each followed by a space. Nulls are treated as empty."""
    parts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b""), pa.array([b""])])
    return pc.binary_join(to_list_array(np.array([len(parts)]), parts), b" ")[0].as_py()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of :func:`concat_utf8` and each text's length with its trailing space."""
    codes = np.frombuffer(concat_utf8(texts).decode().encode("utf-32-le"), np.uint32)
    return codes, pc.utf8_length(texts).to_numpy().astype(np.int64) + 1


def is_letter(codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(codes.view("U1"))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges in a single buffer."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    """The number of words in each text."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                mix64(blocks[starts] << excess_bits) + remaining_bytes.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data)
        words_and_separators = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        encoded = words_and_separators.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> Words:
    """Split texts into words on ``separators``, which must be ASCII and include the space."""
    data = concat_utf8(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = np.frombuffer(b"\0" + data.translate(is_word_byte.tobytes()), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))
