"""Tokenize batches of texts into 64-bit word and n-gram hashes, working directly on Arrow buffers.

Distinct words or n-grams collide with probability 2**-64, which the operators treat as negligible.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per chunk. Bounds task memory unless a single text is larger.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``CHUNK_BYTES`` each, without splitting any text."""
    return (texts[start:end] for start, end in _chunk_ranges(texts))


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield consecutive chunks of a task's rows, each with about ``CHUNK_BYTES`` in the ``text`` column."""
    yield from (
        batch[start:end]
        for batch in batches
        for start, end in _chunk_ranges(batch["text"])
    )
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers outlive their tasks, so allocators would otherwise retain peak memory that later stages need.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _chunk_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES)) + 1
    return pairwise([0, *split_points.tolist(), len(texts)])


@dataclass(frozen=True)
class Lists:
    """A ragged array with one numeric list per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Lists":
        return cls(
            list_array.flatten().to_numpy(),
            sizes_to_offsets(list_array.value_lengths().to_numpy()),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each list."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights[: self.bounds[-1]], self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list by a boolean mask."""
        return Lists(self.values[mask], sizes_to_offsets(self.totals(mask)))

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        sorted_lists = Lists(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.bounds] = True
        return sorted_lists.where(is_first[:-1])

    def ngrams(self, n: int) -> "Lists":
        """Hash each sliding window of ``n`` hashes within a list. Shorter lists produce no n-grams."""
        sizes = np.maximum(self.sizes - n + 1, 0)
        window_hashes = self.values[: max(len(self.values) - n + 1, 0)].copy()
        for offset in range(1, n):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += self.values[offset : offset + len(window_hashes)]
        return Lists(
            mix64(window_hashes[concat_ranges(self.bounds[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )

    def padded(self, n: int) -> "Lists":
        """Right-pad non-empty lists with zeros to a minimum length of ``n``."""
        padding = np.where(self.sizes > 0, np.maximum(n - self.sizes, 0), 0)
        return Lists(
            np.insert(self.values, np.repeat(self.bounds[1:], padding), 0),
            sizes_to_offsets(self.sizes + padding),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each list to raw bytes, which Spark transfers without decoding the elements."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text with a newline appended. Nulls are treated as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return Lists(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ``ord(first)`` and ``ord(last)``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_byte_range(data, "\t", "\r")


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return data & 0xC0 != 0x80


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and non-ASCII characters outside the punctuation and symbol blocks."""
    letter_mask = in_byte_range(data | 0x20, "a", "z") | (data >= 0x80)
    # Exclude U+0080..00BF, U+2000..2FFF, U+3000..303F and U+1F000..1FFFF by UTF-8 prefix and encoded length.
    for lead_byte, second_byte, length in (
        (0xC2, None, 2),
        (0xE2, None, 3),
        (0xE3, 0x80, 3),
        (0xF0, 0x9F, 4),
    ):
        positions = np.flatnonzero(data == lead_byte)
        if second_byte is not None:
            positions = positions[data[positions + 1] == second_byte]
        letter_mask[positions[:, None] + np.arange(length)] = False
    return letter_mask


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where word ``i`` is the byte range ``text.values[starts[i]:ends[i]]``."""

    text: Lists
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        text = utf8_bytes(texts)
        return cls._runs(text, ~is_whitespace(text.values))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. Each Han or kana character is a separate word."""
        text = utf8_bytes(pc.utf8_lower(texts))
        word_mask = is_letter(text.values) | in_byte_range(text.values, "0", "9")
        cjk_starts = np.flatnonzero(in_byte_range(text.values, "\xe3", "\xe9"))
        split_points = np.union1d(cjk_starts, cjk_starts + 3)
        return cls._runs(text, word_mask).cut(
            split_points[word_mask[split_points] & word_mask[split_points - 1]]
        )

    @classmethod
    def _runs(cls, text: Lists, word_mask: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(text, boundaries[0::2].copy(), boundaries[1::2].copy())

    def cut(self, split_points: np.ndarray) -> "Words":
        """Split words at the given byte offsets, which must fall inside words."""
        if not len(split_points):
            return self
        starts, ends = (
            np.sort(np.concatenate((offsets, split_points)), kind="stable")
            for offsets in (self.starts, self.ends)
        )
        return Words(self.text, starts, ends)

    def hashes(self) -> Lists:
        """Return the word hashes of each text, in order."""
        data = np.concatenate((self.text.values, np.zeros(8, np.uint8)))
        int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            int64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths * _HASH_MULTIPLIER
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_blocks)
        offset = 8 * concat_ranges(1, num_extra_blocks)
        blocks = int64_view[self.starts[word_idx] + offset] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - offset, mode="clip"
        )
        np.add.at(hashes, word_idx, mix64(blocks + offset * _HASH_MULTIPLIER))
        return Lists(hashes, np.searchsorted(self.starts, self.text.bounds))

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        data = self.text.values.tobytes()
        return [
            data[start:end].decode()
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]
