"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from spokecast.llm.words import (
    Lists,
    Words,
    sizes_to_offsets,
    concat_ranges,
    in_byte_range,
)

# A worker clears its word cache once it exceeds this many token ids, limiting memory to about 100 MB.
_REMEMBERED_IDS = 12_000_000


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Lists:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> Lists:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return Lists(
            np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
        )


class CachedWordEncoder(TextEncoder):
    """Encodes each distinct word once and caches the result, which is several times faster.

    Requires a tokenizer that drops whitespace and never merges a letter with a following full stop or comma.
    As a sanity check, the shortest text in each batch is also encoded whole; a mismatch raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()
        self.encode(pa.array(["Two words,\tand  two\nmore. "]))

    def encode(self, texts: pa.Array) -> Lists:
        if self._used > _REMEMBERED_IDS:
            self._forget()
        words = _split_trailing_punctuation(Words.between_blanks(texts))
        hashes = words.hashes()
        entries = self._entries_of(words, hashes.values)
        sizes = entries & 0xFFFFFFFF
        encoded = Lists(
            self._ids.take(concat_ranges(entries >> 32, sizes)),
            sizes_to_offsets(hashes.totals(sizes)),
        )
        if len(texts):
            shortest_index = int(hashes.sizes.argmin())
            cached_ids = encoded.values[
                encoded.bounds[shortest_index] : encoded.bounds[shortest_index + 1]
            ]
            if not np.array_equal(
                cached_ids,
                super().encode(texts[shortest_index : shortest_index + 1]).values,
            ):
                raise ValueError("this tokenizer does not encode a text word by word")
        return encoded

    def _forget(self) -> None:
        # The cache is sorted by word hash. Each entry packs the offset and count of a word's token ids.
        self._hashes, self._entries = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.empty(_REMEMBERED_IDS, np.uint32), 0

    def _entries_of(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        codes, unique_hashes = pd.factorize(hashes, sort=True)
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = positions == len(self._hashes)
        is_new[~is_new] = self._hashes[positions[~is_new]] != unique_hashes[~is_new]
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        new_entries = self._remember(
            self._encode_each(words.spelled(word_indices[is_new]))
        )
        self._hashes = np.insert(self._hashes, positions[is_new], unique_hashes[is_new])
        self._entries = np.insert(self._entries, positions[is_new], new_entries)
        return self._entries[positions + sizes_to_offsets(is_new)[:-1]].take(codes)

    def _remember(self, encoded: Lists) -> np.ndarray:
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[start : self._used] = encoded.values
        return (start + encoded.bounds[:-1]) << 32 | encoded.sizes


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing full stop or comma after a letter a-z into its own word to improve the cache hit rate."""
    text_bytes = words.text.values
    last_positions = words.ends - 1
    punct_positions = last_positions[
        (text_bytes[last_positions] == ord("."))
        | (text_bytes[last_positions] == ord(","))
    ]
    return words.cut(
        punct_positions[in_byte_range(text_bytes[punct_positions - 1], "a", "z")]
    )
