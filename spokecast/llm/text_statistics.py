"""Document-level text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spokecast.llm.documents import sanitise_text
from spokecast.llm.words import (
    Lists,
    Words,
    is_code_point_start,
    is_whitespace,
    is_letter,
    concat_ranges,
    iter_text_chunks,
    in_byte_range,
)

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

COUNT_FIELDS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in those words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} that occur more than once, the first time included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_letters": "letters of any script",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
}


def text_counts(column: str = "text") -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of each text. All counts are 0 for a null text."""

    @arrow_udf(", ".join(f"{name} LONG" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        chunk_counts = [_counts(chunk) for chunk in iter_text_chunks(texts)]
        columns = [
            np.concatenate([counts[name] for counts in chunk_counts])
            for name in COUNT_FIELDS
        ]
        return pa.StructArray.from_arrays(columns, list(COUNT_FIELDS))

    return compute_counts(sanitise_text(column))


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.between_blanks(texts)
    text = words.text
    text_bytes = words.text.values
    word_hashes = words.hashes()
    line_hashes = _hash_nonblank_lines(words)
    is_char_start = is_code_point_start(text_bytes)
    return {
        "n_words": word_hashes.sizes,
        "word_chars": text.totals(is_char_start & ~is_whitespace(text_bytes)),
        "n_symbols": text.totals(_is_any_of(text_bytes, SYMBOLS)),
        "n_dup_lines": line_hashes.sizes - line_hashes.distinct().sizes,
        "n_repeat_words": word_hashes.totals(_in_repeated_ngram(word_hashes)),
        "n_lines": line_hashes.sizes,
        "n_distinct_words": word_hashes.distinct().sizes,
        "n_letters": text.totals(is_char_start & is_letter(text_bytes)),
        "n_capitals": text.totals(in_byte_range(text_bytes, "A", "Z")),
        "n_digits": text.totals(in_byte_range(text_bytes, "0", "9")),
        "n_stops": text.totals(_is_any_of(text_bytes, ".?")),
        "n_exclamations": text.totals(_is_any_of(text_bytes, "!")),
    }


def _is_any_of(text_bytes: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [text_bytes == ord(character) for character in characters]
    )


def _hash_nonblank_lines(words: Words) -> Lists:
    ends = np.flatnonzero(words.text.values == ord("\n"))
    starts = np.concatenate(([0], ends + 1))[:-1]
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    return Words(words.text, starts[has_word], ends[has_word]).hashes()


def _in_repeated_ngram(word_hashes: Lists) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngrams = word_hashes.ngrams(REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        ngrams.values + ngrams.owners, return_inverse=True, return_counts=True
    )
    repeat_starts = concat_ranges(word_hashes.bounds[:-1], ngrams.sizes)[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
