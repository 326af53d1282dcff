"""Statistics of whole texts that quality rules and classifiers learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F, types as T

from cohortlens.llm.hashing import SPACE, Texts, range_sums, repeats_in_text, slices, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_lines", "n_upper", "n_lower", "n_digits", "n_marks", "n_distinct_words"]
STATISTICS = COUNTS + MORE_COUNTS


# Kinds of bytes that are counted; word characters are counted at the first
# byte of their UTF-8 sequence.
_KINDS = {
    "n_symbols": np.isin(np.arange(256), list(SYMBOLS)),
    "word_chars": ((np.arange(256) & 0xC0) != 0x80) & ~SPACE,
    "n_upper": np.isin(np.arange(256), range(65, 91)),
    "n_lower": np.isin(np.arange(256), range(97, 123)),
    "n_digits": np.isin(np.arange(256), range(48, 58)),
    "n_marks": np.isin(np.arange(256), list(b"!?.,;:-_=+~/\\'\"()[]{}@^`")),
}


def _statistics(texts: Texts) -> dict[str, np.ndarray]:
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    words = texts.hashes(starts, ends)

    at, windows = window_hashes(words, first, 3)
    repeated, _ = repeats_in_text(windows, text_of_word[at])
    covered = np.zeros(len(words) + 2, np.int64)
    for k in range(3):
        covered[at[repeated] + k] = 1

    begin, end, first_line = texts.lines()
    n_lines = np.diff(first_line)
    worded = np.searchsorted(starts, begin) < np.searchsorted(starts, end)
    text_of_line = np.repeat(np.arange(len(texts)), n_lines)[worded]
    _, new_line = repeats_in_text(texts.hashes(begin[worded], end[worded]), text_of_line)
    _, new_word = repeats_in_text(words, text_of_word)

    cells = np.repeat(np.arange(len(texts)) * 256, np.diff(texts.bounds)) + texts.bytes
    histogram = np.bincount(cells, minlength=len(texts) * 256).reshape(-1, 256)
    return {name: histogram @ kind for name, kind in _KINDS.items()} | {
        "n_words": n_words,
        "n_dup_lines": np.bincount(text_of_line[~new_line], minlength=len(texts)),
        "n_repeat_words": range_sums(covered[:len(words)], first),
        "n_lines": n_lines,
        "n_distinct_words": np.bincount(text_of_word[new_word], minlength=len(texts)),
    }


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    r"""Count what a whole text consists of; a NULL text counts as empty.

    Words are runs of characters other than white space (space and the
    controls 9 to 13).

    * ``n_words``, ``word_chars`` -- words and the code points in them
    * ``n_symbols`` -- characters of ``#*$%&|<>``
    * ``n_dup_lines`` -- lines with a word that equal an earlier line
    * ``n_repeat_words`` -- words inside a window of three words that occurs
      more than once in the text
    * ``n_lines``, ``n_upper``, ``n_lower``, ``n_digits``, ``n_marks``,
      ``n_distinct_words`` -- lines, ASCII letters by case, digits,
      punctuation and different words
    """
    parts = [_statistics(Texts(part)) for part in slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], pa.int64()) for name in STATISTICS],
        names=STATISTICS)
