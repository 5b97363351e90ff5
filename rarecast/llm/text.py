"""Text measures shared by the corpus operators.

A *word* is a maximal run of characters other than the six ASCII white-space
characters, which is exactly what ``bytes.split()`` yields on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"


def word_ids(words: list[bytes]) -> np.ndarray:
    """Number the words of one text by first appearance."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Count the words covered by windows of ``size`` words that occur twice or more in the text."""
    n_windows = len(words) - size + 1
    if n_windows < 2:
        return 0
    ids = word_ids(words)
    windows = ids[:n_windows]
    for offset in range(1, size):
        # renumber after every added word, so that the products never overflow
        windows = windows * len(words) + ids[offset:offset + n_windows]
        windows = np.unique(windows, return_inverse=True)[1]
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for offset in range(size):
        covered[offset:offset + n_windows] |= repeated
    return int(covered.sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    """Word, character and repetition counts of one UTF-8 text.

    Returns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_upper (ASCII capitals) and n_marks (ASCII characters that are neither
    letters, digits nor white space).
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    spaces = int(counts[9:14].sum() + counts[32])
    code_points = int(counts[:128].sum() + counts[192:].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    upper = int(counts[65:91].sum())
    marks = int(counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum())
    return (len(words), code_points - spaces, int(counts[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            repeated_window_words(words), upper, marks)
